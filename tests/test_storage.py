"""Tests for versioned tables, daily partitions and the shared workspace."""

import datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger.storage import table as table_module
from skyledger.storage.daily import VersionedDailyTable, DailyLog
from skyledger.storage.filesystem import ManagedFolder
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import materialize, get_shared_root
from tests.tables import create_df, values

MONDAY = datetime.date(2024, 3, 4)
TUESDAY = datetime.date(2024, 3, 5)
COLUMNS = ("reg_number", "seq", "alt")
WRITE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, "flight_reports", (dict(zip(COLUMNS, row)) for row in records)
    )[COLUMNS]


def upsert(table, updates_df, **properties):
    table.upsert(updates_df, ["reg_number"], ["seq"], **properties)
    return values(table.read(), *COLUMNS)


def inject_write_failure(df):
    return df.repartition(1).withColumn(
        "alt", F.raise_error(F.col("reg_number")).cast("double")
    )


def test_upsert_replaces_whole_rows_and_ignores_stale_updates(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    initial_df = rows(("N1", 1, 100), ("N1", 2, 200), ("N2", 5, 500))
    assert upsert(table, initial_df) == [("N1", 2, 200), ("N2", 5, 500)]
    assert upsert(table, rows(("N1", 6, None), (None, 7, 700))) == [
        ("N1", 6, None),
        ("N2", 5, 500),
    ]
    late_df = rows(("N2", 3, 300), ("N1", 6, 600), ("", 8, 800))
    assert (
        upsert(table, late_df)
        == upsert(table, late_df)
        == [("", 8, 800), ("N1", 6, None), ("N2", 5, 500)]
    )


def test_failed_write_preserves_previous_version(spark, rows, tmp_path):
    upsert(VersionedTable(spark, str(tmp_path)), rows(("N1", 1, 100)), batch=1)
    with pytest.raises(WRITE_ERRORS):
        upsert(
            VersionedTable(spark, str(tmp_path)),
            inject_write_failure(rows(("N1", 2, 200))),
            batch=2,
        )

    table = VersionedTable(spark, str(tmp_path))
    assert values(table.read(), *COLUMNS) == [("N1", 1, 100)]
    assert table.properties() == {"batch": 1}
    assert upsert(table, rows(("N1", 2, 200))) == [("N1", 2, 200)]


def test_write_fails_on_concurrent_commit(spark, rows, tmp_path, monkeypatch):
    slow_writer = VersionedTable(spark, str(tmp_path))
    fast_writer = VersionedTable(spark, str(tmp_path))
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *_: fast_writer.reset(rows().schema, by="fast"),
    )
    with pytest.raises(RuntimeError, match="another writer"):
        slow_writer.replace(rows(("N1", 1, 100)))
    assert slow_writer.properties() == {"by": "fast"}


def test_reader_snapshot_is_isolated_from_reset(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows(("N1", 1, 100)))
    snapshot_df = table.read()
    table.reset(snapshot_df.schema)
    assert (snapshot_df.count(), table.read().count(), table.read().columns) == (
        1,
        0,
        list(COLUMNS),
    )


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PARTS", 3)
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows(*((f"N{n}", 0, n) for n in range(5000))))
    base_files = set(table.read().inputFiles())
    for seq in range(1, 7):
        table.upsert(rows((f"N{seq % 4}", seq, -1)), ["reg_number"], ["seq"])

    files = set(table.read().inputFiles())
    assert base_files < files and len({file.rpartition("/")[0] for file in files}) <= 3
    assert table.read().count() == 5000
    assert values(table.read().filter("alt = -1"), "seq") == [(3,), (4,), (5,), (6,)]


def test_retention_removes_only_expired_versions_from_current_run(
    spark, rows, tmp_path, monkeypatch
):
    VersionedTable(spark, str(tmp_path)).replace(rows(("N1", 0, 0)))
    table = VersionedTable(spark, str(tmp_path), retain_s=60)
    clock = iter([0, 1000, 1001, 1060])
    monkeypatch.setattr(
        table_module, "time", SimpleNamespace(monotonic=lambda: next(clock))
    )
    for seq in range(1, 5):
        table.replace(rows(("N1", seq, 0)))
    assert sorted(int(path.name[1:]) for path in tmp_path.iterdir()) == [1, 3, 4, 5]


def test_reader_snapshot_survives_many_rapid_writes(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows(("N1", 1, 100)))
    snapshot_df = table.read()
    for _ in range(40):
        table.reset(snapshot_df.schema)
    assert values(snapshot_df, *COLUMNS) == [("N1", 1, 100)]


def test_revision_breaks_ties_across_compactions(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PARTS", 3)
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows(("N1", 1, 100), ("N2", 2, 200)), batch=7)
    table.upsert(
        rows(("N1", 1, 111)),
        ["reg_number"],
        ["seq"],
        revision=table.version(),
        **table.properties(),
    )
    assert table.properties() == {"batch": 7}
    for _ in range(3):
        assert upsert(table, rows(("N1", 1, 100))) == [("N1", 1, 111), ("N2", 2, 200)]
    assert upsert(table, rows(("N1", 3, 300))) == [("N1", 3, 300), ("N2", 2, 200)]


def test_upsert_rejects_schema_mismatch(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.reset(rows().schema)
    with pytest.raises(ValueError, match="cannot upsert"):
        upsert(table, rows().withColumn("alt", F.lit("high")))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "absent")).read()


def test_daily_log_deduplicates_by_seq(spark, rows, tmp_path):
    monday_df = rows(("N1", 1, 0), ("N1", 1, 0), ("N2", 2, 0)).withColumn(
        "day", F.lit(MONDAY)
    )
    tuesday_df = rows(("N1", 3, 0)).withColumn("day", F.lit(TUESDAY))
    log = DailyLog(spark, str(tmp_path), "day", monday_df.schema)
    log.append_new(monday_df.filter("seq = 1"))
    log.append_new(monday_df.union(tuesday_df))
    assert values(spark.read.parquet(str(tmp_path)), "seq", "day") == [
        (1, MONDAY),
        (2, MONDAY),
        (3, TUESDAY),
    ]


def test_daily_log_ignores_uncommitted_output_of_killed_job(spark, rows, tmp_path):
    # Hadoop's output committer stages completed task output here until the job commits.
    rows(("N1", 1, 0)).write.parquet(
        f"{tmp_path}/_temporary/0/task_1_0001_m_000000/day={MONDAY}"
    )
    replayed_df = rows(("N1", 1, 0)).withColumn("day", F.lit(MONDAY))
    log = DailyLog(spark, str(tmp_path), "day", replayed_df.schema)
    log.append_new(replayed_df)
    assert values(log.read(), "seq") == [(1,)]


def test_daily_rerun_overwrites_only_its_partition(spark, rows, tmp_path):
    def make_daily_df(date, seq):
        return rows(("N1", seq, 0)).withColumn("day", F.lit(date))

    daily_table = VersionedDailyTable(spark, str(tmp_path), "day")
    daily_table.replace_days(make_daily_df(MONDAY, 1).union(make_daily_df(TUESDAY, 2)))
    monday_files = sorted(tmp_path.glob(f"day={MONDAY}/**/*"))
    daily_table.replace_days(make_daily_df(TUESDAY, 3))
    with pytest.raises(WRITE_ERRORS):
        daily_table.replace_days(inject_write_failure(make_daily_df(TUESDAY, 4)))

    assert values(daily_table.read(), "day", "seq") == [(MONDAY, 1), (TUESDAY, 3)]
    assert sorted(tmp_path.glob(f"day={MONDAY}/**/*")) == monday_files


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_materialize_writes_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_root(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )
