"""End-to-end tests that run the CLI commands on raw files, as in a deployment."""

import json

import pytest

from skyledger.catalog import all_queries
from skyledger.cli import main
from skyledger.schemas import CSV_RECORD_SCHEMA
from skyledger.storage.table import VersionedTable
from tests.tables import (
    AIRPORT_FILE,
    make_csv_line,
    create_df,
    make_message,
    record,
    make_report,
    values,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command with path options relative to ``tmp_path``."""
    (tmp_path / "airports.csv").write_text(AIRPORT_FILE)
    (tmp_path / "in").mkdir()
    return lambda command, **paths: main(
        [
            command,
            *(
                f"--{option.replace('_', '-')}={tmp_path / path}"
                for option, path in paths.items()
            ),
        ]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path, *columns: values(
        VersionedTable(spark, str(tmp_path / path)).read(), *columns
    )


def save_poll(path, *records):
    path.write_text(json.dumps({"response": records}, indent=1))


def test_ingests_snapshot_files_incrementally(spark, run, stored, tmp_path):
    def ingest_new_snapshots():
        run("follow-snapshots", snapshots="in", topic="topic", progress="producer")
        run(
            "stream",
            topic="topic",
            airport_file="airports.csv",
            table="table",
            progress="consumer",
        )
        return stored("table", "reg_number", "alt", "type")

    save_poll(
        tmp_path / "in/poll-8.json",
        record(alt=1),
        record(alt=2),
        record(reg_number="N2", alt=3),
    )
    assert ingest_new_snapshots() == [("N1", 2, "Domestic"), ("N2", 3, "Domestic")]
    run("wipe", table="table")
    (tmp_path / "in/poll-11.json").write_text("<html>busy</html>")
    save_poll(tmp_path / "in/poll-10.json", record(alt=4, arr_iata="CCC"))
    save_poll(tmp_path / "in/poll-9.json", record(alt=9), record(alt=9))
    assert ingest_new_snapshots() == [("N1", 4, "International")]
    save_poll(tmp_path / "in/another.json", record(alt=5))
    assert ingest_new_snapshots() == [("N1", 5, "Domestic")]
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 7


def test_ingests_csv_files_and_reports_validation_errors(spark, run, stored, tmp_path):
    header = ",".join(CSV_RECORD_SCHEMA.names)
    (tmp_path / "in/a.csv").write_text(
        "\n".join([header, make_csv_line(alt=1), make_csv_line(alt=2)])
    )
    (tmp_path / "in/b.csv").write_text(
        "\n".join(
            [header, make_csv_line(alt=3), make_csv_line(alt="n/a"), make_csv_line()]
        )
    )
    run("csv-to-table", files="in", airport_file="airports.csv", out="out")
    assert stored("out/table", "reg_number", "alt") == [("N1", 3)]
    assert values(
        spark.read.parquet(str(tmp_path / "out/faults")), "line_no", "columns"
    ) == [(3, ["alt"])]


def test_latest_message_wins_when_producers_share_topic(spark, run, stored, tmp_path):
    def ingest_csv(*lines):
        (tmp_path / "f.csv").write_text(
            "\n".join([",".join(CSV_RECORD_SCHEMA.names), *lines])
        )
        run("csv-to-table", files="f.csv", airport_file="airports.csv", out="out")
        return stored("out/table", "alt")

    assert ingest_csv(make_csv_line(lat=None), make_csv_line(alt=100)) == [(100,)]
    assert ingest_csv(make_csv_line(alt=200)) == [(200,)]
    save_poll(tmp_path / "a.json", record(alt=300))
    run(
        "snapshots-to-table", snapshots="a.json", airport_file="airports.csv", out="out"
    )
    assert stored("out/table", "alt") == [(300,)]

    run(
        "stream",
        topic="out/topic",
        airport_file="airports.csv",
        table="out/table",
        progress="replay",
    )
    assert stored("out/table", "alt") == [(300,)]
    run("archive", topic="out/topic", out="archived", progress="progress/1")
    run(
        "quarantine",
        topic="out/topic",
        airport_file="airports.csv",
        out="sorted",
        progress="progress/2",
    )
    archived = values(
        spark.read.parquet(str(tmp_path / "archived")), "seq", "sent_at", "alt"
    )
    assert [alt for *_, alt in archived] == [10000, 100, 200, 300]
    assert sorted(archived, key=lambda row: row[1]) == archived
    assert values(spark.read.parquet(str(tmp_path / "sorted/refused")), "seq") == [
        archived[0][:1]
    ]


def test_csv_round_trip_preserves_text(run, stored, tmp_path):
    texts = ["12\n34", 'a,"\r\n\n"', " padded ", "ends\r", '"', "back\\", "#é"]
    reports = [
        make_report(n, reg_number=f"N{n}", flag=text, status=text)
        for n, text in enumerate(texts)
    ]
    write_dataset(tmp_path / "data", flight_reports=reports)
    run("record-csv", archive="data/flight_reports.parquet", out="recorded")
    run("csv-to-table", files="recorded", airport_file="airports.csv", out="out")
    assert stored("out/table", "reg_number", "flag", "status") == [
        (f"N{n}", t, t) for n, t in enumerate(texts)
    ]


def test_rebuilds_updates_and_exports_table(spark, run, stored, tmp_path, capsys):
    write_dataset(tmp_path / "data", flight_reports=[make_report(1)])
    run(
        "rebuild",
        archive="data/flight_reports.parquet",
        airport_file="airports.csv",
        table="table",
    )
    (tmp_path / "next.csv").write_text(AIRPORT_FILE + "BBB,Bravo,MC,43.5,7.25\n")
    run("update-airports", airport_file="next.csv", table="table")
    run("export", table="table", out="export")
    run("dashboard", table="table", out="panels")

    assert capsys.readouterr().out == "1 aircraft changed\n"
    assert stored("table", "type") == [("International",)]
    assert (
        "International"
        in spark.read.parquet(str(tmp_path / "export/documents")).first().document
    )
    assert ("International",) in values(
        spark.read.parquet(str(tmp_path / "panels")), "bucket"
    )


def test_messages_take_precedence_over_rows_rebuilt_from_archive(run, stored, tmp_path):
    write_dataset(
        tmp_path / "data",
        flight_reports=[make_report(900), make_report(901, reg_number="N2")],
    )
    run(
        "rebuild",
        archive="data/flight_reports.parquet",
        airport_file="airports.csv",
        table="out/table",
    )
    save_poll(tmp_path / "in/1.json", record(alt=1))
    run("snapshots-to-table", snapshots="in", airport_file="airports.csv", out="out")
    assert stored("out/table", "reg_number", "alt") == [("N1", 1), ("N2", 10000)]


def test_three_consumers_share_a_topic(spark, run, tmp_path):
    messages_df = create_df(
        spark,
        "flight_messages",
        [make_message(1), make_message(1), make_message(2, lat=None)],
    )
    messages_df.write.parquet(str(tmp_path / "topic"))
    run(
        "enrich",
        topic="topic",
        airport_file="airports.csv",
        out="enriched",
        progress="progress/1",
    )
    run("archive", topic="topic", out="archived", progress="progress/2")
    run(
        "quarantine",
        topic="topic",
        airport_file="airports.csv",
        out="sorted",
        progress="progress/3",
    )

    expected = {
        "enriched": [1, 1],
        "archived": [1, 2],
        "sorted/accepted": [1],
        "sorted/refused": [2],
    }
    for path, seqs in expected.items():
        assert [
            seq for (seq,) in values(spark.read.parquet(str(tmp_path / path)), "seq")
        ] == seqs


def test_lists_queries_and_runs_query_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    main(
        [
            "query",
            "--name=dedupe_airports",
            f"--data-dir={awkward_dir}",
            f"--out={tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 11
