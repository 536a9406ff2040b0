"""Test each query against its reference SQL and validate its physical plans."""

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.catalog import all_queries
from skyledger.operators.broadcast import MAX_BYTES_SETTING
from skyledger.sqlfiles import load_sql, sql_paths
from tests.compare import TABLES, assert_matches_sql, physical_plan

QUERIES_WITH_SQL = [name for name in all_queries() if name in sql_paths()]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if name not in sql_paths()]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def scattered_dir(spark, awkward_dir, tmp_path_factory):
    """Write the edge-case tables as multi-file datasets, with the reports partitioned by speed."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for table in TABLES:
        writer = (
            spark.read.parquet(f"{awkward_dir}/{table}.parquet").repartition(4).write
        )
        partition_cols = ["speed"] if table == "flight_reports" else []
        writer.partitionBy(*partition_cols).parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.fixture
def run_scalably(spark, monkeypatch):
    """Return a query runner that rejects Cartesian or nested loop joins and row-wise Python UDFs, including in writes."""
    original_write = DataFrameWriter.parquet

    def validate_plan(df):
        plan = physical_plan(df)
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan
        return df

    def validate_and_write(writer, path):
        validate_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", validate_and_write)
    return lambda name, data_dir: validate_plan(all_queries()[name](spark, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, sample_dir), load_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(run_scalably, awkward_dir, name):
    assert (
        assert_matches_sql(run_scalably(name, awkward_dir), load_sql(name), awkward_dir)
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_cases(run_scalably, awkward_dir, name):
    run_scalably(name, awkward_dir).collect()


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    grand_total_rows = 1 if name == "country_traffic_matrix" else 0
    assert len(all_queries()[name](spark, empty_dir).collect()) == grand_total_rows


@pytest.mark.parametrize(
    "name",
    [
        "stream_current_state",
        "publish_flight_csv",
        "nearest_airport",
        "airport_vicinity_traffic",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(spark, settings, awkward_dir, name):
    settings(MAX_BYTES_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = all_queries()[name](spark, awkward_dir)
    assert "Broadcast" not in physical_plan(result_df)
    assert_matches_sql(result_df, load_sql(name), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_current_state",
        "archive_messages_by_day",
        "stream_contact_sessions",
        "stream_live_counts",
    ],
)
def test_streaming_query_matches_sql_on_multi_file_tables(
    spark, awkward_dir, scattered_dir, name
):
    assert_matches_sql(
        all_queries()[name](spark, scattered_dir), load_sql(name), awkward_dir
    )


def test_lookup_prunes_columns_and_does_not_shuffle_reports(spark, sample_dir):
    plan = physical_plan(all_queries()["lookup_airports"](spark, sample_dir))
    assert "ReadSchema: struct<seq:bigint,dep_iata:string,arr_iata:string>" in plan
    assert plan.count("BroadcastHashJoin") == 2
    assert (
        "hashpartitioning(dep_iata" not in plan
        and "hashpartitioning(arr_iata" not in plan
    )


def test_latest_per_key_reduces_rows_before_shuffle(spark, sample_dir):
    plan = physical_plan(all_queries()["latest_per_key"](spark, sample_dir))
    assert "Partial" in plan.partition("Exchange")[2]
