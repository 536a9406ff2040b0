"""Tests for joining per-row decisions back to the documents."""

from collections import Counter

from pyspark.sql import functions as F

from skyledger.llm import rows
from skyledger.llm.rows import replicate_rows, doc_key


def test_skewed_key_replication_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_SORTED_CHUNK", 50)
    docs_df = spark.range(3000).selectExpr(
        "bigint(NULL) AS doc_id", "'same' AS text", "id AS row_no"
    )
    decisions_df = docs_df.select(
        doc_key(), F.expr("if(row_no < 1000, 2, 1) AS copies")
    )
    single_partition_counts, multi_partition_counts = (
        Counter(
            row.row_no
            for row in replicate_rows(
                docs_df.repartition(num_partitions), decisions_df, "copies", doc_key()
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_counts == multi_partition_counts and Counter(
        single_partition_counts.values()
    ) == {2: 1000, 1: 2000}
