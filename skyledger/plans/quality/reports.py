"""Field completeness and out-of-order arrival checks for the report archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType, StructField

from skyledger.operators.sequences import Sequences
from skyledger.schemas import RECORD_SCHEMA, drop_fields
from skyledger.sources.dataset import Dataset


def compute_completeness(reports: DataFrame, by: str) -> DataFrame:
    """Count null, blank and distinct values of all other record fields for each value of ``by``.

    All fields share a single aggregation keyed by value, which also reduces skew from large groups.
    """
    fields = drop_fields(RECORD_SCHEMA, by)
    row_count = F.col("rows")
    is_null = F.col("text").isNull() & F.col("real").isNull() & F.col("whole").isNull()
    return (
        reports.select(
            by, F.inline(F.array(*(_cell(i, field) for i, field in enumerate(fields))))
        )
        .groupBy(by, "field_no", "text", "real", "whole")
        .agg(F.count("*").alias("rows"))
        .groupBy(by, F.get(F.lit(fields.names), F.col("field_no")).alias("field"))
        .agg(
            F.sum(row_count).alias("reports"),
            F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_values"),
            F.sum(F.when(F.trim("text") == "", row_count).otherwise(0)).alias(
                "blank_values"
            ),
            F.count_if(~is_null).alias("distinct_values"),
        )
        .withColumn(
            "filled_share", F.expr("1 - (null_values + blank_values) / reports")
        )
    )


def find_out_of_order_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that arrived after a newer report for the same aircraft."""
    timestamped = reports.select("seq", "reg_number", "updated").dropna()
    return (
        Sequences.by_quantile(timestamped, ["reg_number"], ["seq"])
        .with_totals(
            running={"newest_updated": (F.max, "updated")},
            overall={"last_seq": (F.max, "seq")},
        )
        .rows.filter(F.col("updated") < F.col("newest_updated"))
        .select(
            *timestamped.columns,
            "newest_updated",
            F.try_subtract("newest_updated", "updated").alias("behind_s"),
            (F.col("seq") == F.col("last_seq")).alias("still_current"),
        )
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each flight field per airline."""
    return compute_completeness(Dataset(spark, data_dir).reports(), by="airline_icao")


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving reports that would overwrite a newer position under last-write-wins."""
    return find_out_of_order_reports(Dataset(spark, data_dir).reports())


def _cell(field_index: int, field: StructField) -> Column:
    """Build a struct holding the value in the field for its type, to avoid casting numbers to strings."""
    value_types = {
        "text": (StringType, "string"),
        "real": (DoubleType, "double"),
        "whole": (IntegralType, "long"),
    }
    value_cols = (
        (F.col(field.name) if isinstance(field.dataType, spark_type) else F.lit(None))
        .cast(cast_type)
        .alias(name)
        for name, (spark_type, cast_type) in value_types.items()
    )
    return F.struct(F.lit(field_index).alias("field_no"), *value_cols)
