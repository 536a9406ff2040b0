"""Export the current aircraft table as search index documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, is_valid_position
from skyledger.functions.text import to_json_with_nulls
from skyledger.ingest.airports import build_airport_lookup
from skyledger.plans.serving.refresh import build_served_rows
from skyledger.schemas import POINT_SCHEMA, SERVED_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize, new_run_path, write_and_read


def build_index_documents(served_rows: DataFrame) -> DataFrame:
    """Add a JSON ``document`` for valid rows and a rejection reason, ``refusal``, for invalid ones.

    The index requires a non-empty id and valid coordinates for its geo points.
    """
    rejection_reason = F.when(F.col("reg_number") == "", "empty_id")
    for point_col in (
        field.name for field in SERVED_SCHEMA if field.dataType == POINT_SCHEMA
    ):
        rejection_reason = rejection_reason.when(
            ~is_valid_position(Point.inside(point_col)), f"bad_{point_col}"
        )
    document = F.when(
        F.col("refusal").isNull(), to_json_with_nulls(*SERVED_SCHEMA.names)
    )
    return served_rows.withColumn("refusal", rejection_reason).withColumn(
        "document", document
    )


def export_documents(served_rows: DataFrame, output_dir: str) -> DataFrame:
    """Write ``output_dir/documents`` (``reg_number`` as ``id``) and ``output_dir/refused``; return their union."""
    validated = materialize(build_index_documents(served_rows))
    metadata_cols = [
        name for name in served_rows.columns if name not in SERVED_SCHEMA.names
    ]
    accepted = validated.filter("refusal IS NULL").selectExpr(
        "reg_number AS id", *metadata_cols, "document"
    )
    documents = write_and_read(accepted, f"{output_dir}/documents").withColumnRenamed(
        "id", "reg_number"
    )
    rejected = write_and_read(
        validated.filter("refusal IS NOT NULL").drop("document"),
        f"{output_dir}/refused",
    )
    all_rows = documents.unionByName(rejected, allowMissingColumns=True)
    return all_rows.select("reg_number", *metadata_cols, "refusal", "document")


def export_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the index document or rejection reason for each current aircraft."""
    dataset = Dataset(spark, data_dir)
    served_rows = build_served_rows(
        dataset.reports(), build_airport_lookup(dataset.airports())
    )
    return export_documents(served_rows, new_run_path(spark, "index-export"))
