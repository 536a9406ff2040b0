"""Change data capture (CDC) from full snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.ingest.snapshots import (
    POLLED_RECORD,
    parse_record,
    extract_valid_response,
)
from skyledger.operators.sequences import Sequences
from skyledger.schemas import only
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize

TRACKED_COLUMNS = ("lat", "lng", "alt", "status")


def change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the aircraft that appeared, changed or vanished since the same poller's previous valid poll.

    Each poll is deduplicated to the last record per registration. Vanished aircraft keep their
    previous values.
    """
    record_schema = only(POLLED_RECORD, "reg_number", *TRACKED_COLUMNS)
    response = evaluate_once(
        F.transform(
            extract_valid_response(),
            lambda element: parse_record(element, record_schema),
        )
    )
    polls = snapshots.select("snapshot_id", "poller_id", response.alias("response"))
    polls = materialize(polls.filter(F.col("response").isNotNull()))
    with_previous = Sequences.by_quantile(
        polls, ["poller_id"], ["snapshot_id"]
    ).with_neighbours(["response"])

    def get_last_record(side: int) -> Column:
        return F.max_by(
            F.struct(*TRACKED_COLUMNS),
            F.when(F.col("side") == side, F.col("record_no")),
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "appeared")
        .when(new.isNull(), "vanished")
        .otherwise("changed")
    )
    poll_keys = ["snapshot_id", "poller_id"]
    exploded_responses = F.posexplode(F.array("previous.response", "response")).alias(
        "side", "records"
    )
    return (
        with_previous.rows.select(*poll_keys, exploded_responses)
        .select(
            *poll_keys, "side", F.posexplode("records").alias("record_no", "record")
        )
        .select(*poll_keys, "side", "record_no", "record.*")
        .dropna(subset="reg_number")
        .groupBy(*poll_keys, "reg_number")
        .agg(get_last_record(0).alias("old"), get_last_record(1).alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            *poll_keys,
            "reg_number",
            change_type.alias("change"),
            F.coalesce(new, old).alias("values")
        )
        .select(*poll_keys, "reg_number", "change", "values.*")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in each poll, so that unchanged aircraft need not be republished."""
    return change_feed(Dataset(spark, data_dir).snapshots())
