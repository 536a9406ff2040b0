"""Infer missing aircraft registrations from transponder addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY_S, MICROS_PER_S
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.sequences import Sequences
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize

MATCH_WINDOW_US = DAY_S * MICROS_PER_S


def infer_registrations(reports: DataFrame) -> DataFrame:
    """Infer each missing registration from the preceding and following reports with the same address.

    A candidate (the ``witness`` column) has a registration, the same address and was received within
    a day of the row. The nearest by ``seq`` on each side supply the registration unless they conflict.
    """
    address = F.when(F.col("hex").rlike(r"\A[0-9A-Fa-f]{6}\z"), F.upper("hex")).alias(
        "address"
    )
    observations = reports.select(
        "seq", address, F.unix_micros("received_at").alias("heard_us"), "reg_number"
    )
    candidate = F.when(
        F.col("reg_number") != "", F.struct("seq", "heard_us", "reg_number")
    )
    observations = observations.withColumn("witness", candidate).drop("reg_number")

    with_address = observations.dropna(subset="address")
    missing = observations.filter("witness IS NULL").select("seq", "address")
    for name, backwards in (("before_reg", False), ("after_reg", True)):
        missing = missing.join(
            _find_nearest_registrations(with_address, backwards).toDF("seq", name),
            "seq",
            "left",
        )
    nearest_reg = F.coalesce("before_reg", "after_reg")
    status = (
        F.when(F.col("address").isNull(), "no_address")
        .when(nearest_reg.isNull(), "no_witness")
        .when(F.col("before_reg") != F.col("after_reg"), "conflict")
        .otherwise("recovered")
    )
    return missing.select(
        "*",
        status.alias("verdict"),
        F.when(status == "recovered", nearest_reg).alias("recovered_reg"),
    )


def recover_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing registrations where neighbouring reports with the same address agree."""
    return infer_registrations(Dataset(spark, data_dir).reports())


def _find_nearest_registrations(observations: DataFrame, backwards: bool) -> DataFrame:
    """Return the ``seq`` of unregistered rows and the nearest candidate's registration in one direction.

    The fast path resolves a row if the adjacent registered report is within the match window, or if
    none in that direction is close enough in time. The fallback is only needed after receiver clock jumps.
    """
    nearest_agg = F.min if backwards else F.max
    aggs = {
        "adjacent": (nearest_agg, "witness"),
        "closest_us": (nearest_agg, "witness.heard_us"),
    }
    rows = (
        Sequences.by_quantile(observations, ["address"], ["seq"])
        .with_totals(aggs, backwards=backwards)
        .rows
    )
    gap_us = (F.col("closest_us") - F.col("heard_us")) * (1 if backwards else -1)
    rows = materialize(
        rows.filter(F.col("witness").isNull() & (gap_us <= MATCH_WINDOW_US))
    )

    in_window = F.abs(F.col("adjacent.heard_us") - F.col("heard_us")) <= MATCH_WINDOW_US
    resolved = rows.filter(in_window).select("seq", "adjacent.reg_number")
    unresolved = rows.filter(~in_window)
    if unresolved.isEmpty():
        return resolved

    # Cover each row's two-day match window with aligned time buckets, at most two per power-of-two size.
    # A candidate falls in one bucket of each size, and within a bucket only seq order matters.
    candidates = observations.dropna(subset="witness").join(
        broadcast_if_small(unresolved.select("address").distinct()), "address", "semi"
    )
    level = F.explode(F.sequence(F.lit(0), F.lit(MATCH_WINDOW_US.bit_length()))).alias(
        "level"
    )
    bucketed = candidates.select("*", level).withColumn(
        "stretch", F.expr("shiftright(heard_us, level)")
    )
    probes = unresolved.select(*observations.columns, level).withColumn(
        "stretch", _boundary_buckets()
    )
    buckets = Sequences.by_quantile(
        materialize(bucketed.unionByName(probes)),
        ["address", "level", "stretch"],
        ["seq"],
    )
    matches = buckets.with_totals(
        {"found": (nearest_agg, "witness")}, backwards=backwards
    ).rows
    return resolved.union(
        matches.filter("witness IS NULL")
        .groupBy("seq")
        .agg(nearest_agg("found")["reg_number"])
    )


def _boundary_buckets() -> Column:
    """Explode to the first and last bucket at ``level`` fully contained in the row's match window."""
    first_bucket = F.expr(f"shiftright(heard_us - {MATCH_WINDOW_US} - 1, level) + 1")
    last_bucket = F.expr(f"shiftright(heard_us + {MATCH_WINDOW_US} + 1, level) - 1")
    return F.explode(
        F.when(first_bucket <= last_bucket, F.array(first_bucket, last_bucket))
    )
