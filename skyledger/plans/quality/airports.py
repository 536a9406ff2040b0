"""Data quality checks for the airport file, with the number of reports each issue affects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, is_valid_position
from skyledger.functions.text import empty_to_null
from skyledger.ingest.airports import (
    parse_airport_lines,
    build_airport_lookup,
    dedupe_airports,
    cast_airport_coordinates,
)
from skyledger.operators.quantiles import cumulative_counts, quantile
from skyledger.plans.positions import positioned
from skyledger.schemas import LANDED, SCHEDULED
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize


def find_missing_airports(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per airport code that appears in reports but not in the lookup.

    ``suggestion`` is the trimmed, uppercased code, if that is in the lookup. The position is
    estimated from on-ground reports at the airport, using the median to be robust to outliers.
    """

    def build_endpoint(side: str, ground_status: str) -> Column:
        on_ground = (F.col("status") == ground_status).alias("on_ground")
        return F.struct(
            F.lit(side).alias("end"), F.col(f"{side}_iata").alias("code"), on_ground
        )

    endpoints = F.inline(
        F.array(build_endpoint("dep", SCHEDULED), build_endpoint("arr", LANDED))
    )
    unmatched = materialize(
        reports.select(endpoints, "reg_number", "lat", "lng")
        .dropna(subset="code")
        .join(airports.select(F.col("iata").alias("code")), "code", "left_anti")
    )
    counts = unmatched.groupBy("code").agg(
        F.count_if(F.col("end") == "dep").alias("dep_reports"),
        F.count_if(F.col("end") == "arr").alias("arr_reports"),
        F.count_distinct("reg_number").alias("aircraft"),
    )
    coordinates = positioned(unmatched.filter("on_ground")).unpivot(
        "code", ["lat", "lng"], "axis", "degrees"
    )
    medians = (
        cumulative_counts(coordinates, ["code", "axis"], "degrees")
        .groupBy("code")
        .pivot("axis", ["lat", "lng"])
        .agg(quantile("degrees", 50))
        .toDF("code", "likely_lat", "likely_lon")
    )
    known_codes = airports.select(F.col("iata").alias("suggestion"))
    with_suggestions = counts.join(
        known_codes, F.upper(F.trim("code")) == F.col("suggestion"), "left"
    )
    return with_suggestions.join(medians, "code", "left")


def validate_airport_file(raw_airports: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per airport file line and failed check, with the report count for its code."""
    checks = {
        "no_code": empty_to_null("iata").isNull(),
        "superseded": F.col("line_no") < F.col("last_line_no"),
        "bad_coordinate": F.col("lat").isNull() | F.col("lon").isNull(),
        "off_globe": ~is_valid_position(Point("lat", "lon")),
        "no_country": empty_to_null("country_code").isNull(),
        "no_name": empty_to_null("name").isNull(),
    }
    last_lines = raw_airports.groupBy("iata").agg(
        F.max("line_no").alias("last_line_no")
    )
    lines = cast_airport_coordinates(raw_airports).join(last_lines, "iata", "left")
    return _add_report_counts(
        lines.select(
            "line_no", _explode_matching_labels(checks).alias("fault"), "iata"
        ),
        reports,
    )


def diff_airport_lookups(
    old_lookup: DataFrame, new_lookup: DataFrame, reports: DataFrame
) -> DataFrame:
    """Diff two lookups, returning one row per code and change type with the code's report count."""

    def nest_attributes(airports: DataFrame, alias: str) -> DataFrame:
        text_cols = (
            empty_to_null(name).alias(name) for name in ("name", "country_code")
        )
        return airports.select(
            "iata",
            F.struct(*text_cols, F.struct("lat", "lon").alias("place")).alias(alias),
        )

    def has_changed(field: str) -> Column:
        return old.isNotNull() & new.isNotNull() & ~old[field].eqNullSafe(new[field])

    old, new = F.col("old"), F.col("new")
    changes = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "renamed": has_changed("name"),
        "moved": has_changed("place"),
        "other_country": has_changed("country_code"),
    }
    joined = nest_attributes(old_lookup, "old").join(
        nest_attributes(new_lookup, "new"), "iata", "full"
    )
    return _add_report_counts(
        joined.select("iata", _explode_matching_labels(changes).alias("change")),
        reports,
    )


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes missing from the airport file, with a suggested correction or estimated location."""
    dataset = Dataset(spark, data_dir)
    return find_missing_airports(
        dataset.reports(), build_airport_lookup(dataset.airports())
    )


def airport_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airport file's validation failures and the number of reports each one affects."""
    dataset = Dataset(spark, data_dir)
    return validate_airport_file(dataset.airports(), dataset.reports())


def airport_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in the next version of the airport file before it is applied."""
    dataset = Dataset(spark, data_dir)
    new_lookup = dedupe_airports(parse_airport_lines(dataset.airport_csv_lines()))
    return diff_airport_lookups(
        dedupe_airports(dataset.airports()), new_lookup, dataset.reports()
    )


def _explode_matching_labels(conditions: dict[str, Column]) -> Column:
    return F.explode(
        F.array_compact(
            F.array(
                *(F.when(condition, label) for label, condition in conditions.items())
            )
        )
    )


def _add_report_counts(findings: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the number of reports whose departure or arrival code matches each finding's ``iata``."""
    codes = reports.select(
        F.explode(F.array_distinct(F.array("dep_iata", "arr_iata"))).alias("iata")
    )
    with_counts = findings.join(codes.groupBy("iata").count(), "iata", "left")
    return with_counts.select(*findings.columns, F.zeroifnull("count").alias("reports"))
