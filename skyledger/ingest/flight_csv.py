"""Parse flight CSV files into typed records and report the errors that prevent publishing."""

from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.text import empty_to_null, parse_decimal, parse_integer
from skyledger.ingest.csv_lines import CsvLines
from skyledger.ingest.messages import encode_messages, reshape_flights
from skyledger.schemas import CSV_RECORD_SCHEMA
from skyledger.storage.workspace import materialize

CSV_ORDER = ("file_id", "line_no")


def cast_columns(
    df: DataFrame, schema: StructType, on_error: Literal["fail", "null"] = "fail"
) -> DataFrame:
    """Cast the string columns named in ``schema`` to their declared types; empty strings become null.

    An invalid value in a numeric column fails the job. With ``on_error="null"`` it becomes null
    instead, and the column is listed in an added ``bad_columns`` array.
    """
    if on_error not in ("fail", "null"):
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    cast_exprs = {field.name: _cast_field(field) for field in schema}
    numeric_cols = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    cast_failed = {
        name: (F.col(name) != "") & cast_exprs[name].isNull() for name in numeric_cols
    }
    if on_error == "null":
        invalid_cols = F.array(
            *(F.when(cast_failed[name], name) for name in numeric_cols)
        )
        return df.withColumns(
            cast_exprs | {"bad_columns": F.array_compact(invalid_cols)}
        )
    for name in numeric_cols:
        error = F.raise_error(
            F.concat(F.lit(f"bad number in column {name}: "), F.col(name))
        )
        cast_exprs[name] = F.when(cast_failed[name], error).otherwise(cast_exprs[name])
    return df.withColumns(cast_exprs)


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return empty_to_null(field.name)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(field.name, field.dataType)
    if isinstance(field.dataType, FractionalType):
        return parse_decimal(field.name).try_cast(field.dataType)
    raise TypeError(
        f"{field.name} must be text or a number, not {field.dataType.simpleString()}"
    )


class FlightFiles(CsvLines):
    """Parser for flight CSV files, given as rows of ``file_id``, ``line_no`` and ``line``.

    A file with a missing header column is rejected entirely (``refused``). Any other file is published
    up to its first invalid number or unclosed quote (``stopped``). Neither case affects other files.
    """

    def __init__(self, lines: DataFrame):
        super().__init__(lines, CSV_RECORD_SCHEMA.names)

    def records(self) -> DataFrame:
        """Return all records from all files. Invalid numbers become null and are listed in ``bad_columns``."""
        return cast_columns(self.cells(), CSV_RECORD_SCHEMA, on_error="null")

    @cached_property
    def faults(self) -> DataFrame:
        """The first error in each refused or stopped file: ``line_no``, ``verdict`` and any affected ``columns``."""
        invalid_headers = self.headers().filter(F.size("missing") > 0)
        invalid_records = self.records().filter(F.size("bad_columns") > 0)
        header_errors = invalid_headers.select(
            "file_id", "header_no", F.lit("refused"), "missing"
        )
        cast_errors = invalid_records.select(
            "file_id", "line_no", F.lit("stopped"), "bad_columns"
        )
        quote_errors = self.unreadable().select("*", F.lit("stopped"), F.array())
        return materialize(
            header_errors.union(cast_errors)
            .union(quote_errors)
            .toDF("file_id", "line_no", "verdict", "columns")
            .groupBy("file_id")
            .agg(F.min(F.struct("line_no", "verdict", "columns")).alias("first"))
            .select("file_id", "first.*")
        )

    def publishable(self) -> DataFrame:
        """Return the records that precede the first error in each file."""
        return cast_columns(self.cells(stops=self.faults), CSV_RECORD_SCHEMA)

    def messages(self) -> DataFrame:
        """Encode each publishable record as a message."""
        return encode_messages(
            reshape_flights(self.publishable(), CSV_ORDER), CSV_ORDER
        )
