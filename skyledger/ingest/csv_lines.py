"""Header-based parsing of CSV files stored as rows of ``file_id``, ``line_no`` and ``line``.

Spark's CSV reader applies one header to all files, but each of these files has its own. Headers are
joined to lines on file and block to limit skew: even when the headers are too large to broadcast,
each join key covers at most one block of a large file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.functions.text import empty_to_null, split_cells
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.storage.workspace import materialize

LINES_PER_BLOCK = 100_000


class CsvLines:
    """Parser that extracts ``column_names`` from CSV files whose first line is a header.

    If a header contains duplicate column names, the last occurrence is used.
    """

    def __init__(self, lines: DataFrame, column_names: Sequence[str]):
        def find_column_index(name: Column) -> Column:
            position_from_end = F.nullifzero(
                F.array_position(F.reverse("titles"), name)
            )
            return (F.size("titles") - position_from_end).cast("int")

        self._names = column_names
        self._lines = lines.withColumn(
            "block", F.floor(F.col("line_no") / LINES_PER_BLOCK)
        )
        self._blocks = materialize(
            self._lines.groupBy("file_id", "block")
            .agg(
                F.min(F.struct("line_no", "line")).alias("first"),
                F.max("line_no").alias("last_no"),
            )
            .withColumn("header", F.min("first").over(Window.partitionBy("file_id")))
            .withColumn("titles", split_cells("header.line"))
            .select(
                "file_id",
                "block",
                (F.col("first") == F.col("header")).alias("is_first"),
                F.col("header.line_no").alias("header_no"),
                "last_no",
                F.transform(F.lit(list(column_names)), find_column_index).alias(
                    "places"
                ),
                F.filter(
                    F.lit(list(column_names)),
                    lambda name: find_column_index(name).isNull(),
                ).alias("missing"),
            )
        )

    def headers(self) -> DataFrame:
        """Return one row per file with its header line number (``header_no``) and ``missing`` columns."""
        return self._blocks.filter("is_first").select("file_id", "header_no", "missing")

    def unreadable(self) -> DataFrame:
        """Return the ``file_id`` and ``line_no`` of null lines, which indicate unclosed quotes."""
        return self._lines.filter("line IS NULL").select("file_id", "line_no")

    def line_ranges(self) -> DataFrame:
        """Return the ``first`` and ``last`` line number of each file."""
        return self._blocks.groupBy("file_id").agg(
            F.min("header_no").alias("first"), F.max("last_no").alias("last")
        )

    def cells(self, stops: DataFrame | None = None) -> DataFrame:
        """Extract the requested columns from each non-empty data line, as strings.

        Empty cells, missing trailing cells and columns absent from the header become null. If ``stops``
        has a (``file_id``, ``line_no``) row for a file, only the lines before that line are read.
        """
        blocks = self._blocks.select("file_id", "block", "header_no", "places")
        line_filter = (F.col("line") != "") & (F.col("line_no") > F.col("header_no"))
        if stops is not None:
            blocks = blocks.join(
                stops.selectExpr("file_id", "line_no AS stop_no"), "file_id", "left"
            )
            line_filter &= F.col("stop_no").isNull() | (
                F.col("line_no") < F.col("stop_no")
            )
        # Use a single array: one expression per column would make the generated method too large for the JIT.
        selected_cells = F.transform(
            "places", lambda index: empty_to_null(F.get("cells", index))
        )
        column_exprs = (
            f"picked[{i}] AS `{name}`" for i, name in enumerate(self._names)
        )
        return (
            self._lines.join(broadcast_if_small(blocks), ["file_id", "block"])
            .filter(line_filter)
            .select(
                "file_id",
                "line_no",
                "places",
                evaluate_once(split_cells("line")).alias("cells"),
            )
            .select("file_id", "line_no", evaluate_once(selected_cells).alias("picked"))
            .selectExpr("file_id", "line_no", *column_exprs)
        )
