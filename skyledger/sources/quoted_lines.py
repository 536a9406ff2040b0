"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines. To avoid processing a file in a
single task, each line is evaluated for both starting states. A line either preserves the quote state,
toggles it, or resets it to a fixed value. The state after a line is therefore the value of the last
reset, flipped once for each toggle since, which can be computed with two running aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import has_unclosed_quote
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.sequences import Sequences
from skyledger.storage.workspace import materialize

MAX_RECORD_LINES = 100_000
LINES_PER_CHUNK = 100_000


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge each record's lines into one row of ``file_id``, ``line_no`` (of its first line) and ``line``.

    Line numbers must be contiguous. If a quote is not closed within ``MAX_RECORD_LINES`` lines, the rest
    of the file is dropped: its last row has the malformed record's first line number and a null ``line``.
    """
    if lines.filter(has_unclosed_quote("line")).isEmpty():
        return lines
    spans = materialize(_find_multiline_spans(lines))
    is_closed = F.col("last_no") - F.col("first_no") < MAX_RECORD_LINES
    span_lines = spans.filter(is_closed).select(
        "file_id",
        "first_no",
        F.explode(F.sequence("first_no", "last_no")).alias("line_no"),
    )
    malformed = (
        spans.filter(~is_closed.eqNullSafe(True))
        .groupBy("file_id")
        .agg(F.min("first_no").alias("broken_no"))
    )
    tagged = (
        lines.join(broadcast_if_small(malformed), "file_id", "left")
        .filter("broken_no IS NULL OR line_no <= broken_no")
        .join(broadcast_if_small(span_lines), ["file_id", "line_no"], "left")
    )
    single_line = tagged.filter("first_no IS NULL").selectExpr(
        "file_id", "line_no", "if(line_no = broken_no, NULL, line) AS line"
    )
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    multiline = (
        tagged.filter("first_no IS NOT NULL")
        .groupBy("file_id", "first_no")
        .agg(F.array_join(ordered, "\n"))
    )
    return single_line.union(multiline)


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return ``first_no`` and ``last_no`` for each multiline record. ``last_no`` is null if unterminated."""
    from_outside = has_unclosed_quote("line").cast("int")
    from_within = has_unclosed_quote(F.concat(F.lit('"'), "line")).cast("int")
    transitions = lines.filter(F.col("line").contains('"')).select(
        "file_id",
        "line_no",
        from_outside.alias("from_outside"),
        from_within.alias("from_within"),
    )
    toggle = F.expr("int(from_outside > from_within)")
    reset = F.expr(
        "if(from_outside = from_within, struct(line_no, from_outside + swaps AS parity), NULL)"
    )
    quote_states = (
        Sequences.by_width(
            materialize(transitions), ["file_id"], ["line_no"], LINES_PER_CHUNK
        )
        .with_totals({"swaps": (F.sum, toggle)})
        .materialized()
        .with_totals({"last_setting": (F.max, reset)})
        .rows.selectExpr(
            "file_id",
            "line_no",
            "(coalesce(last_setting.parity, 0) + swaps) % 2 = 1 AS open",
        )
    )
    # A reverse running minimum finds the next line that ends outside quotes, which terminates the record.
    record_ends = Sequences.by_width(
        materialize(quote_states), ["file_id"], ["line_no"], LINES_PER_CHUNK
    ).with_totals(
        {"last_no": (F.min, F.expr("if(open, NULL, line_no)"))}, backwards=True
    )
    return (
        record_ends.rows.filter("open")
        .groupBy("file_id", "last_no")
        .agg(F.min("line_no").alias("first_no"))
    )
