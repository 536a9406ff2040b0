"""Helpers for writing column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
MergeableAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def floor_to_multiple(number: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step`` using exact arithmetic; null on overflow."""
    return F.try_subtract(number, F.pmod(number, F.lit(step)))


def nulls_for_missing_fields(
    schema: StructType, existing_cols: Sequence[str]
) -> dict[str, Column]:
    """Return a typed null for each field of ``schema`` that is missing from ``existing_cols``."""
    return {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_cols
    }


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in a generator to prevent re-evaluation. Use directly inside ``select``.

    Catalyst inlines an ordinary column's expression into every filter that it pushes down. A
    generator blocks this predicate pushdown, so an expensive parse runs only once per row.
    """
    return F.explode(F.array(expression))
