"""Tokenization and encoding helpers for the ``text`` column. Null text is treated as empty."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"
WINDOW_BYTES = 1 << 18

_WHITE_SPACE = re.compile(rb"\s")


def text_or_empty() -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    """Count the words in the text."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def map_text_bytes(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply ``func`` to each text's bytes using a Python Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py()) for text in texts), arrow_type, size=len(texts)
        )

    return F.arrow_udf(apply, spark_type)(text_bytes())


def word_windows(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """Yield the words of ``text`` in bounded-size windows that overlap by ``overlap`` words."""
    start, words = 0, []
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + WINDOW_BYTES)
        end = separator.start() if separator else len(text)
        words = words[max(len(words) - overlap, 0) :] + text[start:end].split()
        yield words
        start = end
