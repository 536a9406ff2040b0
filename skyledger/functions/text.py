"""Strict parsers for numbers, CSV cells and JSON in string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from skyledger.functions.columns import ColumnOrName, as_column

_DECIMAL = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_INTEGER = r"\A *[+-]?\d+ *\z"
_CELL_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_UNCLOSED_QUOTED_CELL = r'"(?:[^"]++|"")*+'
_ENDS_IN_UNCLOSED_CELL = (
    rf'\A(?:(?:{_UNCLOSED_QUOTED_CELL}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_CELL}\z'
)

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number, allowing an exponent and surrounding spaces; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``12d``.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: ColumnOrName, data_type: DataType | str = "int") -> Column:
    """Parse an integer with no decimal point; null if invalid or out of range for ``data_type``."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def split_cells(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of cells. Supports quoted cells, with quotes escaped by doubling."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    line = as_column(line)
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA)
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, unquote)).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(line: ColumnOrName) -> Column:
    """Check whether a CSV line ends inside a quoted cell. A cell is quoted only if it starts with a quote."""
    line = as_column(line)
    return line.contains('"') & line.rlike(_ENDS_IN_UNCLOSED_CELL)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the entire string is a single well-formed UTF-8 JSON object; never null.

    Uses an empty schema because ``from_json`` recovers from some syntax errors in the fields it parses.
    """
    return _parse_wrapped_json(
        as_column(text), StructType(), despite_fault=F.lit(False)
    ).isNotNull()


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON object into a struct; null for any other input. A type mismatch nulls only that field.

    Valid input is parsed once. Only after a parse error does ``is_json_object`` parse it again, to
    distinguish a type mismatch from malformed JSON.
    """
    return _parse_wrapped_json(
        as_column(text), schema, despite_fault=is_json_object(text)
    )


def to_json_with_nulls(*fields: ColumnOrName) -> Column:
    """Serialize the fields as single-line JSON, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _parse_wrapped_json(
    text: Column, schema: StructType, despite_fault: Column
) -> Column:
    """Parse the text inside a JSON envelope, returning null unless it forms exactly one entry.

    On its own, ``from_json`` ignores trailing content after the closing brace. The envelope detects
    this by requiring the next entry to be its closing sentinel.
    """

    def unwrap_if_valid(envelope: Column) -> Column:
        is_intact = (
            F.map_keys(envelope["entries"]) == F.lit(["text", "end of frame"])
        ) & F.is_valid_utf8(text)
        return F.when(
            is_intact & (envelope["fault"].isNull() | despite_fault),
            envelope["entries"]["text"],
        )

    envelope_json = F.concat(
        F.lit('{"entries":{"text":'), text, F.lit(',"end of frame":null}}')
    )
    envelope_schema = (
        StructType()
        .add("entries", MapType(StringType(), schema))
        .add("fault", StringType())
    )
    parsed = F.from_json(
        envelope_json,
        envelope_schema,
        STRICT_JSON | {"columnNameOfCorruptRecord": "fault"},
    )
    return F.transform(F.array(parsed), unwrap_if_valid)[0]
