"""CSV parsing expressions for validating raw lines before a schema is applied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.times import parse_instant

# Matches a field and its leading comma. An unterminated quote consumes the rest of the line.
_FIELD_PATTERN = r',((?:"[^"]*+"?+)*+[^,]*+)'

# Accepted text format for each numeric type.
NUMBER_PATTERNS = {
    "bigint": r"^[+-]?\d+\z",
    "double": r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and unquote each field."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``bigint``, ``double``, ``timestamp`` or ``string``, returning null if it is invalid.

    This is stricter than a cast, which accepts surrounding whitespace, ``NaN`` and type suffixes such as ``1d``.
    """
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return parse_instant(text)
    return F.when(text.rlike(NUMBER_PATTERNS[data_type]), text).try_cast(data_type)
