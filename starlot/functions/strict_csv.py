"""Strict parsing of RFC 4180 CSV lines.

Spark's CSV reader tolerates unescaped quotes and padded numbers. These expressions return null
instead, so a load can detect and quarantine malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null on other input or overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
