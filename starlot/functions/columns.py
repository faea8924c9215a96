"""General-purpose column expressions for null handling, sums and timestamps."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return true where none of the given columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def is_blank(col_name: str) -> Column:
    """Return true for null, empty or space-only strings. The result is never null."""
    return F.col(col_name).isNull() | (F.trim(col_name) == "")


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def timestamp_ntz_lit(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def cast_to_date(col_name: str) -> Column:
    return F.col(col_name).cast("date")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return whole seconds between ``timestamp_ntz`` columns, regardless of session time zone."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")
