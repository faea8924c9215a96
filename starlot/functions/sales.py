"""Shared definitions of the sales business rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlot.schema import DIMENSIONS, VERSION_COLUMNS

FIRST_YEAR, LAST_YEAR = 1900, 9999


def model_category() -> Column:
    """Return the model id prefix before the first dash, or the whole id if it has no dash."""
    return F.substring_index("model_id", "-", 1)


def rev_per_unit() -> Column:
    """Return revenue per vehicle, or null if either measure is null or no units were sold."""
    return F.try_divide("revenue", "units_sold")


def is_priced() -> Column:
    """Return true where revenue and units are positive, excluding returns and null measures."""
    return (F.col("revenue") > 0) & (F.col("units_sold") > 0)


def has_valid_month() -> Column:
    return F.col("sale_year").between(FIRST_YEAR, LAST_YEAR) & F.col(
        "sale_month"
    ).between(1, 12)


def sale_date() -> Column:
    """Build a date from the typed year, month and day; null if invalid or outside 1900 to 9999."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(
        "sale_year", "sale_month", "sale_day", zero, zero, zero
    )
    return F.when(has_valid_month(), midnight.cast("date"))


def version_struct(*payload_cols: Column | str) -> Column:
    """Build a struct that sorts rows from oldest to newest, with ``payload_cols`` appended."""
    return F.struct(*VERSION_COLUMNS, *payload_cols)


def explode_member_ids() -> Column:
    """Unpivot a sale into four (``dim_name``, ``member_id``) rows for single-pass processing."""
    return _explode_dimensions("member_id", [dimension.id for dimension in DIMENSIONS])


def explode_member_keys() -> Column:
    """Unpivot a fact row into four (``dim_name``, ``member_key``) rows."""
    return _explode_dimensions(
        "member_key", [dimension.key for dimension in DIMENSIONS]
    )


def _explode_dimensions(alias: str, columns: list[str]) -> Column:
    entries = [
        F.struct(F.lit(dimension.name).alias("dim_name"), F.col(column).alias(alias))
        for dimension, column in zip(DIMENSIONS, columns)
    ]
    return F.inline(F.array(*entries))
