"""Dealer name history, rebuilt from the raw feed because the dimension is SCD Type 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlot.functions.columns import all_not_null, cast_to_date
from starlot.functions.sales import sale_date, version_struct
from starlot.operators.joins import lookup_join
from starlot.operators.newest import newest
from starlot.operators.windows import lead, row_number, lag, sliced_window
from starlot.schema import GRAIN
from starlot.scratch import staged


def build_name_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of dealer names, each valid from first use to the next change."""
    with_previous_name = sliced_window(
        _select_name_records(bronze),
        ["dealer_id"],
        ["modified_at"],
        ties_to=["row_id"],
        before=lag("dealer_name"),
    )
    name_changes = staged(
        with_previous_name.filter(~F.equal_null("dealer_name", "before")).select(
            "dealer_id", "dealer_name", F.col("modified_at").alias("valid_from")
        )
    )
    versions = sliced_window(
        name_changes,
        ["dealer_id"],
        ["valid_from"],
        place=row_number(),
        valid_to=lead("valid_from"),
    )
    version_no = F.col("place").cast("int").alias("version_no")
    return versions.select(
        "dealer_id", version_no, "dealer_name", "valid_from", "valid_to"
    )


def sales_with_names(bronze: DataFrame) -> DataFrame:
    """Return each sale with the dealer name as of the end of the sale date and the current name.

    The as-of lookup runs on one row per dealer and calendar day, and the result is equi-joined
    back to the sales.
    """
    join_keys = ["dealer_id", "sale_date"]
    dated_sales = bronze.withColumn("sale_date", sale_date())
    name_records = _select_name_records(bronze).select(
        "dealer_id",
        cast_to_date("modified_at").alias("sale_date"),
        version_struct("dealer_name").alias("seen"),
    )
    daily_names = (
        name_records.unionByName(
            dated_sales.select(join_keys), allowMissingColumns=True
        )
        .groupBy(F.hash(*join_keys), *join_keys)
        .agg(F.max("seen").dealer_name.alias("name"))
    )
    as_of_window = Window.partitionBy("dealer_id").orderBy("sale_date")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    name_lookup = daily_names.select(
        *join_keys,
        F.last("name", ignorenulls=True).over(as_of_window).alias("name_at_sale"),
        F.last("name", ignorenulls=True).over(full_window).alias("name_now"),
    )
    sales = newest(dated_sales, GRAIN).select("row_id", *join_keys)
    return lookup_join(
        sales, name_lookup, join_keys, null_safe=True, skewed_like=dated_sales
    )


def _select_name_records(bronze: DataFrame) -> DataFrame:
    name_records = bronze.filter(all_not_null(["dealer_id", "dealer_name"]))
    return name_records.select("dealer_id", "dealer_name", "modified_at", "row_id")
