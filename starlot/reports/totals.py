"""Totals across dealers and model categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.columns import all_not_null, total
from starlot.plans.star_joins import Dimensions, with_dimension_attributes, drop_labels
from starlot.schema import MODEL


def cube(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned sales by every combination of year, category and dealer, with subtotals.

    ``rolled_up`` is the grouping id bitmask that distinguishes subtotals from actual nulls: 4 for
    year, 2 for category and 1 for dealer. Sales are pre-aggregated so that the cube's eightfold
    expansion applies only to the aggregated rows.
    """
    group_keys = ["sale_year", "model_category", "dealer_id"]
    metrics = {
        "sale_count": F.count("*"),
        "total_units": total("units_sold"),
        "total_revenue": total("revenue"),
    }
    base_totals = sales.groupBy(*group_keys).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    totals = base_totals.cube(*group_keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in metrics],
    )
    return totals.select("rolled_up", *group_keys, *metrics)


def totals_by_dealer_and_category(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return fact totals, branch and day counts and average price per dealer and model category."""
    denormalized = with_dimension_attributes(fact, drop_labels(dimensions, but=MODEL))
    has_measures = all_not_null(["revenue", "units_sold"])
    priced_revenue = F.sum(F.when(has_measures, F.col("revenue")))
    priced_units = F.sum(F.when(has_measures, F.col("units_sold")))
    return denormalized.groupBy("dealer_id", "model_category").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("branch_id").alias("branch_count"),
        F.count_distinct("date_id").alias("day_count"),
        total("units_sold").alias("total_units"),
        total("revenue").alias("total_revenue"),
        F.try_divide(priced_revenue, priced_units).alias("average_price"),
    )
