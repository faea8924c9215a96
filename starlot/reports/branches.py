"""Branch-level reports. ``sales`` must be cleaned, with one row per sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlot.functions.columns import all_not_null, total
from starlot.functions.sales import version_struct

_BRANCH_YEAR = ["branch_id", "sale_year"]


def units_by_year(sales: DataFrame) -> DataFrame:
    """Sum units by year and raw branch name, sorted by year and then by units descending."""
    totals = sales.groupBy("sale_year", "branch_name").agg(
        F.sum("units_sold").alias("total_units")
    )
    return totals.orderBy(
        F.asc("sale_year"), F.desc("total_units"), F.asc("branch_name")
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each branch's yearly units and revenue with the prior calendar year, if present."""
    yearly_totals = (
        sales.filter(all_not_null(_BRANCH_YEAR))
        .groupBy(*_BRANCH_YEAR)
        .agg(
            total("units_sold").alias("total_units"),
            total("revenue").alias("total_revenue"),
        )
    )
    branch_window = Window.partitionBy("branch_id").orderBy(
        F.col("sale_year").cast("bigint")
    )
    prior_year_window = branch_window.rangeBetween(-1, -1)
    prior = F.col("prior_revenue")
    return yearly_totals.withColumns(
        {
            "prior_units": F.sum("total_units").over(prior_year_window),
            "prior_revenue": F.sum("total_revenue").over(prior_year_window),
        }
    ).withColumn(
        "revenue_growth", F.when(prior > 0, (F.col("total_revenue") - prior) / prior)
    )


def units_by_quarter(sales: DataFrame) -> DataFrame:
    """Pivot each branch's yearly units by quarter, using the branch's latest name."""
    month = F.col("sale_month")
    units = F.col("units_sold")
    quarter = F.when(month.between(1, 12), F.ceil(month / 3)).otherwise(0)
    quarter_columns = {
        1: "q1_units",
        2: "q2_units",
        3: "q3_units",
        4: "q4_units",
        0: "undated_units",
    }
    pivoted = (
        sales.filter(F.col("branch_id").isNotNull())
        .groupBy(*_BRANCH_YEAR)
        .agg(
            F.max(version_struct("branch_name")).alias("latest"),
            *[
                total(F.when(quarter == q, units)).alias(name)
                for q, name in quarter_columns.items()
            ],
        )
    )
    latest_name = F.max("latest").over(Window.partitionBy("branch_id")).branch_name
    return pivoted.select(
        *_BRANCH_YEAR, latest_name.alias("branch_name"), *quarter_columns.values()
    )
