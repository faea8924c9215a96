"""Year-ahead forecast of monthly demand per model category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.columns import total
from starlot.scratch import staged

# Typical deviation of a category's growth from market growth, as a fraction of its yearly units.
GROWTH_SPREAD = 0.1
_CATEGORY_MONTH_KEYS = ["model_category", "sale_month"]


def aggregate_monthly_demand(sales: DataFrame) -> DataFrame:
    """Sum the units in cleaned sales by category, year and month, excluding returns.

    ``noise`` is the sampling variance of that total: the sum of squared order sizes. It is large
    in months with a fleet order.
    """
    valid_sales = sales.filter(
        "model_id IS NOT NULL AND units_sold > 0 AND sale_month BETWEEN 1 AND 12"
    )
    return valid_sales.groupBy("model_category", "sale_year", "sale_month").agg(
        F.sum("units_sold").alias("units"), F.sum(F.pow("units_sold", 2)).alias("noise")
    )


def forecast(demand: DataFrame, year: int, history_years: int = 3) -> DataFrame:
    """Compute ``forecast_units`` per category and month of ``year`` from the preceding years.

    Each category's yearly units follow a linear trend. Its growth rate is shrunk towards market
    growth, more strongly the noisier the estimate. The yearly total is then allocated to months
    using market-wide seasonality, since single categories are too small to estimate it reliably.
    """
    if history_years < 2:
        raise ValueError("a trend needs at least two years of history")
    history = demand.filter(F.col("sale_year").between(year - history_years, year - 1))
    horizon = (history_years + 1) / 2
    centered_year = F.col("sale_year") - (year - horizon)
    sum_of_squares = history_years * (history_years**2 - 1) / 12

    level = F.sum("units") / history_years
    growth = F.sum(centered_year * F.col("units")) / sum_of_squares / level
    growth_variance = (
        F.sum(centered_year**2 * F.col("noise")) / (sum_of_squares * level) ** 2
    )
    categories = history.groupBy("model_category").agg(
        level.alias("level"),
        growth.alias("own_growth"),
        (GROWTH_SPREAD**2 / (GROWTH_SPREAD**2 + growth_variance)).alias("credibility"),
    )
    market_growth = history.agg(growth).first()[0] or 0.0
    units_by_month = dict(history.groupBy("sale_month").sum("units").collect())
    total_units = sum(units_by_month.values()) or 1
    seasonality = [units_by_month.get(month, 0) / total_units for month in range(1, 13)]

    expected_growth = market_growth + F.col("credibility") * (
        F.col("own_growth") - market_growth
    )
    yearly_units = F.col("level") * F.greatest(
        1 + horizon * expected_growth, F.lit(0.0)
    )
    return categories.select(
        "*", F.posexplode(F.lit(seasonality)).alias("index", "season")
    ).select(
        "model_category",
        (F.col("index") + 1).alias("sale_month"),
        (yearly_units * F.col("season")).alias("forecast_units"),
    )


def backtest(sales: DataFrame, year: int) -> DataFrame:
    """Compare the forecast for ``year`` with actual units sold in that year and the prior year."""
    demand = staged(aggregate_monthly_demand(sales))
    actuals = demand.groupBy(*_CATEGORY_MONTH_KEYS).agg(
        total(F.when(F.col("sale_year") == year - 1, F.col("units"))).alias(
            "prior_units"
        ),
        total(F.when(F.col("sale_year") == year, F.col("units"))).alias("actual_units"),
    )
    comparison = forecast(demand, year).join(actuals, _CATEGORY_MONTH_KEYS, "left")
    comparison = comparison.fillna(0, ["prior_units", "actual_units"])
    return comparison.select(*actuals.columns, "forecast_units")
