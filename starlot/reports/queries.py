"""Queries that run the reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlot.plans.silver import clean_sales
from starlot.reports import branches, dealer_names, dealers, totals
from starlot.sources import lake


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per year and branch name, sorted by units descending within each year."""
    return branches.units_by_year(clean_sales(lake.bronze(spark, data_dir)))


def branch_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's units and revenue with the prior year."""
    return branches.year_over_year(clean_sales(lake.bronze(spark, data_dir)))


def branch_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each branch's yearly units into one column per quarter."""
    return branches.units_by_quarter(clean_sales(lake.bronze(spark, data_dir)))


def top_dealers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dealers per year and model category, with their market share."""
    return dealers.top_per_category(clean_sales(lake.bronze(spark, data_dir)))


def dealer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's monthly, year-to-date and trailing three-month revenue."""
    return dealers.running_revenue(clean_sales(lake.bronze(spark, data_dir)))


def dealer_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dealer an ABC class by cumulative revenue share."""
    return dealers.classify_dealers_by_revenue(
        clean_sales(lake.bronze(spark, data_dir))
    )


def dealer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's name history with validity periods (SCD Type 2)."""
    return dealer_names.build_name_history(lake.bronze(spark, data_dir))


def sales_with_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the dealer name as of the sale date and the current name."""
    return dealer_names.sales_with_names(lake.bronze(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals by year, model category and dealer, with all subtotals."""
    return totals.cube(clean_sales(lake.bronze(spark, data_dir)))


def star_sales_by_dealer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact totals, branch and day counts and average price per dealer and model category."""
    fact = lake.fact(spark, data_dir)
    dimensions = lake.dimensions(spark, data_dir)
    return totals.totals_by_dealer_and_category(fact, dimensions)
