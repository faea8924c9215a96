"""Approximate queries over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlot.estimates import merge_screen, sketches
from starlot.plans.fact import get_fully_keyed_sales
from starlot.plans.silver import clean_sales
from starlot.schema import FACT_KEYS
from starlot.scratch import create_scratch_folder
from starlot.sources import lake
from starlot.sources.runs import RunFolder


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct branches, dealers and sales by month, year and overall from sketches."""
    monthly_sketches = sketches.build_monthly_sketches(lake.bronze(spark, data_dir))
    store = RunFolder(
        spark, create_scratch_folder(spark, "sketches"), monthly_sketches.schema
    )
    store.append(monthly_sketches)
    return sketches.estimate_distinct_members(store.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of revenue per unit for each model category and year."""
    return sketches.estimate_price_quantiles(clean_sales(lake.bronze(spark, data_dir)))


def approx_hot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the branches, dealers, models and dates that each appear in at least 1% of feed rows."""
    return sketches.find_heavy_hitters(lake.bronze(spark, data_dir))


def approx_merge_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each fully keyed sale as definitely new or possibly already in the fact table."""
    bloom_path = create_scratch_folder(spark, "key-summary")
    merge_screen.write_key_bloom_filter(lake.fact(spark, data_dir), bloom_path)
    keyed_df = get_fully_keyed_sales(
        lake.bronze(spark, data_dir), lake.dimensions(spark, data_dir)
    )
    return merge_screen.flag_maybe_stored(
        keyed_df.select("row_id", *FACT_KEYS), bloom_path
    )
