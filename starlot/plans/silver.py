"""Bronze to silver: deduplicate sales and add derived columns."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot import files
from starlot.frames import require_schema
from starlot.functions.sales import model_category, rev_per_unit
from starlot.operators.newest import newest, newest_with_total
from starlot.operators.repeats import reduce_duplicates
from starlot.schema import BRONZE_SCHEMA, GRAIN, SILVER_SCHEMA
from starlot.scratch import temporary_stages
from starlot.sources.runs import RunFolder

log = logging.getLogger(__name__)


def with_derived_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"model_category": model_category(), "rev_per_unit": rev_per_unit()}
    )


def clean_sales(bronze: DataFrame, *, stored: bool = False) -> DataFrame:
    """Return the latest version of each sale, with its model category and revenue per unit.

    Nothing is trimmed, case-folded or filtered: null ids, returns and invalid dates are retained.
    Set ``stored`` for materialized input, which is scanned several times to avoid shuffling sales
    that have no duplicates.
    """
    latest = (
        reduce_duplicates(bronze, GRAIN, newest) if stored else newest(bronze, GRAIN)
    )
    return with_derived_columns(latest)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read bronze Parquet data, raising on a missing column instead of filling it with nulls."""
    bronze = spark.read.parquet(path)
    require_schema(
        bronze,
        BRONZE_SCHEMA,
        "Files with just the senders' columns go through load_parquet.",
    )
    return bronze.select(BRONZE_SCHEMA.names)


def load_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, label: str | None = None
) -> int:
    """Clean the Parquet data at ``bronze_path``, append it to silver and return the run number.

    Deduplication is per run, so a sale delivered in two runs is stored twice. Jobs that read
    multiple runs use its latest row. A run with a ``label`` is appended at most once.
    """
    bronze = read_bronze(spark, bronze_path)
    silver = RunFolder(spark, silver_path, SILVER_SCHEMA)
    return append_run(silver, partial(clean_sales, bronze, stored=True), label)


def append_run(
    silver: RunFolder, clean_fn: Callable[[], DataFrame], label: str | None = None
) -> int:
    """Append the output of ``clean_fn``, release its staged data and return the run number.

    If a run with this ``label`` exists, return its number without calling ``clean_fn``.
    """
    if label is not None and (existing_run_no := silver.find(label)) is not None:
        return existing_run_no
    with temporary_stages(silver.spark):
        return silver.append(clean_fn(), label)


def compact_silver(silver: DataFrame, target_path: str) -> DataFrame:
    """Compact silver runs into fewer files with one row per sale, partitioned by ``sale_year``.

    ``stored_copies`` is the original row count of each sale. The output is published only once
    complete and the source folder is unchanged, so readers can migrate independently. Sales
    without duplicates are shuffled only once, to partition them by year.
    """
    spark = silver.sparkSession
    with_counts = silver.withColumn("stored_copies", F.lit(1))
    target_path = files.qualify_path(spark, target_path)
    staging_path = f"{target_path}.draft-{uuid.uuid4().hex}"
    with temporary_stages(spark):
        compacted = reduce_duplicates(
            with_counts, GRAIN, partial(newest_with_total, tally="stored_copies")
        )
        compacted.hint("rebalance", "sale_year").write.partitionBy("sale_year").parquet(
            staging_path
        )
    files.publish(spark, staging_path, target_path)
    return spark.read.schema(compacted.schema).parquet(target_path)


def with_units_as_text(df: DataFrame) -> DataFrame:
    """Cast ``units_sold`` to string, preserving column order, and log the resulting schema."""
    result = df.withColumn("units_sold", F.col("units_sold").cast("string"))
    log.info("schema with units as text: %s", result.schema.simpleString())
    return result
