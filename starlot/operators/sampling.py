"""Stratified samples of an exact size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlot.operators.joins import lookup_join
from starlot.scratch import staged

CELL_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], unique_id: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) rows per stratum of size n, adding n as ``stratum_rows``.

    The rows with the lowest hashes of ``unique_id`` are selected, so the sample does not depend on
    row order. A histogram of the hashes' leading bits identifies the buckets that contain sampled
    rows; only those buckets are ranked, each separately. ``df`` is read twice.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(unique_id, F.lit(seed)), 1)
    # Hashes above twice the sampling fraction are only selected in tiny strata, so share a bucket.
    max_bucket = F.lit(math.ceil(2 * 2**CELL_BITS / one_in))
    bucketed = df.withColumn(
        "_cell", F.least(F.shiftright(row_hash, 63 - CELL_BITS), max_bucket)
    )
    bucket_keys = [*strata, "_cell"]

    stratum_window = Window.partitionBy(*strata)
    histogram = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            F.sum("count").over(stratum_window).alias("stratum_rows"),
            (
                F.sum("count").over(stratum_window.orderBy("_cell")) - F.col("count")
            ).alias("_lower_lots"),
        )
    )
    sampled_buckets = staged(
        histogram.filter(F.col("_lower_lots") * one_in < F.col("stratum_rows"))
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(row_hash, unique_id)
    )
    return (
        lookup_join(bucketed, sampled_buckets, bucket_keys, "inner", null_safe=True)
        .withColumn("_lower_lots", F.col("_lower_lots") + rank_in_bucket - 1)
        .filter(F.col("_lower_lots") * one_in < F.col("stratum_rows"))
        .drop("_cell", "_lower_lots")
    )
