"""Distinct counts, price quantiles and heavy hitters for the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.columns import all_not_null
from starlot.functions.sales import explode_member_ids, is_priced
from starlot.schema import GRAIN

# 2**14 registers give a standard error of about 0.8% using at most 16 kB per sketch.
REGISTER_BITS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
MEMBER_BUCKETS = 1 << 14
_SKETCH_COLUMNS = ["branch", "dealer", "grain"]


def build_monthly_sketches(bronze: DataFrame) -> DataFrame:
    """Count rows and build branch, dealer and sale HyperLogLog sketches per landing month."""
    # Hash the ids first because sketches ignore empty strings. xxhash64 skips nulls,
    # so the sale hash also includes a null indicator for each id.
    sale_hash = F.xxhash64(*GRAIN, *[F.col(name).isNull() for name in GRAIN])
    branch_hash, dealer_hash = (
        F.when(all_not_null([c]), F.xxhash64(c)) for c in ("branch_id", "dealer_id")
    )
    return bronze.groupBy(
        F.trunc(F.col("landed_at").cast("date"), "month").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(hash_col, REGISTER_BITS).alias(f"{name}_sketch")
            for name, hash_col in zip(
                _SKETCH_COLUMNS, [branch_hash, dealer_hash, sale_hash]
            )
        ],
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct counts from ``build_monthly_sketches`` output.

    A month may have several rows, one per batch; merging sketches does not double count.
    """
    year = F.lpad(F.year("month").cast("string"), 4, "0")
    periods = F.array(
        F.format_string("%s-%02d", year, F.month("month")), year, F.lit("all")
    )
    return (
        sketches.withColumn("period_label", F.explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(
                    f"{name}_estimate"
                )
                for name in _SKETCH_COLUMNS
            ],
        )
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate revenue-per-unit quantiles of cleaned, priced sales by category and year."""
    quantiles = F.percentile_approx(
        "rev_per_unit", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales.filter(is_priced())
        .groupBy("model_category", "sale_year")
        .agg(
            F.count("*").alias("sale_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(bronze: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return dimension members that appear in at least ``min_percent`` of rows, with row counts.

    The first pass counts rows per hash bucket. A heavy hitter can only be in a bucket that meets
    the threshold, and at most ``400 / min_percent`` buckets do. The second pass counts only the
    members of those buckets, which avoids shuffling every id. The counts are exact.
    """
    members = bronze.select(explode_member_ids()).filter(F.col("member_id").isNotNull())
    bucket = F.pmod(F.xxhash64("dim_name", "member_id"), F.lit(MEMBER_BUCKETS))
    is_heavy = F.col("count") * 100 >= bronze.count() * min_percent
    heavy_buckets = [
        row[0] for row in members.groupBy(bucket).count().filter(is_heavy).collect()
    ]
    candidates = (
        members.filter(bucket.isin(heavy_buckets))
        .groupBy("dim_name", "member_id")
        .count()
    )
    return candidates.filter(is_heavy).withColumnRenamed("count", "row_estimate")
