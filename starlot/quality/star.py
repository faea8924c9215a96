"""Integrity checks on the stored star schema, and reconciliation against the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.frames import union_by_name
from starlot.functions.columns import all_not_null, total
from starlot.functions.sales import explode_member_keys, version_struct
from starlot.operators.joins import lookup_join, prefilter_by_keys
from starlot.plans.star_joins import (
    Dimensions,
    union_dimensions,
    with_all_matching_keys,
    with_dimension_attributes,
    drop_labels,
)
from starlot.schema import FACT_KEYS, GRAIN, MEASURES
from starlot.scratch import staged

_MEMBER_ID = ["dim_name", "member_id"]
_MEMBER_KEY = ["dim_name", "member_key"]


def find_duplicate_keys(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate values of ``keys`` with their ``fact_rows`` count. Nulls compare equal."""
    return (
        fact.groupBy(*keys)
        .agg(F.count("*").alias("fact_rows"))
        .filter(F.col("fact_rows") > 1)
    )


def find_duplicate_rows(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return full rows with duplicate non-null ``keys``, and the count per key as ``key_rows``."""
    duplicate_keys = find_duplicate_keys(fact, keys).withColumnRenamed(
        "fact_rows", "key_rows"
    )
    return lookup_join(fact, duplicate_keys, keys, "inner")


def find_incoming_duplicates(
    silver: DataFrame, dimensions: Dimensions, fact: DataFrame
) -> DataFrame:
    """Return silver rows that have duplicate keys after surrogate key lookup, before any merge.

    ``blocks_merge`` flags rows whose keys already exist in the fact table: merging them without
    deduplication would fail.
    """
    keyed = with_all_matching_keys(silver, dimensions).filter(all_not_null(FACT_KEYS))
    keyed = staged(keyed.select("row_id", *FACT_KEYS, *MEASURES))
    duplicate_keys = staged(
        find_duplicate_keys(keyed, FACT_KEYS).withColumnRenamed("fact_rows", "key_rows")
    )
    existing = prefilter_by_keys(
        fact.select(FACT_KEYS), duplicate_keys, FACT_KEYS
    ).distinct()
    flagged = duplicate_keys.join(
        existing.withColumn("blocks_merge", F.lit(True)), FACT_KEYS, "left"
    )
    return lookup_join(
        keyed, flagged.fillna({"blocks_merge": False}), FACT_KEYS, "inner"
    )


def find_orphan_keys(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return fact keys that are null or not in their dimension, with row count and revenue."""
    key_totals = (
        fact.select(explode_member_keys(), "revenue")
        .groupBy(*_MEMBER_KEY)
        .agg(F.count("*").alias("fact_rows"), total("revenue").alias("total_revenue"))
    )
    orphans = key_totals.join(union_dimensions(dimensions), _MEMBER_KEY, "left_anti")
    return orphans.withColumnRenamed("member_key", "orphan_key")


def audit_dimensions(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Summarize each dimension: row count, null ids, duplicate ids, unused rows and next key."""
    used_keys = (
        fact.select(explode_member_keys()).distinct().withColumn("used", F.lit(True))
    )
    id_stats = (
        union_dimensions(dimensions)
        .join(used_keys, _MEMBER_KEY, "left")
        .groupBy(*_MEMBER_ID)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("used").isNull()).alias("unused"),
            F.max("member_key").alias("greatest_key"),
        )
    )
    # Add a placeholder per dimension so that empty dimensions still appear in the result.
    placeholders = fact.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([dimension.name for dimension in dimensions])).alias("dim_name")
    )
    has_id = F.col("member_id").isNotNull()
    return (
        union_by_name([id_stats, placeholders])
        .groupBy("dim_name")
        .agg(
            total("rows").alias("member_rows"),
            total(F.when(~has_id, F.col("rows"))).alias("null_id_rows"),
            F.count_if(has_id & (F.col("rows") > 1)).alias("repeated_ids"),
            total("unused").alias("unused_rows"),
            (F.zeroifnull(F.max("greatest_key")) + 1).alias("next_key"),
        )
    )


def reconcile(bronze: DataFrame, fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compare the latest feed versions with the fact table, aggregating by date id and status.

    Only rows with all four ids are included. The two sides are unioned and grouped rather than
    joined, so one shuffle picks the latest versions and counts duplicate fact rows without fan-out.
    """
    source = bronze.select(
        *GRAIN, version_struct("revenue", "units_sold").alias("feed")
    )
    target = with_dimension_attributes(fact, drop_labels(dimensions)).select(
        *GRAIN, "revenue", "units_sold"
    )
    grouped = (
        union_by_name([source, target])
        .filter(all_not_null(GRAIN))
        .groupBy(F.hash(*GRAIN), *GRAIN)
    )
    comparison = grouped.agg(
        F.max("feed").alias("feed"),
        F.count_if(F.isnull("feed")).alias("fact_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
    )
    measures_match = F.equal_null("feed.revenue", "revenue") & F.equal_null(
        "feed.units_sold", "units_sold"
    )
    status = (
        F.when(F.col("fact_rows") == 0, "feed_only")
        .when(F.isnull("feed"), "fact_only")
        .when(F.col("fact_rows") > 1, "repeated")
        .when(measures_match, "equal")
        .otherwise("different")
    )
    return comparison.groupBy("date_id", status.alias("verdict")).agg(
        F.count("*").alias("grain_count"),
        total("feed.revenue").alias("feed_revenue"),
        total("revenue").alias("fact_revenue"),
    )


def preview_members(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Classify each id and name pair in ``sales`` as new, same or renamed in its dimension.

    Every dimension must have a label. A ``name_count`` above 1 means the sales contain
    conflicting names for that id.
    """
    member_structs = [
        F.struct(
            F.lit(dimension.name).alias("dim_name"),
            F.col(dimension.id).alias("member_id"),
            F.col(dimension.label).alias("member_name"),
        )
        for dimension in dimensions
    ]
    pairs = staged(sales.select(F.inline(F.array(*member_structs))).distinct())
    name_counts = pairs.groupBy(*_MEMBER_ID).agg(F.count("*").alias("name_count"))
    existing = union_dimensions(dimensions).withColumnsRenamed(
        {"member_key": "stored_key", "member_label": "stored_name"}
    )
    status = (
        F.when(F.col("stored_key").isNull(), "new")
        .when(F.equal_null("member_name", "stored_name"), "same")
        .otherwise("renamed")
    )
    with_counts = lookup_join(pairs, name_counts, _MEMBER_ID, null_safe=True)
    joined = lookup_join(with_counts, existing, _MEMBER_ID, skewed_like=pairs)
    return joined.withColumn("verdict", status).select(
        *_MEMBER_ID, "member_name", "stored_key", "stored_name", "verdict", "name_count"
    )
