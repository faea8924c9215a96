"""Repair a star schema whose dimensions have multiple surrogate keys for one business id."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.frames import union_by_name
from starlot.functions.columns import all_not_null
from starlot.operators.joins import lookup_join
from starlot.plans.warehouse import Warehouse
from starlot.schema import DIMENSIONS, FACT_KEYS, Dimension
from starlot.scratch import staged
from starlot.session import run_concurrently


def repair_duplicate_members(warehouse: Warehouse) -> DataFrame:
    """Keep each id's smallest key, then remap and deduplicate the fact rows.

    The mapping from removed to surviving keys is appended to the ``removed_keys`` audit folder.
    The fact table is written before the dimensions, so a failure in between leaves no orphaned
    foreign keys and a rerun completes the repair. Returns the repaired fact rows with
    ``merged_rows``, the number of original rows merged into each.
    """
    spark = warehouse.spark
    audit = warehouse.audit("removed_keys")
    dim_key_maps = [
        _build_key_map(dim, members)
        for dim, members in warehouse.read_dimensions().items()
    ]
    key_map = audit.read_run(audit.append(union_by_name(dim_key_maps)))
    replacements = {
        dim: key_map.filter(F.col("dim_name") == dim.name).select(
            F.col("removed_key").alias(dim.key), "surviving_key"
        )
        for dim in DIMENSIONS
    }

    fact = remapped = warehouse.fact.read()
    for dim, replacement in replacements.items():
        remapped = (
            lookup_join(remapped, replacement, [dim.key], skewed_like=fact)
            .withColumn(dim.key, F.coalesce("surviving_key", dim.key))
            .drop("surviving_key")
        )
    repaired = staged(deduplicate_fact_rows(remapped))
    warehouse.fact.replace(
        repaired, reserved_keys=_get_keys_to_reserve(warehouse, key_map)
    )

    def delete_duplicate_members(dimension: Dimension) -> None:
        table = warehouse.dimensions[dimension]
        table.replace(
            table.read().join(replacements[dimension], dimension.key, "left_anti")
        )

    run_concurrently(
        spark, [partial(delete_duplicate_members, dim) for dim in DIMENSIONS]
    )
    return repaired


def deduplicate_fact_rows(fact: DataFrame) -> DataFrame:
    """Deduplicate on the four dimension keys, keeping the highest revenue, then the most units.

    Rows with a null key may be different sales, so they are all retained.
    """
    order_columns = ["revenue", "units_sold"]
    other_columns = [
        name for name in fact.columns if name not in [*FACT_KEYS, *order_columns]
    ]
    deduplicated = (
        fact.filter(all_not_null(FACT_KEYS))
        .groupBy(*FACT_KEYS)
        .agg(
            F.max(F.struct(*order_columns, *other_columns)).alias("row"),
            F.count("*").alias("merged_rows"),
        )
        .select(*FACT_KEYS, "row.*", "merged_rows")
    )
    null_key_rows = fact.filter(~all_not_null(FACT_KEYS)).withColumn(
        "merged_rows", F.lit(1)
    )
    return deduplicated.unionByName(null_key_rows)


def _build_key_map(dimension: Dimension, members: DataFrame) -> DataFrame:
    keys = members.select(dimension.id, dimension.key).filter(
        F.col(dimension.id).isNotNull()
    )
    duplicate_ids = (
        keys.groupBy(dimension.id)
        .agg(
            F.min(dimension.key).alias("surviving_key"), F.count("*").alias("key_count")
        )
        .filter(F.col("key_count") > 1)
    )
    return (
        lookup_join(keys, duplicate_ids, [dimension.id], "inner")
        .filter(F.col(dimension.key) != F.col("surviving_key"))
        .select(
            F.lit(dimension.name).alias("dim_name"),
            F.col(dimension.key).alias("removed_key"),
            "surviving_key",
        )
    )


def _get_keys_to_reserve(
    warehouse: Warehouse, key_map: DataFrame
) -> dict[str, int | None]:
    """Return the highest reserved or removed key for each dimension.

    Copies of the star schema may still reference a removed key, so it must never be reused.
    """
    reserved = dict(warehouse.reserved_keys())
    for dim_name, max_removed_key in (
        key_map.groupBy("dim_name").max("removed_key").collect()
    ):
        if reserved.get(dim_name) is None or reserved[dim_name] < max_removed_key:
            reserved[dim_name] = max_removed_key
    return reserved
