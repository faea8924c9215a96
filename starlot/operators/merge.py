"""MERGE for table formats without native support, implemented with joins and windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlot.frames import estimate_size_in_bytes
from starlot.functions.columns import all_not_null
from starlot.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
)

AMBIGUOUS_MERGE_MESSAGE = "merge refused: several source rows match the stored row "


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    update: Sequence[str] | None = None,
    version: Sequence[str] = (),
    null_safe: bool = False,
    cluster_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the result. Both must have the same columns.

    Every matched target row, including duplicates, has its ``update`` columns overwritten (by
    default all non-key columns). Unmatched source rows are inserted and nothing is deleted. Null
    keys only match if ``null_safe`` is set. If ``version`` columns are given, a row is never
    replaced by an older version. Evaluation fails if multiple source rows match one target row.

    If one side is small, it is broadcast and the other is not shuffled. Otherwise each side is
    shuffled once, except for rows with hot keys, which are merged separately. Both inputs are
    read more than once, so stage the source if it is expensive to compute.

    ``cluster_by`` maps names to SQL expressions over the keys, such as a table's partitions. Rows
    with equal values are colocated in as few tasks as their size allows, so writing them needs no
    further shuffle. For large inputs, a single shuffle handles both matching and clustering.
    """
    source = source.selectExpr(
        *[f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in target.dtypes]
    )
    if update is None:
        update = [name for name in target.columns if name not in on]
    options = {"on": on, "update": update, "version": version, "null_safe": null_safe}
    options["clusters"] = {
        name: F.expr(sql) for name, sql in (cluster_by or {}).items()
    }
    join_merge = partial(_merge_with_joins, **options)
    window_merge = partial(_merge_with_window, **options)

    if fits_broadcast(source) or _is_target_much_smaller(target, source):
        return join_merge(target, source)
    hot_key_hashes = find_hot_keys(target.select(*on).union(source.select(*on)), on)
    if not hot_key_hashes:
        return window_merge(target, source)
    is_hot = F.xxhash64(*on).isin(list(hot_key_hashes))
    merged_non_hot = window_merge(target.filter(~is_hot), source.filter(~is_hot))
    return merged_non_hot.union(
        join_merge(target.filter(is_hot), source.filter(is_hot))
    )


def update_matched(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update: Sequence[str],
    *,
    version: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Return each target row once, updated if the source matches it (``WHEN MATCHED``)."""
    source_aggs = [
        F.expr(f"first(`{c}`) AS {_source_alias(c)}")
        for c in dict.fromkeys([*update, *version])
    ]
    filtered_source = prefilter_by_keys(source, target, on, null_safe=null_safe)
    source_by_key = filtered_source.groupBy(*on).agg(
        F.expr("count(*) AS _offers"), *source_aggs
    )
    joined = lookup_join(target, source_by_key, on, null_safe=null_safe)
    return _apply_source_updates(joined, on, update, version).selectExpr(
        *_quote_columns(target.columns)
    )


def get_unmatched_rows(
    source: DataFrame, target: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the source rows with no matching key in the target (``WHEN NOT MATCHED``)."""
    target_keys = target.select(*on)
    if not fits_broadcast(target_keys):
        target_keys = prefilter_by_keys(
            target_keys, source, on, null_safe=null_safe
        ).distinct()
    return lookup_join(source, target_keys, on, "left_anti", null_safe=null_safe)


def _is_target_much_smaller(target: DataFrame, source: DataFrame) -> bool:
    """Check whether the target is small enough to justify the joins reading the source twice."""
    return fits_broadcast(target) and 10 * estimate_size_in_bytes(
        target
    ) < estimate_size_in_bytes(source)


def _merge_with_joins(
    target: DataFrame, source: DataFrame, on, update, version, null_safe, clusters
) -> DataFrame:
    updated = update_matched(
        target, source, on, update, version=version, null_safe=null_safe
    )
    merged = updated.union(get_unmatched_rows(source, target, on, null_safe=null_safe))
    if not clusters:
        return merged
    clustered = merged.withColumns(clusters).hint("rebalance", *clusters)
    return clustered.selectExpr(*_quote_columns(target.columns))


def _merge_with_window(
    target: DataFrame, source: DataFrame, on, update, version, null_safe, clusters
) -> DataFrame:
    # A join requires partitioning by all its keys. A window over the union accepts range
    # partitioning on its leading keys, which colocates each cluster but can still split large ones.
    is_target = F.col("_stored")
    source_cols = list(dict.fromkeys([*update, *version]))
    combined = target.selectExpr("*", "true AS _stored").union(
        source.selectExpr("*", "false")
    )
    combined = combined.withColumns({**clusters, "_hash": F.xxhash64(*on)})
    if clusters:
        combined = combined.repartitionByRange(*clusters, "_hash")
    key_window = Window.partitionBy(*dict.fromkeys([*clusters, "_hash", *on]))
    source_values = F.when(
        ~is_target,
        F.struct(*[F.expr(f"`{c}` AS {_source_alias(c)}") for c in source_cols]),
    )
    can_match = all_not_null(on) | F.lit(null_safe)
    with_matches = combined.select(
        "*",
        F.when(is_target & can_match, F.count_if(~is_target).over(key_window)).alias(
            "_offers"
        ),
        F.first(source_values, ignorenulls=True).over(key_window).alias("_offer"),
        (F.max(is_target).over(key_window) & can_match).alias("_known"),
    )
    target_and_inserts = with_matches.filter("_stored OR NOT _known").select(
        "*", "_offer.*"
    )
    return _apply_source_updates(target_and_inserts, on, update, version).selectExpr(
        *_quote_columns(target.columns)
    )


def _apply_source_updates(
    df: DataFrame, on: Sequence[str], update: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Update target rows with exactly one source match (``_offers``), unless that match is older."""
    source_version = ", ".join(f"{_source_alias(name)} AS `{name}`" for name in version)
    is_current = (
        f"struct({source_version}) >= struct({_column_list_sql(version)})"
        if version
        else "true"
    )
    error_sql = f"raise_error(concat('{AMBIGUOUS_MERGE_MESSAGE}', to_json(struct({_column_list_sql(on)}))))"
    should_update = (
        f"CASE WHEN _offers > 1 THEN {error_sql} WHEN _offers = 1 THEN {is_current} END"
    )
    assignments = {
        name: F.expr(f"IF(_accepted, {_source_alias(name)}, `{name}`)")
        for name in update
    }
    return df.withColumn("_accepted", F.expr(should_update)).withColumns(assignments)


def _source_alias(name: str) -> str:
    return f"`_offered_{name}`"


def _column_list_sql(names: Sequence[str]) -> str:
    return ", ".join(_quote_columns(names))


def _quote_columns(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]
