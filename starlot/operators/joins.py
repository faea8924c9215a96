"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.frames import estimate_size_in_bytes, get_skew_slice_count
from starlot.operators import bloom

SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 10
# Keys beyond this limit each account for under 0.1% of the rows and are joined unsalted.
MAX_SALTED_KEYS = 1000
# Allowed ratio of a broadcast table's in-memory size to its size on disk.
_TYPICAL_COMPRESSION_RATIO = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    The table is broadcast if its size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise the hot keys of ``rows`` are detected by sampling and salted. Sampling only affects
    partitioning; the result always matches a plain join.

    ``how`` is left, inner, left_semi or left_anti. ``skewed_like`` is a DataFrame with the same hot
    keys that is cheaper to sample than ``rows``, such as its source table.
    """
    if fits_broadcast(table):
        return equi_join(rows, F.broadcast(table), on, how, null_safe=null_safe)
    hot_keys = find_hot_keys(rows if skewed_like is None else skewed_like, on)
    return salted_join(rows, table, on, hot_keys, how, null_safe=null_safe)


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a left ``lookup_join`` against a materialized ``table``, optimized for a low match rate.

    If the table is too large to broadcast, ``rows`` is scanned twice and only rows that pass a
    Bloom filter of the table's keys are shuffled.
    """
    if fits_broadcast(table):
        return equi_join(rows, F.broadcast(table), on, "left")
    candidates, unmatched = bloom.split(rows, table, on)
    joined = lookup_join(candidates, table, on, skewed_like=skewed_like)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def multi_lookup_join(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to several lookup tables, sampling for hot keys only once.

    ``tables`` maps each join column to its lookup table. The hash of all join columns is used as
    the salt, unless a combination of their values is itself a hot key.
    """
    columns = list(tables)
    shuffle_columns = [name for name in columns if not fits_broadcast(tables[name])]
    keys = [columns, *[[name] for name in shuffle_columns]]
    sample_source = rows if skewed_like is None else skewed_like
    hot_composite_keys, *hot_keys = (
        hot_keys_of_each(sample_source, keys) if shuffle_columns else [{}]
    )
    salt = (
        _deterministic_salt(rows, columns)
        if hot_composite_keys
        else F.xxhash64(*columns)
    )
    for name, table in tables.items():
        if name in shuffle_columns:
            rows = salted_join(
                rows, table, [name], hot_keys[shuffle_columns.index(name)], scatter=salt
            )
        else:
            rows = equi_join(rows, F.broadcast(table), [name], "left")
    return rows


def prefilter_by_keys(
    rows: DataFrame,
    filter_keys: DataFrame,
    on: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Drop rows whose key is not in ``filter_keys``, if that saves a shuffle and adds none.

    A broadcast semi join then filters the large side during its scan. Otherwise ``rows`` is
    returned unchanged.
    """
    if fits_broadcast(rows) or not fits_broadcast(
        keys := filter_keys.select(*on).distinct()
    ):
        return rows
    return equi_join(rows, F.broadcast(keys), on, "left_semi", null_safe=null_safe)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is within the session's broadcast threshold.

    Spark only knows the size on disk, and repetitive data compresses very well, so the row count
    is also checked unless the files are far below the threshold.
    """
    size = estimate_size_in_bytes(table)
    threshold = _get_broadcast_threshold(table)
    if size > threshold or _TYPICAL_COMPRESSION_RATIO * size <= threshold:
        return size <= threshold
    return (
        table.count() * 8 * (len(table.columns) + 1)
        <= _TYPICAL_COMPRESSION_RATIO * threshold
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns with the same names, keeping the left side's join keys and column order."""
    renamed = {name: f"_right_{name}" for name in on}
    op = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"`{name}` {op} `{alias}`" for name, alias in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return ``{key hash: salt bucket count}`` for keys with too many rows for one slice."""
    return hot_keys_of_each(rows, [on])[0]


def hot_keys_of_each(
    rows: DataFrame, keys: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """Like ``find_hot_keys``, but for several lists of key columns in a single pass."""
    key_counts = (
        rows.select(F.array(*[F.xxhash64(*on) for on in keys]).alias("hashes"))
        .sample(SAMPLE_FRACTION, seed=0)
        .select(F.posexplode("hashes").alias("key_no", "key_hash"))
        .groupingSets([["key_no", "key_hash"], ["key_no"]], "key_no", "key_hash")
        .count()
    )
    top_counts = (
        key_counts.orderBy(F.desc("count"))
        .limit((MAX_SALTED_KEYS + 1) * len(keys))
        .collect()
    )
    sample_size = top_counts[0]["count"] if top_counts else 0
    rows_per_slice = max(
        sample_size / get_skew_slice_count(rows.sparkSession), MIN_SAMPLE_HITS
    )
    hot_keys = [{} for _ in keys]
    for key_index, key_hash, count in top_counts:
        if key_hash is not None and count > rows_per_slice:
            hot_keys[key_index][key_hash] = math.ceil(count / rows_per_slice)
    return hot_keys


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot_keys: Mapping[int, int],
    how: str = "left",
    *,
    null_safe: bool = False,
    scatter: Column | None = None,
) -> DataFrame:
    """Join with ``hot_keys`` salted, replicating only their ``table`` rows to each salt bucket.

    ``scatter`` is the salt source: a numeric expression that varies across a hot key's rows. If it
    depends only on their columns, unlike the default, Spark can push later filters through the
    join.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if estimate_size_in_bytes(table) <= _get_broadcast_threshold(table):
        # Force a sort-merge join, or Spark would broadcast the table based on its size on disk.
        table = table.hint("merge")
    if not hot_keys:
        return equi_join(rows, table, on, how, null_safe=null_safe)
    salt_counts = F.from_json(F.lit(json.dumps(hot_keys)), "map<string, int>")

    def get_salt_count(*key: Column | str) -> Column:
        key_hash = F.xxhash64(*key)
        is_hot = key_hash.isin(list(hot_keys))
        return F.when(is_hot, salt_counts[key_hash.cast("string")]).otherwise(1)

    scatter = _deterministic_salt(rows, on) if scatter is None else scatter
    salted = rows.withColumn("_salt", F.pmod(scatter, get_salt_count(*on)).cast("int"))
    # Equal values of different types hash differently, so cast to the key types of ``rows`` first.
    table_key = [F.col(name).try_cast(rows.schema[name].dataType) for name in on]
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), get_salt_count(*table_key) - 1))
    )
    return equi_join(salted, replicated, [*on, "_salt"], how, null_safe=null_safe).drop(
        "_salt"
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    threshold = (
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _deterministic_salt(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a salt that varies across a key's rows but is stable across task retries.

    The partition id distributes even exact duplicates. One extra column distributes rows within a
    partition; hashing all columns would prevent column pruning, and computed floats can differ on
    a retry.
    """
    stable_columns = [
        x
        for x, dtype in rows.dtypes
        if x not in on and dtype in ("bigint", "int", "string")
    ]
    return F.xxhash64(F.spark_partition_id(), *stable_columns[:1])
