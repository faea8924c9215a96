"""Deduplication that shuffles full rows only for duplicate keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators import bloom
from starlot.operators.joins import fits_broadcast
from starlot.scratch import staged


def reduce_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Compute ``reducer(df, keys)``. The reducer must leave rows with a unique key unchanged.

    A first pass shuffles only the key hashes to find duplicates. Rows known to be unique then
    bypass the reducer. ``df`` is read several times, so it must be materialised.
    """
    if fits_broadcast(df):
        return reducer(df, keys)
    counts = df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    duplicate_hashes = staged(counts.filter("count > 1").select("key_hash"))
    possible_duplicates, unique_rows = bloom.split_by_hashes(df, duplicate_hashes, keys)
    return unique_rows.unionByName(reducer(possible_duplicates, keys))
