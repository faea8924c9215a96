"""A distributed Bloom filter, stored as a table so it can scale beyond a single machine.

Each key sets bits in exactly one block, and each block is a row. Building the filter is therefore
an aggregation, and probing it is a join. Based on the blocked Bloom filter of Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.functions.columns import all_of
from starlot.schema import LONG, struct

WORD_COLUMNS = [f"word_{index}" for index in range(4)]
BLOCK_SCHEMA = struct(block=LONG, **dict.fromkeys(WORD_COLUMNS, LONG))
# With two bits set in each of four words, the false positive rate is about 0.15%.
BITS_PER_KEY = 16
# Caps the bitset at 32 MB. Exceeding the filter's capacity only raises the false positive rate.
MAX_BROADCAST_BLOCKS = 1 << 20


def required_block_count(key_count: int) -> int:
    return max(1, math.ceil(key_count * BITS_PER_KEY / (64 * len(WORD_COLUMNS))))


def build(rows: DataFrame, keys: Sequence[str], block_count: int) -> DataFrame:
    """Build a Bloom filter over the ``keys`` of ``rows`` and return its non-empty blocks."""
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items()]
    return rows.groupBy(_block_index(keys, block_count).alias("block")).agg(*words)


def probe(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: DataFrame,
    block_count: int,
    alias: str,
) -> DataFrame:
    """Add a column that is true if the filter might contain a row's ``keys``, and false otherwise.

    ``rows`` should be unique by key so that hashing distributes them evenly across blocks.
    """
    renamed = {name: f"_{name}" for name in BLOCK_SCHEMA.names}
    join_condition = _block_index(keys, block_count) == F.col(renamed["block"])
    joined = rows.join(blocks.withColumnsRenamed(renamed), join_condition, "left")
    all_set = all_of(
        F.col(renamed[x]).bitwiseAND(mask) == mask
        for x, mask in _bit_masks(keys).items()
    )
    return joined.withColumn(alias, F.coalesce(all_set, F.lit(False))).drop(
        *renamed.values()
    )


def split(
    rows: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``filter_keys`` and definite non-matches.

    ``filter_keys`` should be materialized. Matching is null-safe, and rows with equal keys go to
    the same output. ``rows`` is not shuffled, but each output scans it in full.
    """
    # Equal values of different types hash differently, so cast to the key types of ``rows`` first.
    cast_keys = [F.col(name).try_cast(rows.schema[name].dataType) for name in on]
    return split_by_hashes(rows, filter_keys.select(F.xxhash64(*cast_keys)), on)


def split_by_hashes(
    rows: DataFrame, hashes: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like ``split``, but takes a single column containing the ``xxhash64`` of each filter key."""
    if not (key_count := hashes.count()):
        return rows.limit(0), rows
    key = "_key_hash"
    block_count = min(required_block_count(key_count), MAX_BROADCAST_BLOCKS)
    blocks = F.broadcast(build(hashes.toDF(key), [key], block_count))
    probed = probe(
        rows.withColumn(key, F.xxhash64(*on)), [key], blocks, block_count, "_likely"
    )
    candidates = probed.filter("_likely")
    unmatched = probed.filter("NOT _likely")
    return candidates.drop(key, "_likely"), unmatched.drop(key, "_likely")


def _block_index(keys: Sequence[str], block_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(block_count))


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    second_hash = F.xxhash64(F.lit("bits"), *keys)

    def bit_mask(hash_index: int) -> Column:
        bit_position = (
            F.shiftright(second_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(WORD_COLUMNS)
    }
