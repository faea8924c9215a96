"""Bloom filter pre-check that identifies definitely new sales without scanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starlot.functions.columns import all_not_null
from starlot.operators import bloom
from starlot.schema import FACT_KEYS
from starlot.sources.table import Table


def write_key_bloom_filter(fact: DataFrame, path: str) -> None:
    """Write a Bloom filter of the fact table's composite keys, using about two bytes per key."""
    block_count = bloom.required_block_count(fact.count())
    blocks = bloom.build(fact.filter(all_not_null(FACT_KEYS)), FACT_KEYS, block_count)
    Table(fact.sparkSession, path, bloom.BLOCK_SCHEMA).replace(
        blocks, block_count=block_count
    )


def flag_maybe_stored(keyed_sales: DataFrame, path: str) -> DataFrame:
    """Add a ``maybe_stored`` flag. Sales where it is false can be appended without a merge."""
    bloom_table = Table(keyed_sales.sparkSession, path, bloom.BLOCK_SCHEMA)
    block_count = bloom_table.current().notes["block_count"]
    return bloom.probe(
        keyed_sales, FACT_KEYS, bloom_table.read(), block_count, "maybe_stored"
    )
