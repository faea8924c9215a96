"""Table partitioning schemes. A table keeps the same scheme regardless of its size."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Partitioning:
    """One partition level, stored as ``<name>=<number>`` folders."""

    name: str
    sql: str
    """SQL expression for a row's integer partition value at this level."""


def partition_by_value(column: str) -> Partitioning:
    """Partition by the value of an integer column, so filters on it can prune partitions."""
    return Partitioning(column, column)


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition into a fixed number of evenly sized buckets."""
    return Partitioning("bucket", f"pmod(xxhash64(string({column})), {num_buckets})")


def partition_by_range(column: str, width: int) -> Partitioning:
    """Partition into ranges of ``width`` consecutive numbers, such as years or those in date ids.

    Partition values wrap around at 4096, so invalid data cannot create unbounded partitions.
    """
    number_sql = f"try_cast(regexp_extract(string({column}), '[0-9]+', 0) AS bigint)"
    return Partitioning("period", f"{number_sql} DIV {width} % 4096")
