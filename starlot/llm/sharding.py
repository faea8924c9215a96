"""Sharding by best-fit-decreasing bin packing, without splitting groups across shards.

Best fit is sequential, but items of equal size can be packed in bulk: the best-fitting bin for one
of them remains the best fit until it is full. The packing is therefore computed on the histogram of
group sizes, and each group's shard is derived from its rank among groups of the same size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm import corpus
from starlot.llm.balanced_tree import BalancedTree
from starlot.operators.joins import lookup_join
from starlot.operators.windows import row_number, sliced_window
from starlot.scratch import staged

# Sizes are rounded up to this many significant bits. This wastes at most 0.013% of a shard and
# keeps the histogram under 420,000 rows for any input.
SIZE_BITS = 14


class PackingRun(NamedTuple):
    """A run of ``count`` items of equal ``size``, from ``first_rank``, in consecutive bins."""

    size: int
    first_rank: int
    count: int
    first_bin: int
    per_bin: int


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its UTF-8 byte length plus one. With ``capacity``, the packing uses as few
    shards of that size as it can. With ``shards``, it finds a capacity just large enough for that
    shard count, which balances the shard sizes. Rows with the same ``group`` key (the text by
    default) get consecutive slots in the same shard; a group that exceeds the capacity gets its own
    shard. Slots are contiguous and zero-based within each shard.

    Null texts are treated as empty. Duplicate rows and null ids each get a slot. Ties are broken by
    group hash and then by id. Extra columns are ignored, and empty input gives empty output.
    """
    crc = F.crc32(corpus.text()).alias("text_crc32")
    row_no = F.monotonically_increasing_id().alias("row_no")
    items = staged(docs.select("doc_id", *_size_and_group(group), crc, row_no))
    assignments = staged(
        lookup_join(items, assign_groups_to_shards(items, capacity, shards), ["group"])
    )
    order_cols = ["group", "doc_id", "text_crc32", "row_no"]
    ranked = sliced_window(assignments, ["shard"], order_cols, place=row_number())
    return ranked.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "place - 1 AS slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, sharded as in ``assign_shards``.

    Each shard is a ``shard=<n>`` partition, and any existing ``shard`` column is overwritten. Spark
    splits a large shard across multiple tasks and files.
    """
    rows = docs.select(corpus.pack_row(), *_size_and_group(group))
    items = staged(rows.drop("row"))
    assignments = lookup_join(
        rows,
        assign_groups_to_shards(items, capacity, shards),
        ["group"],
        skewed_like=items,
    )
    with_shard = assignments.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    )
    corpus.unpack_rows(with_shard).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def assign_groups_to_shards(
    items: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Assign a ``shard`` to each ``group``. ``items`` must be materialised, with ``size`` > 0."""
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    groups = staged(
        items.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    )
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    runs = best_fit_decreasing(
        histogram, capacity or find_bin_capacity(histogram, shards)
    )
    columns = {
        name: pa.array([getattr(run, name) for run in runs], pa.int64())
        for name in PackingRun._fields
    }

    ranked = sliced_window(groups, ["size"], ["group"], place=row_number())
    run_table = items.sparkSession.createDataFrame(pa.table(columns))
    return staged(
        lookup_join(ranked, run_table, ["size"], "inner", skewed_like=groups)
        .filter("place - first_rank BETWEEN 1 AND count")
        .selectExpr(
            "group", "int(first_bin + (place - first_rank - 1) DIV per_bin) AS shard"
        )
    )


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[PackingRun]:
    """Pack items into their best-fitting bins, given ``(size, count)`` pairs, largest first.

    Ties are broken by lowest bin index. An oversized item gets its own bin.
    """
    bins_by_free_space = BalancedTree()
    bin_count = 0
    runs = []
    for size, count in histogram:
        rank = 0
        while rank < count:
            free_space, bin_index = bins_by_free_space.pop_at_least((size, 0)) or (
                max(capacity, size),
                bin_count,
            )
            bin_count = max(bin_count, bin_index + 1)
            packed_count = min(count - rank, free_space // size)
            bins_by_free_space.add((free_space - packed_count * size, bin_index))
            if rank and (packed_count, bin_index) == (
                runs[-1].per_bin,
                _end_bin(runs[-1]),
            ):
                runs[-1] = runs[-1]._replace(count=runs[-1].count + packed_count)
            else:
                runs.append(
                    PackingRun(size, rank, packed_count, bin_index, packed_count)
                )
            rank += packed_count
    return runs


def find_bin_capacity(histogram: Sequence[tuple[int, int]], max_bins: int) -> int:
    """Find a capacity at which the packing fits in ``max_bins``, but at one less would not."""

    def is_feasible(capacity: int) -> bool:
        return all(
            _end_bin(run) <= max_bins
            for run in best_fit_decreasing(histogram, capacity)
        )

    # Items above the average load take one bin each; the average load of the rest is a lower bound.
    remaining_size = sum(size * count for size, count in histogram)
    free_bins = max_bins
    for size, count in histogram:
        if size * free_bins > remaining_size:
            remaining_size = remaining_size - size * count
            free_bins = free_bins - count
    lower_bound = max(1, -(-remaining_size // free_bins))
    slack = 1
    while not is_feasible(lower_bound + slack):
        slack *= 8
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + slack), True, key=is_feasible
    )


def _end_bin(run: PackingRun) -> int:
    return run.first_bin + run.count // run.per_bin


def _size_and_group(group: Column | None) -> list[Column]:
    group_key = corpus.text() if group is None else F.to_json(F.array(group))
    size = F.octet_length(corpus.text()).cast("long") + 1
    # A hash collision is harmless: it only puts the two groups in the same shard.
    return [size.alias("size"), F.xxhash64(group_key).alias("group")]


def _round_up_size(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    step = F.call_function("shiftleft", F.lit(1).cast("long"), excess_bits)
    return size + F.pmod(-size, step)
