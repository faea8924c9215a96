"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents form a word stream, in seeded random order and repeated as needed. The
stream is truncated at the source's target and split into blocks, giving an exact block quota.
A binary tree over the output shards splits the quotas at each node with a multivariate
hypergeometric draw, equivalent to shuffling all blocks and partitioning them. Each shard traverses
only its own path (Sanders et al., "Efficient parallel random sampling", 2018) to get a disjoint
range of each source's permuted blocks. Documents are then shuffled within each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.frames import get_shuffle_partitions
from starlot.llm import batches, corpus
from starlot.operators.joins import equi_join
from starlot.operators.windows import running_sum, sliced_window
from starlot.scratch import staged

MAX_SOURCES = 100_000

# NumPy's sampler needs a population under one billion. Larger mixes use bigger blocks to fit.
_MAX_BLOCKS = 900_000_000
_KEY_COLUMNS = (*corpus.KEY_COLUMNS, "source")

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixPlan:
    """The sampled documents, their repetitions and their shard assignments. Contains no text."""

    documents: DataFrame
    """One row per distinct document, with ``size``, ``rows``, ``source_size`` and ``target``."""
    draws: DataFrame
    """One row per sampled occurrence, with its ``shard`` and within-shard sort key ``lot``."""
    shards: int


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that allocates ``total_share`` of all words across sources by ``weights``.

    Sources without a weight are excluded. ``weights`` may also be a callable, which receives up to
    ``MAX_SOURCES`` sources in code point order with null last. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight.

    A document is sampled whole in each epoch where its midpoint falls before the target, so a
    source misses its target by at most half a document. ``shards`` defaults to the session's
    shuffle partition count. The same rows and ``seed`` give the same mix regardless of partitioning.

    Null is treated as a separate source. Null text has size 0 and is sampled along with adjacent
    documents. Duplicate rows are sampled together as one longer document. Null ids are handled like
    any other id, extra columns are ignored, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    shards = shards or get_shuffle_partitions(spark)
    size = corpus.word_count(corpus.text()).cast("long").alias("size")
    distinct_docs = (
        docs.select(*_key(), size)
        .groupBy(*_KEY_COLUMNS, "size")
        .agg(F.count("*").alias("rows"))
    )
    sort_key = F.xxhash64(F.lit(seed), *corpus.KEY_COLUMNS)
    distinct_docs = staged(
        distinct_docs.withColumns(
            {"words": F.col("size") * F.col("rows"), "lot": sort_key}
        )
    )

    sizes = _collect_source_sizes(distinct_docs)
    weights = weights(list(sizes)) if callable(weights) else weights
    limits = [max_epochs * word_count for word_count in sizes.values()]
    word_budget = Fraction(total_share) * sum(sizes.values())
    targets = allocate_by_weight(
        word_budget, [weights.get(source, 0) for source in sizes], limits
    )
    sources = {
        "source": pa.array(sizes, pa.string()),
        "source_no": pa.array(range(len(sizes)), pa.int64()),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array(targets, pa.float64()),
    }
    ordered_docs = sliced_window(
        distinct_docs,
        ["source"],
        ["lot", *corpus.KEY_COLUMNS],
        end=running_sum("words"),
    )
    sources = F.broadcast(spark.createDataFrame(pa.table(sources)))
    documents = staged(
        equi_join(ordered_docs, sources, ["source"], "inner", null_safe=True)
    )

    block_words = max(block_words, math.ceil(word_budget / _MAX_BLOCKS))
    midpoint = F.expr("epoch * source_size + end - words / 2")
    sampled_docs = (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .filter(midpoint < F.col("target"))
        .withColumn("block", F.floor(midpoint / block_words))
    )
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    # Never broadcast the block table: it grows with the mix, no matter how well it compresses.
    blocks = _assign_blocks_to_shards(spark, quotas, shards, seed).hint("merge")
    sharded_docs = sampled_docs.join(blocks, ["source_no", "block"])
    draws = sharded_docs.select(
        *_KEY_COLUMNS, "shard", F.xxhash64("lot", "epoch").alias("lot")
    )
    return MixPlan(documents, draws, shards)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per draw, with one randomly ordered partition per shard."""
    packed_rows = docs.select(corpus.pack_row(), *_key())
    sampled_rows = equi_join(
        packed_rows, plan.draws, _KEY_COLUMNS, "inner", null_safe=True
    )
    return corpus.unpack_rows(
        sampled_rows.repartitionById(plan.shards, "shard").sortWithinPartitions("lot")
    )


def get_sampled_word_counts(plan: MixPlan) -> DataFrame:
    """Return the number of words sampled (``taken``) from each input row of the plan.

    The other columns are ``doc_id``, ``size``, ``source_size``, ``target`` and ``source``.
    """
    draw_counts = plan.draws.groupBy(*_KEY_COLUMNS).agg(F.count("*").alias("times"))
    return (
        equi_join(plan.documents, draw_counts, _KEY_COLUMNS, "left", null_safe=True)
        .withColumn("row_no", F.explode(F.sequence(F.lit(1), "rows")))
        .withColumn("taken", F.expr("size * coalesce(times, 0)"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``limits``."""
    if any(weight < 0 for weight in weights):
        raise ValueError("a weight cannot be negative")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    allocations = [0.0] * len(weights)
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: limits[index] / nonzero_weights[index]
    ):
        allocation = min(
            limits[index], total * nonzero_weights[index] / remaining_weight
        )
        allocations[index] = float(allocation)
        total = total - allocation
        remaining_weight = remaining_weight - nonzero_weights[index]
    return allocations


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block offsets and block counts for ``shard``.

    Each tree node has its own seed, so all shards that traverse it compute the same split.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1 and quotas.any():
        middle = (low + high) // 2
        left_capacity = middle * total // shards - low * total // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
    return offsets, quotas


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Map each source's ``block`` to a ``shard``. Shards compute their assignments independently."""
    # A stride coprime with the quota visits each block exactly once.
    shifts, min_strides = np.random.default_rng(seed).integers(
        quotas + 1, size=(2, len(quotas))
    )
    strides = [
        next(stride for stride in count(min_stride) if math.gcd(stride, quota) == 1)
        for min_stride, quota in zip(min_strides.tolist(), quotas.tolist())
    ]
    strides = np.array(strides, np.int64)

    def assign_blocks(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in incoming for shard in batch["id"].to_pylist()):
            offsets, shard_quotas = compute_shard_quotas(quotas, shards, shard, seed)
            source_ids = np.repeat(np.arange(len(quotas)), shard_quotas)
            positions = (
                offsets[source_ids]
                + np.arange(len(source_ids))
                - batches.offsets(shard_quotas)[source_ids]
            )
            block_ids = (positions * strides[source_ids] + shifts[source_ids]) % quotas[
                source_ids
            ]
            columns = [source_ids, block_ids, np.full(len(source_ids), shard, np.int32)]
            yield pa.record_batch(columns, ["source_no", "block", "shard"])

    return spark.range(shards).mapInArrow(
        assign_blocks, "source_no long, block long, shard int"
    )


def _collect_source_sizes(distinct_docs: DataFrame) -> dict[str | None, int]:
    sizes = (
        distinct_docs.groupBy("source")
        .agg(F.sum("words"))
        .orderBy(F.asc_nulls_last("source"))
    )
    if len(rows := sizes.limit(MAX_SOURCES + 1).collect()) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources to weigh")
    return dict(rows)


def _key() -> list:
    return [*corpus.key(), F.col("source").cast("string").alias("source")]
