"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before any comparison. They are then bucketed by blocks of bits, so
that any two within the Hamming radius share a bucket (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", 2007). Each bucket is split into shards of bounded size, a
BK-tree is built per shard, and each tree is joined to the shards of its bucket for searching.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.frames import get_shuffle_partitions
from starlot.llm import batches, bk_tree, corpus
from starlot.operators.components import connected_components
from starlot.operators.joins import fits_broadcast, lookup_join
from starlot.scratch import staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
# More blocks are used when the average bucket size for unrelated fingerprints would exceed this.
_TARGET_BUCKET_SIZE = 32
_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    minimum id in the connected component. The search is exact for any ``tree_size``. The ``group``
    column is null for documents with no near duplicates and otherwise unique to the component.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are
    never truncated, and a tied bit is 0. Duplicate rows get identical results. Null ids are ignored
    when choosing ``component_id``, so it is null only if all ids in the component are null. Extra
    columns are ignored, and empty input gives empty output.
    """
    fingerprints = staged(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = staged(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    edges = staged(
        link_fingerprints(
            distinct_fingerprints.select("fingerprint"), max_distance, tree_size
        )
    )
    components = connected_components(edges).toDF("fingerprint", "leader")
    duplicates = staged(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("n > 1 OR leader IS NOT NULL")
        .select(
            "fingerprint", "first", F.coalesce("leader", "fingerprint").alias("group")
        )
    )
    component_ids = duplicates.groupBy("group").agg(
        F.min("first").alias("component_id")
    )
    component_lookup = staged(
        lookup_join(duplicates.drop("first"), component_ids, ["group"])
    )
    grouped = lookup_join(fingerprints, component_lookup, ["fingerprint"])
    return grouped.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns of ``docs``.

    The row with the minimum id is kept, with null ids ordered last. Ties between rows with the same
    id are broken by row hash.
    """
    members = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group IS NOT NULL"
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("stays")
    keep_flags = staged(
        members.select(*corpus.KEY_COLUMNS, "group", is_canonical).distinct()
    )
    unique_docs, candidates = corpus.split_by_findings(docs, keep_flags)

    # Treat each ungrouped row as a singleton group, so the candidates are scanned only once.
    singleton_key = F.when(F.col("group").isNull(), F.struct(*corpus.KEY_COLUMNS))
    deduplicated = (
        candidates.filter("stays IS NOT FALSE")
        .groupBy("group", singleton_key)
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return corpus.unpack_rows(
        unique_docs.select("row").union(deduplicated.select("row"))
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    including duplicates. Only ASCII letters are lower-cased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            texts = batches.each(batch["text"].cast(pa.binary()))
            fingerprint_bytes = b"".join(
                _compute_simhash(text, shingle_words) for text in texts
            )
            column = pa.array(np.frombuffer(fingerprint_bytes, "<i8"))
            yield batch.select(["doc_id", "text_hash"]).append_column(
                "fingerprint", column
            )

    texts = corpus.select_text_columns(docs).withColumn("text_hash", corpus.text_hash())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` connecting fingerprints within ``radius``, directly or transitively.

    ``fingerprints`` must be distinct and materialised. Each search of a tree by a shard emits only
    a spanning forest of its matches, so a dense cluster of near duplicates does not produce a
    quadratic number of edges.
    """
    trees = staged(_build_bk_trees(_shard_buckets(fingerprints, radius, tree_size)))
    # Distance is symmetric, so a shard probes only its own tree and the later ones in its bucket.
    target_shard = F.explode(F.sequence("shard", F.col("shards") - 1)).alias("shard")
    probes = trees.select("bucket", target_shard, F.col("nodes").alias("probes"))
    probes = probes.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "bucket", "shard"
    )
    build_side = F.broadcast(trees) if fits_broadcast(trees) else trees

    def search_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            edges = []
            for probes, nodes, parents in zip(*map(batches.each, batch.columns)):
                tree = bk_tree.BKTree(_to_unsigned(nodes), parents)
                edges += _build_spanning_forest(
                    [x, *tree.within(x, radius)] for x in _to_unsigned(probes)
                )
            a, b = np.array(edges, np.uint64).view(np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    searches = probes.join(build_side, ["bucket", "shard"]).select(
        "probes", "nodes", "parents"
    )
    return searches.mapInArrow(search_batches, "a long, b long").distinct()


def build_bucket_masks(radius: int, fingerprint_count: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    The differing bits affect at most ``radius`` blocks, and there is a mask for each combination of
    the remaining blocks.
    """
    if not 0 <= radius < _FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1} bits"
        )
    blocks_per_mask = 1
    while (
        fingerprint_count
        > _TARGET_BUCKET_SIZE
        << _FINGERPRINT_BITS * blocks_per_mask // (blocks_per_mask + radius)
    ):
        blocks_per_mask += 1
    block_count = blocks_per_mask + radius
    blocks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, block_count))
        for offset in range(block_count)
    ]
    return [sum(mask_blocks) for mask_blocks in combinations(blocks, blocks_per_mask)]


def _shard_buckets(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Collect fingerprints as ``nodes`` per ``bucket`` and ``shard``, skipping size-1 buckets."""
    masks = (
        np.array(build_bucket_masks(radius, fingerprints.count()), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    shard_counts = bucket_sizes.select(
        "bucket", F.ceil(F.col("count") / tree_size).alias("shards")
    )
    return (
        lookup_join(members, shard_counts, ["bucket"], "inner")
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("nodes"))
    )


def _build_bk_trees(shards: DataFrame) -> DataFrame:
    @F.arrow_udf("array<int>")
    def compute_parents(nodes: pa.Array) -> pa.Array:
        parent_indices = [
            bk_tree.build_parent_indices(_to_unsigned(values))
            for values in batches.each(nodes)
        ]
        return pa.array(parent_indices, pa.list_(pa.int32()))

    return shards.withColumn("parents", compute_parents("nodes"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, ``lower`` converts only A to Z and ``split`` recognises only ASCII whitespace.
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _to_unsigned(values: list[int]) -> list[int]:
    return [value % (1 << _FINGERPRINT_BITS) for value in values]


def _build_spanning_forest(
    neighbourhoods: Iterable[list[int]],
) -> list[tuple[int, int]]:
    """Merge overlapping ``neighbourhoods`` and link each node to its component's minimum node."""
    component_by_node: dict[int, list[int]] = {}
    for nodes in neighbourhoods:
        component = []
        for node in nodes:
            if (other := component_by_node.setdefault(node, [node])) is not component:
                smaller, component = sorted((component, other), key=len)
                component += smaller
                component_by_node.update(dict.fromkeys(smaller, component))
    components = [
        sorted(component)
        for node, component in component_by_node.items()
        if node == component[0]
    ]
    return [(root, node) for root, *others in components for node in others]
