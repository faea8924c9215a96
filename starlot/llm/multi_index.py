"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Each vector is assigned to a cell (see ``codebooks``). Cells are concatenated and partitioned into
evenly sized blocks, so a skewed cell spans many blocks. Each query probes its nearest cells until
it has enough candidates and is joined to the blocks containing those cells. Only those candidates
are reranked by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlot.frames import get_shuffle_partitions, get_skew_slice_count
from starlot.llm import batches
from starlot.llm.codebooks import Codebooks
from starlot.operators.newest import newest
from starlot.scratch import staged

# Every task holds the cell size table. Its MAX_CENTROIDS ** 2 entries take at most 8 MB.
MAX_CENTROIDS = 1024
MIN_LIST_LENGTH = 1000

_ENTRIES_PER_CELL = 8
_MIN_BLOCK_ENTRIES, _MAX_BLOCK_ENTRIES = 256, 4096
_QUERIES_AT_ONCE, _PROBES_AT_ONCE = 256, 100_000
_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_PROBE_TYPE = pa.struct(
    {
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "cells": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class MultiIndex:
    codebooks: Codebooks
    entries: DataFrame
    """One row per ``vec_id``, with its ``vector`` and ``cell``."""
    cell_sizes: np.ndarray
    dimension: int


def build_index(embeddings: DataFrame, sample_size: int = 32_768) -> MultiIndex:
    """Index the ``embedding`` column, fitting codebooks on at most ``sample_size`` vectors.

    A vector is skipped if it is null, all zeros, contains a null or non-finite value, differs from
    the most common dimension, or has a null ``vec_id``. Rows are deduplicated by id, keeping the
    vector that sorts last. Extra columns are ignored, and empty input produces an empty index.
    """
    dimension_counts = (
        _filter_valid_embeddings(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dimension, row_count = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (2, 0)
    _, unit_vectors = _sample_vectors(
        _filter_valid_embeddings(embeddings), dimension, sample_size, "codebooks"
    )
    centroid_count = min(MAX_CENTROIDS, math.isqrt(row_count // _ENTRIES_PER_CELL) + 1)
    codebooks = Codebooks.fit(
        unit_vectors if row_count else np.ones((1, dimension)), centroid_count
    )

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            codebooks.cells_of(_l2_normalise(_to_scaled_matrix(vectors, dimension))),
            pa.int32(),
        )

    entries = staged(
        _prepare_vectors(embeddings, dimension).withColumn(
            "cell", assign_cell("vector")
        )
    )
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(codebooks, entries, cell_sizes, dimension)


def estimate_list_length(
    index: MultiIndex, k: int, recall: float = 0.96, trials: int = 300
) -> int:
    """Estimate the candidate list length needed to reach the target ``recall`` at ``k``.

    Recall is measured against brute-force search, using up to ``trials`` index entries as queries.
    The result is at least ``MIN_LIST_LENGTH``, since a shorter list gives negligible savings.
    """
    query_ids, unit_vectors = _sample_vectors(
        index.entries, index.dimension, trials, "trials"
    )
    ground_truth_cells = defaultdict(list)
    for row in _find_exact_neighbours(index, query_ids, unit_vectors, k).collect():
        ground_truth_cells[row.query_id].append(row.cell)

    depths = []
    for query_id, unit_vector in zip(query_ids.tolist(), unit_vectors):
        remaining_cells = ground_truth_cells[query_id]
        scanned_count = 0
        cells = index.codebooks.traverse(unit_vector)
        while remaining_cells:
            cell = next(cells)
            while cell in remaining_cells:
                remaining_cells.remove(cell)
                depths.append(scanned_count + 1)
            scanned_count += index.cell_sizes.item(cell)
    return max(
        MIN_LIST_LENGTH, int(np.quantile(depths or [0], recall, method="higher"))
    )


def search(
    index: MultiIndex, queries: DataFrame, k: int, list_length: int
) -> DataFrame:
    """Return each query's top ``k`` of ``list_length`` candidates, rounded up to whole cells.

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision
    cosine similarity. Ties go to the smaller id, and the entry with the query's own id is excluded.
    ``queries`` are validated and deduplicated as in ``build_index``; invalid ones produce no rows.
    """
    spark = queries.sparkSession
    dimension = index.dimension
    codebooks = index.codebooks
    cell_offsets = batches.offsets(index.cell_sizes)
    entries_per_slice = cell_offsets.item(-1) // get_skew_slice_count(spark)
    block_size = min(max(entries_per_slice, _MIN_BLOCK_ENTRIES), _MAX_BLOCK_ENTRIES)

    @F.arrow_udf("long")
    def assign_block(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        positions = cell_offsets[cells] + hashes.to_numpy() % (
            cell_offsets[cells + 1] - cell_offsets[cells]
        )
        return pa.array(positions // block_size)

    def build_probes(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            for start in range(0, len(batch), _QUERIES_AT_ONCE):
                query_batch = batch.slice(start, _QUERIES_AT_ONCE)
                yield from _generate_probes(
                    query_batch,
                    dimension,
                    codebooks,
                    cell_offsets,
                    list_length,
                    block_size,
                )

    def rerank(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            for probes, entries in zip(batch["probes"], batch["entries"]):
                yield _rerank(probes.values, entries.values, dimension, k)

    blocks = (
        index.entries.withColumn("block", assign_block("cell", F.xxhash64("vec_id")))
        .repartition(get_shuffle_partitions(spark), "block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("vec_id", "vector", "cell")).alias("entries"))
    )
    query_vectors = _prepare_vectors(queries, dimension).repartition(
        get_shuffle_partitions(spark), "vec_id"
    )
    schema = "block long, probes array<struct<vec_id long, vector array<double>, cells array<int>>>"
    # Row counts do not reflect the size of either side, so neither is safe to broadcast.
    probed_blocks = query_vectors.mapInArrow(build_probes, schema).join(
        blocks.hint("merge"), "block"
    )
    return _select_top_k(probed_blocks.mapInArrow(rerank, _SCORES_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return embeddings.filter(is_valid).select(vec_id, vector.alias("vector"))


def _prepare_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    return newest(
        _filter_valid_embeddings(embeddings).filter(F.size("vector") == dimension),
        ["vec_id"],
        ["vector"],
    )


def _sample_vectors(
    df: DataFrame, dimension: int, sample_size: int, salt: str
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-sample ``sample_size`` rows and return ids and distinct unit vectors in sample order."""
    valid_df = df.filter(F.size("vector") == dimension)
    sample = (
        valid_df.orderBy(F.xxhash64(F.lit(salt), "vec_id", "vector"))
        .limit(sample_size)
        .toArrow()
    )
    unit_vectors = _l2_normalise(_to_scaled_matrix(sample["vector"], dimension))
    unique_indices = np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
    return sample["vec_id"].to_numpy()[unique_indices], unit_vectors[unique_indices]


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _find_exact_neighbours(
    index: MultiIndex, query_ids: np.ndarray, unit_vectors: np.ndarray, k: int
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours and their cells for a few queries in one index scan."""
    dimension = index.dimension

    def scan(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            scores = (
                unit_vectors
                @ _l2_normalise(_to_scaled_matrix(batch["vector"], dimension)).T
            )
            top_indices = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                :, : k + 1
            ]
            neighbours = batch.select(["vec_id", "cell"]).take(top_indices.ravel())
            columns = {
                "query_id": np.repeat(query_ids, top_indices.shape[1]),
                "vec_id": neighbours["vec_id"],
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                "cell": neighbours["cell"],
            }
            yield pa.record_batch(columns)

    scores = index.entries.mapInArrow(scan, f"{_SCORES_SCHEMA}, cell int")
    return _select_top_k(scores.filter("vec_id != query_id"), k)


def _generate_probes(
    queries: pa.RecordBatch,
    dimension: int,
    codebooks: Codebooks,
    cell_offsets: np.ndarray,
    list_length: int,
    block_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield probes grouped by block, listing the cells that each query searches in that block."""
    vectors = _to_scaled_matrix(queries["vector"], dimension)
    probes_by_block = defaultdict(list)
    buffered_count = 0

    def flush_probes() -> Iterator[pa.RecordBatch]:
        while probes_by_block:
            block, probes = probes_by_block.popitem()
            yield pa.record_batch(
                {"block": [block], "probes": pa.array([probes], pa.list_(_PROBE_TYPE))}
            )

    for query_id, vector, unit_vector in zip(
        queries["vec_id"].to_pylist(), vectors, _l2_normalise(vectors)
    ):
        cells_by_block = defaultdict(list)
        candidate_count = 0
        for cell in codebooks.traverse(unit_vector):
            start = cell_offsets.item(cell)
            end = cell_offsets.item(cell + 1)
            if end > start:
                for block in range(start // block_size, (end - 1) // block_size + 1):
                    cells_by_block[block].append(cell)
            if (candidate_count := candidate_count + end - start) >= list_length:
                break
        for block, cells in cells_by_block.items():
            probes_by_block[block].append((query_id, vector, np.array(cells, np.int32)))
        if (buffered_count := buffered_count + len(cells_by_block)) > _PROBES_AT_ONCE:
            buffered_count = 0
            yield from flush_probes()
    yield from flush_probes()


def _rerank(
    probes: pa.StructArray, entries: pa.StructArray, dimension: int, k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest entries from its probed cells within one block."""
    ids = entries.field("vec_id").to_numpy()
    vectors = _to_scaled_matrix(entries.field("vector"), dimension)
    cells = entries.field("cell").to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    queries = _to_scaled_matrix(probes.field("vector"), dimension)
    results = []
    for probe, query, query_norm in zip(
        probes, queries, np.linalg.norm(queries, axis=1)
    ):
        query_id = probe["vec_id"].as_py()
        candidates = np.flatnonzero(
            np.isin(cells, probe["cells"].values) & (ids != query_id)
        )
        # Unlike a matrix product, this gives identical vectors exactly equal scores.
        scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * query_norm
        )
        top_indices = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            (
                np.full(len(top_indices), query_id),
                ids[candidates[top_indices]],
                scores[top_indices],
            )
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return one vector per row, scaled by a power of two to avoid norm overflow or underflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
