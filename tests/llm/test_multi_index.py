import numpy as np
import pytest

from starlot.llm import multi_index, queries
from starlot.llm.codebooks import Codebooks
from tests.llm.support import frame, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows


def brute_force_knn(rows: list[dict], k: int = 5) -> list[tuple]:
    vectors = {row["vec_id"]: np.array(row["embedding"] or [], float) for row in rows}
    valid = {i: x for i, x in vectors.items() if np.isfinite(x).all() and x.any()}
    ids = np.array(list(valid))
    matrix = np.array(list(valid.values()))
    neighbours = []
    for query_id, query in valid.items():
        if query_id % 50 == 0:
            norms = np.linalg.norm(matrix, axis=1) * np.linalg.norm(query)
            scores = (matrix * query).sum(axis=1) / norms
            top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
            neighbours += [
                (query_id, rank, ids.item(i), scores.item(i))
                for rank, i in enumerate(top_k, 1)
            ]
    return neighbours


def recall(actual, expected) -> float:
    return len({(x[0], x[2]) for x in actual} & {(x[0], x[2]) for x in expected}) / len(
        expected
    )


def make_embedding_rows(vectors) -> list[dict]:
    return [
        {"vec_id": i, "embedding": x}
        for i, x in enumerate(np.float32(vectors).tolist())
    ]


@pytest.mark.parametrize("data", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.nearest_embeddings])
def test_search_is_exact_when_table_is_smaller_than_candidate_list(query, data, result):
    assert_same_rows(
        result.rows, brute_force_knn(read_table_rows(result.folder, "embeddings"))
    )


@pytest.mark.parametrize("data", ["sf0.1"])
@pytest.mark.parametrize("query", [queries.nearest_embeddings])
def test_recall_against_brute_force(query, data, result):
    expected = brute_force_knn(read_table_rows(result.folder, "embeddings"))
    assert len(result.rows) == len(expected) and recall(result.rows, expected) >= 0.9


def test_cells_are_visited_once_in_ascending_distance_order():
    points = np.random.default_rng(0).normal(size=(200, 7))
    codebooks = Codebooks.fit(points, 9)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    for point, cell in zip(points[:20], codebooks.cells_of(points)):
        order = list(codebooks.traverse(point))
        assert order == np.argsort(((centroids - point) ** 2).sum(axis=1)).tolist()
        assert order[0] == cell


def test_clustered_vectors_reach_high_recall_with_short_candidate_list(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(300, 16))[rng.integers(300, size=12_000)]
    rows = make_embedding_rows(centroids + 0.3 * rng.normal(size=centroids.shape))
    df = frame(spark, rows, "embeddings")
    index = multi_index.build_index(df, sample_size=3000)
    list_length = multi_index.estimate_list_length(index, 5)
    actual = multi_index.search(
        index, df.filter("vec_id % 50 = 0"), 5, list_length
    ).collect()
    assert index.cell_sizes.sum() == 12_000 and list_length < 1200
    assert recall(actual, brute_force_knn(rows)) >= 0.95


def test_skewed_cell_is_split_across_blocks_and_ties_break_by_smaller_id(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 6))
    vectors[::3] = vectors[0]
    rows = make_embedding_rows(vectors)
    invalid_rows = [
        {"vec_id": None, "embedding": [1.0] * 6},
        {"vec_id": 5000, "embedding": [1.0]},
    ]
    df = with_conflicting_columns(
        frame(spark, rows + rows[:60] + invalid_rows, "embeddings")
    )
    index = multi_index.build_index(df)
    neighbours_df = multi_index.search(index, df.filter("vec_id % 50 = 0"), 5, 3000)
    assert_same_rows(neighbours_df.collect(), brute_force_knn(rows))


def test_search_handles_fewer_than_k_candidates_and_extreme_magnitudes(spark):
    rows = [(0, [3e200]), (1, [-1e-200]), (2, [5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    neighbours_df = multi_index.search(
        multi_index.build_index(df), df.filter("vec_id = 0"), 5, 10
    )
    assert_same_rows(neighbours_df.collect(), [(0, 1, 2, 1.0), (0, 2, 1, -1.0)])
