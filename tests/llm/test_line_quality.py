import zlib
from itertools import product

import numpy as np
import pytest

from starlot.llm import crf, line_quality, queries
from tests.llm.support import (
    documents,
    frame,
    prose,
    read_table_rows,
    make_edge_case_documents,
    with_conflicting_columns,
    write_tables,
)

LENGTHS = np.array([3, 0, 1, 5])


def make_random_chains():
    rng = np.random.default_rng(0)
    model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    return model, rng.normal(size=(9, 3)), rng.integers(2, size=9)


def shouted(seed: int) -> str:
    """Generate synthetic low-quality text: uppercase words with exclamation marks."""
    return " ".join(f"{word}!!" for word in prose(seed).upper().split())


def test_marginals_and_likelihood_match_brute_force():
    model, features, labels = make_random_chains()
    non_start_indices = np.array([1, 2, 5, 6, 7, 8])

    def compute_weight(y):
        transition_scores = model.transitions[
            y[non_start_indices - 1], y[non_start_indices]
        ]
        return np.exp(features @ model.weights @ y + transition_scores.sum())

    labellings = np.array(list(product((0, 1), repeat=9)))
    weights = np.array([compute_weight(y) for y in labellings])
    assert model.marginals(features, LENGTHS) == pytest.approx(
        weights @ labellings / weights.sum()
    )
    loss, _ = crf.loss_and_gradient(model, features, labels, LENGTHS)
    assert loss == pytest.approx(-np.log(compute_weight(labels) / weights.sum()))


def test_gradient_matches_finite_differences():
    model, features, labels = make_random_chains()
    loss, gradient = crf.loss_and_gradient(model, features, labels, LENGTHS)
    for delta, derivative in zip(np.eye(7) * 1e-6, gradient):
        transitions = model.transitions + delta[:4].reshape(2, 2)
        perturbed_model = crf.LinearChainCRF(model.weights + delta[4:], transitions)
        perturbed_loss, _ = crf.loss_and_gradient(
            perturbed_model, features, labels, LENGTHS
        )
        assert (perturbed_loss - loss) / 1e-6 == pytest.approx(derivative, abs=1e-4)


@pytest.mark.parametrize("data", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.document_quality_scores])
def test_every_document_gets_a_score(query, data, result):
    ids = [row["doc_id"] for row in read_table_rows(result.folder, "documents")]
    assert sorted(row.doc_id for row in result.rows) == sorted(ids)
    for row in result.rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("query", [queries.document_quality_scores])
def test_held_out_recall_is_high_for_both_labels(query, data, result):
    predicted = {row.doc_id: row.predicted for row in result.rows if row.held_out}
    labels = [
        row
        for row in read_table_rows(result.folder, "labels")
        if row["doc_id"] in predicted
    ]
    for label in (0, 1):
        correct = [
            predicted[row["doc_id"]] == label
            for row in labels
            if row["quality"] == label
        ]
        assert np.mean(correct) > 0.95


@pytest.mark.parametrize("data", ["sf0.001"])
@pytest.mark.parametrize("query", [queries.document_quality_scores])
def test_held_out_labels_and_metadata_do_not_affect_scores(
    query, data, result, spark, tmp_path
):
    held_out = {row.doc_id for row in result.rows if row.held_out}
    labels = [
        {**row, "quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in read_table_rows(result.folder, "labels")
    ]
    docs = [
        {**row, "source": None, "lang": "xx"}
        for row in read_table_rows(result.folder, "documents")
    ]
    rescored = query(spark, write_tables(tmp_path, documents=docs, labels=labels))
    assert sorted(rescored.collect()) == sorted(result.rows)


def test_lines_are_scored_individually_and_weighted_by_length(spark):
    generators = [shouted, prose]
    rows = documents(
        "\n".join(generators[i % 2](3 * i + j) for j in range(3)) for i in range(100)
    )
    labels = [{**row, "quality": i % 2} for i, row in enumerate(rows)] * 2 + [
        {"quality": 1}
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    model = line_quality.train(docs, frame(spark, labels, "labels"))

    lines = [prose(500), prose(501), prose(502), shouted(503), shouted(504)]
    (mixed,) = line_quality.score(
        frame(spark, documents(["\n\n".join(lines)])), model
    ).collect()
    assert np.round(mixed.line_scores).tolist() == [1, 1, 1, 0, 0]
    assert mixed.score == pytest.approx(
        np.average(mixed.line_scores, weights=[*map(len, lines)])
    )

    edge_cases = make_edge_case_documents()
    scored = line_quality.score(
        with_conflicting_columns(frame(spark, edge_cases)), model
    ).collect()
    assert [row.doc_id for row in scored] == [row["doc_id"] for row in edge_cases]
    assert [row.score for row in scored[:3]] == [0, 0, 0] and scored[
        13
    ].score == scored[14].score
