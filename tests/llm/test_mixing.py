from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from starlot.llm import mixing, queries
from tests.llm.support import (
    documents,
    frame,
    prose,
    read_table_rows,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)


def reference_targets(sizes: dict) -> dict:
    """Allocate words by weights 5, 2, 1, redistributing any excess over 3x a source's size."""
    ordered = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(ordered)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                x: 3.0 * sizes[x] for x in uncapped if targets[x] > 3 * sizes[x]
            }
        ):
            return targets | capped
        capped |= newly_capped


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.source_mix])
def test_each_source_is_within_half_a_document_of_its_target(query, data, result):
    docs = {row["doc_id"]: row for row in read_table_rows(result.folder, "documents")}
    assert sorted(row.doc_id for row in result.rows) == sorted(docs)
    rows_by_source = defaultdict(list)
    for row in result.rows:
        assert row.size == len(split_words(docs[row.doc_id]["text"]))
        assert row.taken in [repeats * row.size for repeats in range(4)]
        rows_by_source[docs[row.doc_id]["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(row[2:4] == (sizes[source], pytest.approx(target)) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_allocate_by_weight_redistributes_excess_within_caps():
    assert mixing.allocate_by_weight(Fraction(100), [5, 2, 1, 0], [10, 50, 99, 99]) == [
        10,
        50,
        40,
        0,
    ]
    assert mixing.allocate_by_weight(Fraction(100), [1, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("shards", [1, 2, 7, 64, 2000])
def test_shard_ranges_are_balanced_disjoint_and_cover_quotas(shards):
    quotas = np.array([700, 0, 1, 299])
    allocated = np.zeros(4, int)
    for shard in range(shards):
        offsets, shard_quotas = mixing.compute_shard_quotas(
            quotas, shards, shard, seed=3
        )
        assert np.array_equal(
            offsets, allocated
        ) and shard_quotas.sum() - 1000 // shards in (0, 1)
        allocated += shard_quotas
    assert np.array_equal(allocated, quotas)


def test_shard_quota_is_hypergeometric():
    samples = [
        mixing.compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(60, rel=0.01)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_shards_are_mixed_and_independent_of_input_partitioning(spark, wide_spark):
    rows = documents(
        (prose(seed, 10) for seed in range(3000)), ("web", "web", "books", "spam")
    )

    def run_mix(docs, seed):
        mix = mixing.plan_mix(
            docs, {"web": 1, "books": 2}, shards=5, block_words=20, seed=seed
        )
        mixed_df = mixing.apply_mix(docs, mix)
        return mixed_df.selectExpr("spark_partition_id()", "source", "doc_id").collect()

    actual = run_mix(frame(spark, rows), seed=0)
    assert actual == run_mix(frame(wide_spark, rows[::-1]).repartition(7), seed=0)
    assert actual != run_mix(frame(spark, rows), seed=1)
    assert Counter(row.source for row in actual) == {"web": 1000, "books": 2000}
    assert Counter(row[0] for row in actual) == dict.fromkeys(range(5), 600)
    assert all(
        150 < n < 250
        for n in Counter(x[0] for x in actual if x.source == "web").values()
    )


def test_edge_case_rows_are_sampled_according_to_plan(each_spark):
    docs = with_conflicting_columns(frame(each_spark, make_edge_case_documents()))
    mix = mixing.plan_mix(docs, queries.source_weights)
    word_counts = mixing.get_sampled_word_counts(mix).collect()
    mixed_df = mixing.apply_mix(docs, mix)
    assert len(word_counts) == docs.count() and mixed_df.dtypes == docs.dtypes
    planned, actual = Counter(), Counter()
    for row in word_counts:
        planned[row.doc_id] += row.taken
    for row in mixed_df.collect():
        actual[row.doc_id] += len(split_words(row.text))
    assert actual == planned
