import bisect
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starlot.llm import queries, sharding
from starlot.llm.balanced_tree import BalancedTree
from tests.llm.support import (
    documents,
    frame,
    prose,
    read_table_rows,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_best_fit(sizes, capacity) -> Counter:
    """Run naive best-fit-decreasing bin packing and return the item count per (size, bin)."""
    free_space, assignments = [], Counter()
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        _, bin_id = min(candidates, default=(0, len(free_space)))
        free_space += [capacity] * (not candidates)
        free_space[bin_id] -= size
        assignments[size, bin_id] += 1
    return assignments


def get_shard_sizes(assignments) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(x.slot for x in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row.size for row in shards[shard]) for shard in range(len(shards))]


@pytest.mark.parametrize("data", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.document_shards])
def test_assigns_every_document_and_colocates_duplicates(query, data, result):
    texts = {
        x["doc_id"]: (x["text"] or "").encode()
        for x in read_table_rows(result.folder, "documents")
    }
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes") for i, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in result.rows], expected)
    assert len({(texts[row.doc_id], row.shard) for row in result.rows}) == len(
        set(texts.values())
    )
    sizes = get_shard_sizes(result.rows)
    assert len(sizes) <= 8 and all(sizes)
    assert data != "sf0.01" or len(sizes) == 8 and max(sizes) < 1.001 * min(sizes)


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_per_item_packing(seed):
    rng = random.Random(seed)
    sizes = rng.choices(rng.sample(range(1, 130), 15), k=rng.randint(1, 400))
    histogram = sorted(Counter(sizes).items(), reverse=True)
    runs = sharding.best_fit_decreasing(histogram, 100)
    actual = Counter(
        (x.size, x.first_bin + i // x.per_bin) for x in runs for i in range(x.count)
    )
    assert actual == reference_best_fit(sizes, 100)
    for num_bins in (1, 8, 500):
        assert (
            max(
                x
                for _, x in reference_best_fit(
                    sizes, sharding.find_bin_capacity(histogram, num_bins)
                )
            )
            < num_bins
        )


def test_tree_matches_sorted_list_and_stays_balanced():
    tree = BalancedTree()
    keys = list(range(2000))
    rng = random.Random(0)
    for key in keys:
        tree.add(key)
    for _ in range(3000):
        index = bisect.bisect_left(keys, bound := rng.uniform(0, 2100))
        assert tree.pop_at_least(bound) == (
            keys.pop(index) if index < len(keys) else None
        )
        tree.add(key := rng.uniform(0, 500))
        bisect.insort(keys, key)
        assert tree.height <= 1.45 * len(keys).bit_length()


def test_fixed_capacity_shards_match_reference_best_fit(each_spark):
    rows = documents(prose(seed, 5 + seed % 40) for seed in range(400))
    assignments = sharding.assign_shards(
        frame(each_spark, rows), capacity=1000
    ).collect()
    assert Counter((x.size, x.shard) for x in assignments) == reference_best_fit(
        [x.size for x in assignments], 1000
    )
    assert max(get_shard_sizes(assignments)) <= 1000


def test_skewed_group_leaves_other_shards_balanced(wide_spark):
    text_expr = "IF(id % 3 = 0, 'same!', string(id)) AS text"
    docs = wide_spark.range(90_000).selectExpr("id AS doc_id", text_expr)
    hot_size, *others = get_shard_sizes(
        sharding.assign_shards(docs, shards=8).collect()
    )
    assert (
        hot_size == 6 * 30_000
        and len(others) == 7
        and max(others) < 1.001 * min(others)
    )


def test_edge_case_rows_are_written_to_shards_by_group(spark, tmp_path):
    docs = with_conflicting_columns(frame(spark, make_edge_case_documents()))
    assignments = sharding.assign_shards(
        docs, shards=3, group=F.col("source")
    ).collect()
    sharding.write_shards(
        docs, path := str(tmp_path / "out"), shards=3, group=F.col("source")
    )
    written_df = spark.read.parquet(path)
    assert (
        len(get_shard_sizes(assignments)) == 3
        and written_df.select("source", "shard").distinct().count() == 4
    )
    assert_same_rows(
        written_df.select("doc_id", "shard").collect(),
        [(x[0], x.shard) for x in assignments],
    )
    assert_same_rows(written_df.drop("shard").collect(), docs.drop("shard").collect())
