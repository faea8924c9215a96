import random
from itertools import combinations

import pytest
import xxhash

from starlot.llm import bk_tree, queries, simhash
from starlot.scratch import staged
from tests.llm.support import (
    frame,
    prose,
    read_table_rows,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, max_partition_share


def fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(x.encode(), 42):064b}" for x in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(nodes, edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_pairs_within_radius(values, radius=3):
    return [
        (a, b) for a, b in combinations(set(values), 2) if (a ^ b).bit_count() <= radius
    ]


def make_fingerprint_cluster(seed: int, size: int) -> set[int]:
    """Generate fingerprints a few bit flips from a common centre to simulate near-duplicates."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 30)
    flips = (rng.sample(variable_bits, rng.randint(1, 7)) for _ in range(size))
    return {centre ^ sum(1 << bit for bit in bits) for bits in flips}


@pytest.mark.parametrize("data", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.near_duplicate_documents])
def test_components_match_brute_force(query, data, result):
    fingerprints = {
        x["doc_id"]: fingerprint(x["text"])
        for x in read_table_rows(result.folder, "documents")
    }
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    components = find_connected_components(
        min_doc_ids, find_pairs_within_radius(min_doc_ids)
    )
    expected = [
        (i, f"{x:016x}", min(map(min_doc_ids.get, components[x])))
        for i, x in fingerprints.items()
    ]
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_bk_tree_search_matches_linear_scan(radius):
    values = list(make_fingerprint_cluster(1, 400))
    tree = bk_tree.BKTree(values, bk_tree.build_parent_indices(values))
    for probe in make_fingerprint_cluster(1, 500):
        expected = [value for value in values if (value ^ probe).bit_count() <= radius]
        assert sorted(tree.within(probe, radius)) == sorted(expected)


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**12])
def test_fingerprints_within_the_radius_share_a_bucket_at_any_corpus_size(count):
    masks = simhash.build_bucket_masks(3, count)
    for bits in combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in masks)


def test_sharding_skewed_bucket_preserves_components_without_emitting_all_pairs(
    each_spark,
):
    values = make_fingerprint_cluster(2, 1500) | make_fingerprint_cluster(3, 200)
    signed = [(value - (value >> 63 << 64),) for value in values]
    fingerprints_df = staged(each_spark.createDataFrame(signed, "fingerprint long"))
    edge_rows = simhash.link_fingerprints(fingerprints_df, 3, tree_size=128).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    expected = find_pairs_within_radius(values)
    assert find_connected_components(values, edges) == find_connected_components(
        values, expected
    )
    assert len(edges) < len(expected) / 2


def test_deduplication_keeps_one_row_per_group_regardless_of_id(each_spark):
    rows = make_edge_case_documents()
    rows.append({**rows[13], "doc_id": None})
    docs = with_conflicting_columns(frame(each_spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = deduplicated_df.collect()
    assert sorted(fingerprint(x.text) for x in actual) == sorted(
        {fingerprint(x["text"]) for x in rows}
    )
    assert [row.doc_id for row in actual if row.text == prose(1)] == [
        rows[13]["doc_id"]
    ]
    assert {(row.group, row.row) for row in actual} == {("mine", "mine")}


def test_large_duplicate_group_does_not_skew_partitions(wide_spark):
    text_expr = "IF(id % 3 = 0, 'the same', concat('number ', id)) AS text"
    groups = simhash.find_near_duplicate_groups(
        wide_spark.range(30_000).selectExpr("id doc_id", text_expr)
    )
    assert max_partition_share(groups) < 1 / 6
    assert groups.filter("component_id = 0").count() == 10_000
