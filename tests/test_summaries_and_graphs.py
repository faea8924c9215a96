"""Tests for Bloom filters, stratified sampling and connected components."""

from collections import defaultdict

from starlot.operators import bloom
from starlot.operators.components import connected_components
from starlot.operators.sampling import stratified_sample
from starlot.scratch import staged
from tests.support import values


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(each_spark):
    keys_df = each_spark.range(40_000).selectExpr("id", "string(id % 7) AS other")
    key_columns = ["id", "other"]
    block_count = bloom.required_block_count(20_000)
    blocks = bloom.build(keys_df.filter("id < 20000"), key_columns, block_count)
    candidates_df = bloom.probe(
        keys_df, key_columns, blocks, block_count, "maybe"
    ).filter("maybe")
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.filter("id >= 20000").count() < 100


def test_sample_has_exact_size_per_stratum_and_ignores_row_order(spark):
    stratum_expr = (
        "CASE WHEN id < 30000 THEN 'large' WHEN id < 30101 THEN 'small' END AS kind"
    )
    df = spark.range(30_102).selectExpr("id", stratum_expr)
    sample_df = stratified_sample(df, ["kind"], "id", one_in=100)
    sizes = values(sample_df.groupBy("kind", "stratum_rows").count())
    assert sizes == [(None, 1, 1), ("large", 30_000, 300), ("small", 101, 2)]
    assert 120 <= sample_df.filter("id < 15000").count() <= 180
    assert values(stratified_sample(df.repartition(3), ["kind"], "id", 100)) == values(
        sample_df
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (5, 4), (2000, 2000)], "a int, b int"
    )
    nodes_by_component = defaultdict(list)
    for node, component_id in values(connected_components(edges_df)):
        nodes_by_component[component_id].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(201)),
        list(range(1000, 1300)),
        [2000],
    ]


def test_connected_components_of_small_graph_are_written_to_single_file(wide_spark):
    edges_df = staged(wide_spark.range(100).selectExpr("id AS a", "id + 100 AS b"))
    components_df = connected_components(edges_df)
    assert len(components_df.inputFiles()) == 1
    assert values(components_df.groupBy("leader").count(), "count") == [2] * 100
