"""Tests for skew-resistant joins and the merge operator built on them."""

import random
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from starlot.frames import estimate_size_in_bytes
from starlot.operators import joins
from starlot.operators.joins import (
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
    salted_join,
)
from starlot.operators.merge import AMBIGUOUS_MERGE_MESSAGE, merge
from starlot.plans.star_joins import with_dimension_attributes
from starlot.schema import DIMENSIONS, FACT_KEYS, INT, TEXT, struct
from starlot.scratch import staged
from tests.support import (
    assert_same_rows,
    frame,
    max_partition_share,
    get_query_plan,
    values,
)

ROW_SCHEMA = struct(a=INT, b=TEXT, version=INT, value=TEXT, origin=TEXT)
JOIN_KEYS = ["a", "b"]


def make_df(spark, rows):
    return frame(spark, [dict(zip(ROW_SCHEMA.names, row)) for row in rows], ROW_SCHEMA)


def make_skewed_df(spark, num_rows=30_000, partitions=16):
    """Build a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(num_rows, numPartitions=partitions).selectExpr("id", key_expr)


def names(spark):
    return spark.range(100).selectExpr(
        "int(nullif(id, 0)) AS key", "concat('no ', id) AS name"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(shuffling_spark, how, null_safe):
    df = make_skewed_df(shuffling_spark, 6000)
    lookup_df = names(shuffling_spark)
    lookup_df = lookup_df.union(lookup_df.filter("key = 7"))
    salted_df = lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe)
    right_df = lookup_df.withColumnRenamed("key", "other")
    condition = (
        df.key.eqNullSafe(right_df.other) if null_safe else df.key == right_df.other
    )
    assert "_salt" in get_query_plan(salted_df)
    assert_same_rows(
        salted_df.collect(), df.join(right_df, condition, how).drop("other").collect()
    )


@pytest.mark.parametrize("partitions, columns", [(1, "*"), (16, "*"), (64, "key")])
def test_lookup_spreads_hot_keys_and_duplicate_rows_across_partitions(
    wide_spark, partitions, columns
):
    df = make_skewed_df(wide_spark, partitions=partitions).select(columns)
    lookup_df = names(wide_spark)
    assert len(find_hot_keys(df, ["key"])) == 2
    assert max_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_share(lookup_join(df, lookup_df, ["key"])) < 1 / 6


def test_lookup_broadcasts_only_within_size_threshold(spark):
    large_df = spark.range(10**8).selectExpr("id AS key", "-id AS name")
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(make_skewed_df(spark), names(spark), ["key"])
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(make_skewed_df(spark), large_df, ["key"])
    )


def test_small_files_with_millions_of_rows_are_not_broadcast(spark):
    compressed_df = staged(
        spark.range(6 * 10**6).selectExpr("id DIV 9999 key", "hash(id) % 8 AS name")
    )
    assert estimate_size_in_bytes(compressed_df) < 10 << 20
    assert "Broadcast" not in get_query_plan(
        lookup_join(make_skewed_df(spark), compressed_df, ["key"])
    )


def test_salted_join_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(make_skewed_df(spark), names(spark), ["key"], {}, "full")


def test_prefilter_applies_only_to_large_input_with_small_key_set(spark):
    large_df = spark.range(3 * 10**6)
    small_df = spark.range(3)
    assert values(prefilter_by_keys(large_df, small_df, ["id"])) == [0, 1, 2]
    assert prefilter_by_keys(large_df, large_df, ["id"]) is large_df
    assert prefilter_by_keys(small_df, small_df, ["id"]) is small_df


def merge_row_by_row(target, source, null_safe):
    def can_match(row):
        return null_safe or None not in row[:2]

    source_by_key = {row[:2]: row for row in source if can_match(row)}
    target_keys = {row[:2] for row in target if can_match(row)}
    merged = [row for row in source if row[:2] not in target_keys]
    for row in target:
        source_row = source_by_key.get(row[:2])
        should_update = source_row and source_row[2] >= (row[2] or 0)
        merged.append((*source_row[:4], row[4]) if should_update else row)
    return merged


@pytest.mark.parametrize("cluster_by", [None, {"a": "a", "bucket": "length(b)"}])
@pytest.mark.parametrize("hot_rows", [0, 4000])
@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_matches_row_by_row_reference(
    each_spark, null_safe, hot_rows, cluster_by
):
    rng = random.Random(3)
    keys = [(a, b) for a in [None, *range(8)] for b in [None, "", "x", "X"]]
    target_keys = rng.choices(keys, k=40) + [(1, "x"), (None, "x")] * hot_rows
    source_keys = {(1, "x"), (None, "x"), *rng.sample(keys, 25)}
    target = [
        (*key, rng.choice([None, 1, 2, 3]), "old", "target") for key in target_keys
    ]
    source = [(*key, 2, rng.choice(["new", None]), "source") for key in source_keys]

    merge_options = {
        "update": ["version", "value"],
        "version": ["version"],
        "null_safe": null_safe,
    }
    input_dfs = make_df(each_spark, target), make_df(each_spark, source)
    merged_df = merge(*input_dfs, JOIN_KEYS, cluster_by=cluster_by, **merge_options)
    assert_same_rows(merged_df.collect(), merge_row_by_row(target, source, null_safe))


def test_merge_rejects_duplicate_source_keys_only_when_matched(each_spark):
    source = make_df(
        each_spark, [(1, "x", 1, "first", "s"), (1, "x", 2, "second", "s")]
    )
    assert (
        len(
            merge(
                make_df(each_spark, [(2, "x", 1, "old", "t")]), source, JOIN_KEYS
            ).collect()
        )
        == 3
    )
    with pytest.raises(
        SparkRuntimeException, match=AMBIGUOUS_MERGE_MESSAGE + '{"a":1,"b":"x"}'
    ):
        merge(
            make_df(each_spark, [(1, "x", 1, "old", "t")]), source, JOIN_KEYS
        ).collect()


def test_small_source_is_merged_without_sorting_the_target(spark):
    target = spark.range(10**7).selectExpr("id", "id AS value")
    merged_df = merge(target, staged(target.limit(3)), ["id"])
    assert (
        merged_df.selectExpr("sum(value)").collect()
        == target.selectExpr("sum(value)").collect()
    )
    assert "SortMergeJoin LeftOuter" not in get_query_plan(merged_df)
    assert "Window" not in get_query_plan(merged_df)


def test_merge_of_two_large_inputs_uses_single_shuffle(wide_spark):
    target, source = (
        wide_spark.range(x, 999).selectExpr("id", "id AS value") for x in (0, 5)
    )
    assert get_query_plan(merge(target, source, ["id"])).count(") Exchange") == 1


@pytest.mark.parametrize("within_day", [{}, {"bucket": "pmod(id, 2)"}])
def test_clustered_merge_uses_single_shuffle_and_splits_skewed_cluster(
    wide_spark, within_day
):
    day_expr = "IF(id % 3 = 0, 7, id % 100) AS day"
    target, source = (
        wide_spark.range(x, 30_000).selectExpr(day_expr, "id", f"{x} n") for x in (0, 9)
    )
    merged_df = merge(
        target, source, ["id", "day"], cluster_by={"day": "day", **within_day}
    )
    assert get_query_plan(merged_df).count(") Exchange") == 1
    assert max_partition_share(merged_df) < 1 / 6
    partition_clusters = set(
        values(
            merged_df.selectExpr("spark_partition_id()", "day", *within_day.values())
        )
    )
    # Each of the 15 partition boundaries splits at most one cluster.
    assert len(partition_clusters) <= len({row[1:] for row in partition_clusters}) + 15


def test_star_join_samples_once_and_allows_predicate_pushdown(wide_spark, monkeypatch):
    def make_fact_df(*key_exprs):
        df = wide_spark.range(30_000).selectExpr(*key_exprs, "int(id % 100)")
        return staged(df.toDF(*FACT_KEYS, "updated_in_run"))

    dimension_dfs = {dim: names(wide_spark).toDF(dim.key, dim.id) for dim in DIMENSIONS}
    sampling_spy = Mock(wraps=joins.hot_keys_of_each)
    monkeypatch.setattr(joins, "hot_keys_of_each", sampling_spy)
    skewed_key = "IF(id % 3 = 0, 7, id)"
    joined_df = with_dimension_attributes(
        make_fact_df("id", skewed_key, "id", skewed_key), dimension_dfs
    )
    plan = get_query_plan(joined_df.filter("updated_in_run = 1"))
    assert "_salt" in plan and "EqualTo(updated_in_run,1)" in plan
    assert sampling_spy.call_count == 1 and max_partition_share(joined_df) < 1 / 6
    assert (
        max_partition_share(
            with_dimension_attributes(make_fact_df(*[skewed_key] * 4), dimension_dfs)
        )
        < 1 / 6
    )
