"""Tests for window functions over large groups, and the surrogate keys and medians built on them."""

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlot.operators import windows
from starlot.operators.keys import assign_surrogate_keys, get_max_key
from starlot.operators.median import exact_median
from starlot.operators.newest import newest, newest_with_total
from starlot.schema import GRAIN
from starlot.scratch import staged
from tests.support import (
    assert_same_rows,
    day,
    frame,
    max_partition_share,
    get_query_plan,
    make_sale,
    values,
)


@pytest.fixture(scope="module")
def events(wide_spark):
    """Return enough rows to trigger slicing, with a third each in the ``hot`` and null groups."""
    df = wide_spark.range(45_000, numPartitions=8).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS owner",
        "timestampadd(MICROSECOND, id * 7919 % 45007, TIMESTAMP_NTZ '2024-03-10 02:30') AS at",
        "nullif(abs(hash(id)) % 9000, 0) AS amount",
        "elt(int(id % 5) + 1, '', '\"', 'é', '\uffee', '😀') || md5(string(id)) AS code",
    )
    return staged(df)


@pytest.mark.parametrize("group", [["owner"], []], ids=["groups", "all rows"])
def test_sliced_window_matches_native_window_and_balances_partitions(events, group):
    sliced_df = windows.sliced_window(
        events,
        group,
        ["at"],
        place=windows.row_number(),
        so_far=windows.running_sum("id"),
        overall=windows.group_sum("amount"),
        record=windows.preceding_max("amount"),
        before=windows.lag("amount"),
        after=windows.lead("amount"),
    ).drop("owner", "at", "amount", "code")
    window = Window.partitionBy(*group).orderBy("at")
    expected_df = events.select(
        "id",
        F.row_number().over(window),
        F.sum("id").over(window),
        F.sum("amount").over(Window.partitionBy(*group)),
        F.max("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag("amount").over(window),
        F.lead("amount").over(window),
    )
    assert_same_rows(sliced_df.collect(), expected_df.collect())
    assert max_partition_share(sliced_df) < 1 / 5


def test_sliced_window_deduplicates_tied_rows_to_avoid_skew(events):
    tied_df = events.withColumn("step", F.expr("if(id % 2 = 0, 0, id div 7)"))
    sliced_df = windows.sliced_window(
        tied_df, ["owner"], ["step"], ties_to=["id"], place=windows.row_number()
    )
    row_number = F.row_number().over(Window.partitionBy("owner").orderBy("step"))
    expected_df = (
        tied_df.groupBy("owner", "step")
        .agg(F.max("id"), row_number)
        .drop("owner", "step")
    )
    assert_same_rows(sliced_df.select("id", "place").collect(), expected_df.collect())


def test_small_groups_are_shuffled_and_sorted_once(events):
    sliced_df = windows.sliced_window(
        events, ["amount"], ["at"], ties_to=["id"], place=windows.row_number()
    )
    assert (
        get_query_plan(sliced_df).count(") Exchange")
        == get_query_plan(sliced_df).count(") Sort")
        == 1
    )


def test_surrogate_keys_are_gapless_in_code_point_order_regardless_of_partitioning(
    events,
):
    codes_df = events.select("code")
    keyed_df = assign_surrogate_keys(
        codes_df.repartition(5), "code", "key", after=2**40
    )
    assert values(keyed_df, "key", "code") == list(
        enumerate(values(codes_df), start=2**40 + 1)
    )
    assert "SinglePartition" not in get_query_plan(keyed_df)
    assert max_partition_share(keyed_df) < 1 / 5


@pytest.mark.parametrize(
    "first, last, reserved, expected",
    [(1, 0, None, 0), (1, 0, 5, 5), (1, 7, 5, 7), (1, 7, 9, 9), (-5, -2, None, -2)],
)
def test_get_max_key(spark, first, last, reserved, expected):
    assert get_max_key(spark.range(first, last + 1), "id", reserved) == expected


def test_median_is_exact_for_skewed_and_small_groups(events):
    amounts_by_owner = defaultdict(list)
    for owner, amount in (
        events.select("owner", "amount").dropna(subset="amount").collect()
    ):
        amounts_by_owner[owner].append(amount)
    expected = [
        (owner, statistics.median(amounts))
        for owner, amounts in amounts_by_owner.items()
    ]
    assert_same_rows(
        exact_median(events, ["owner"], "amount", "median").collect(), expected
    )


def test_newest_orders_by_timestamp_then_row_id_and_treats_null_keys_as_equal(spark):
    rows = [
        make_sale(1, modified_at=day(9)),
        make_sale(2, modified_at=day(9)),
        make_sale(3),
        make_sale(3),
    ]
    rows += [
        make_sale(4, dealer_id=None),
        make_sale(5, dealer_id=None),
        make_sale(6, dealer_id=""),
    ]
    bronze_df = frame(spark, rows).withColumn("copies", F.lit(1))
    assert values(newest(bronze_df, GRAIN), "row_id") == [2, 5, 6]
    latest_with_counts_df = newest_with_total(bronze_df, GRAIN, "copies")
    assert values(latest_with_counts_df, "row_id", "copies") == [(2, 4), (5, 2), (6, 1)]


def test_newest_drops_old_versions_before_the_shuffle(events):
    assert "row_number(), 1, Partial" in get_query_plan(
        newest(events, ["owner"], ["at"])
    )
