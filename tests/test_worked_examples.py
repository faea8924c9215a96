"""Boundary cases for each business rule, checked against manually calculated results."""

import json
from datetime import date, timedelta

import pytest

from starlot.plans.silver import with_derived_columns
from starlot.quality.star import find_incoming_duplicates
from starlot.queries import all_queries
from starlot.schema import FACT_KEYS
from starlot.sources import lake
from tests.support import assert_same_rows, day, frame, make_sale, values, write_lake

ONE_MICROSECOND = timedelta(microseconds=1)
# DLR1 is a duplicate business key, and one branch has a null ID.
MEMBERS = {
    "stored_branch": [
        {"dim_branch_key": 1, "branch_id": "BR1", "branch_name": "North Yard"},
        {"dim_branch_key": 2, "branch_id": None},
    ],
    "stored_dealer": [
        {"dim_dealer_key": 1, "dealer_id": "DLR1", "dealer_name": None},
        {"dim_dealer_key": 5, "dealer_id": "DLR1", "dealer_name": "Ridge Cars"},
    ],
    "stored_model": [
        {"dim_model_key": 1, "model_id": "Van-M1", "model_category": "old"}
    ],
    "stored_date": [
        {"dim_date_key": key, "date_id": f"DT{key}"} for key in range(1, 6)
    ],
}


def make_sales(columns: str, *rows: tuple) -> list[dict]:
    """Build bronze rows with row IDs from 1; each is a distinct sale unless date_id is given."""
    overrides = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return [
        make_sale(i, **{"date_id": f"DT{i}", **fields})
        for i, fields in enumerate(overrides, 1)
    ]


def make_fact_rows(*rows: tuple) -> list[dict]:
    return [
        dict(zip([*FACT_KEYS, "revenue", "units_sold"], row, strict=True))
        for row in rows
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query: str, expected: list[tuple], columns: str = "*", **tables
    ):
        result_df = all_queries()[query](spark, write_lake(tmp_path, **tables))
        assert_same_rows(result_df.select(columns.split()).collect(), expected)

    return assert_query_result


def test_yoy_growth_requires_positive_prior_year_revenue(check):
    years = [
        (2020, 100, 1),
        (2021, None, None),
        (2022, 50, 2),
        (2024, 70, 3),
        (None, 9, 9),
    ]
    expected = [
        ("BR1", 2020, 1, 100, None, None, None),
        ("BR1", 2021, 0, 0, 1, 100, -1.0),
        ("BR1", 2022, 2, 50, 0, 0, None),
        ("BR1", 2024, 3, 70, None, None, None),
    ]
    feed = make_sales("sale_year revenue units_sold", *years)
    check("branch_year_over_year", expected, bronze_sales=feed)


def test_pivot_respects_quarter_boundaries_and_uses_one_name_per_branch(check):
    months = [
        (2024, month, 2**i, "Old") for i, month in enumerate([3, 4, 12, 13, 0, None])
    ]
    feed = make_sales(
        "sale_year sale_month units_sold branch_name", *months, (None, 7, None, None)
    )
    expected = [("BR1", 2024, None, 1, 2, 0, 4, 56), ("BR1", None, None, 0, 0, 0, 0, 0)]
    check("branch_quarter_pivot", expected, bronze_sales=feed)


def test_top_dealers_includes_ties_at_rank_ten_and_computes_share_over_all_dealers(
    check,
):
    totals = [
        *[(f"D{i}", 10) for i in range(9)],
        ("X", 4),
        ("Y", 4),
        ("Z", 2),
        (None, 500),
    ]
    expected = [
        *[(f"D{i}", 1, 0.1) for i in range(9)],
        ("X", 10, 0.04),
        ("Y", 10, 0.04),
    ]
    columns = "dealer_id revenue_rank revenue_share"
    feed = make_sales("dealer_id revenue", *totals)
    check("top_dealers_per_category", expected, columns, bronze_sales=feed)


def test_trailing_revenue_spans_calendar_months_across_year_end(check):
    months = [(2023, 10, 1), (2023, 12, 2), (2024, 1, 4), (2024, 4, None)]
    expected = [
        ("DLR1", 2023, 10, 1, 1, 1),
        ("DLR1", 2023, 12, 2, 3, 3),
        ("DLR1", 2024, 1, 4, 4, 6),
        ("DLR1", 2024, 4, 0, 4, 0),
    ]
    feed = make_sales(
        "sale_year sale_month revenue", *months, (2024, 13, 8), (24, 1, 8)
    )
    check("dealer_running_revenue", expected, bronze_sales=feed)


def test_revenue_classes_change_at_exactly_80_and_95_percent(check):
    feed = make_sales(
        "dealer_id revenue", ("top", 80), ("b", 5), ("B", 5), ("next", 10), ("none", 0)
    )
    expected = [
        ("top", 80, 1, 0.8, "A"),
        ("next", 10, 2, 0.9, "B"),
        ("B", 5, 3, 0.95, "B"),
        ("b", 5, 4, 1.0, "C"),
    ]
    check("dealer_revenue_classes", expected, bronze_sales=feed)


def test_name_history_adds_version_for_reverted_name_and_breaks_ties_by_latest_row(
    check,
):
    names = [("A", 0), ("lost", 1), ("A", 1), (None, 2), ("a", 3), ("A", 4)]
    feed = make_sales(
        "dealer_name modified_at", *[(name, day(offset)) for name, offset in names]
    )
    expected = [
        ("DLR1", 1, "A", day(0), day(3)),
        ("DLR1", 2, "a", day(3), day(4)),
        ("DLR1", 3, "A", day(4), None),
    ]
    check("dealer_name_history", expected, bronze_sales=feed + feed)


def test_as_of_name_includes_changes_through_end_of_sale_date(check):
    feed = make_sales(
        "dealer_name modified_at sale_year sale_day",
        ("Old", day(1) - ONE_MICROSECOND, 2024, 1),
        ("New", day(1), 2024, 2),
        (None, day(2), 2023, 1),
        (None, day(3), 2024, 32),
    )
    expected = [
        (1, "DLR1", date(2024, 1, 1), "Old", "New"),
        (2, "DLR1", date(2024, 1, 2), "New", "New"),
        (3, "DLR1", date(2023, 1, 1), None, "New"),
        (4, "DLR1", None, None, "New"),
    ]
    check("sales_with_name_as_of", expected, bronze_sales=feed)


def test_cube_distinguishes_null_year_from_subtotal(check):
    feed = make_sales("sale_year revenue", (2024, 5), (None, None))
    groups = {0: ("Van", "DLR1"), 1: ("Van", None), 2: (None, "DLR1"), 3: (None, None)}
    years = [(0, 2024, (1, 2, 5)), (0, None, (1, 2, 0)), (4, None, (2, 4, 5))]
    expected = [
        (bit + mask, year, *groups[mask], *sums)
        for bit, year, sums in years
        for mask in groups
    ]
    check("sales_cube", expected, bronze_sales=feed)


def test_dealer_sales_aggregate_across_surrogate_keys_and_price_requires_both_measures(
    check,
):
    fact = make_fact_rows(
        (1, 1, 1, 1, 30, 2), (2, 5, 1, 2, 7, None), (1, 9, None, 9, 4, 0)
    )
    expected = [
        ("DLR1", "old", 2, 1, 2, 2, 37, 15.0),
        (None, None, 1, 1, 0, 0, 4, None),
    ]
    check("star_sales_by_dealer_category", expected, stored_fact=fact, **MEMBERS)


def test_profile_counts_only_spaces_as_blank_and_lengths_in_code_points(
    spark, tmp_path
):
    feed = make_sales(
        "dealer_name revenue",
        ("", -3),
        ("  ", 8),
        ("\t", 8),
        ("😀😀😀", None),
        (None, 8),
    )
    profile_df = all_queries()["feed_column_profile"](
        spark, write_lake(tmp_path, bronze_sales=feed)
    )
    column_stats = {row[0]: row[1:] for row in profile_df.collect()}
    assert column_stats["dealer_name"] == (5, 1, 4, 2, 3, None, None)
    assert (
        column_stats["revenue"] == (5, 1, 2, None, None, -3, 8)
        and len(column_stats) == 12
    )


def test_id_variants_normalize_only_ascii_and_prefer_most_frequent_then_smallest(check):
    ids = ["d1", "d1", "D1 ", "D1 ", " D1", "é", "É", "", " ", "\td1"]
    expected = [
        ("dealer", x, "D1", n, "D1 ") for x, n in [("d1", 2), ("D1 ", 2), (" D1", 1)]
    ]
    check(
        "business_id_variants",
        expected,
        bronze_sales=make_sales("dealer_id", *zip(ids)),
    )


def test_date_resolution_ignores_duplicates_and_breaks_ties_by_earliest_date(check):
    raw_dates = [("A", 4, 1), ("A", 3, 31), ("A", 2, 30), ("B", 0, 1)]
    feed = make_sales("date_id sale_month sale_day", *raw_dates)
    expected = [
        ("A", date(2024, 3, 31), 1, 7, 1, 2, 1),
        ("B", None, None, None, 0, 0, 1),
    ]
    check("date_calendar_resolution", expected, bronze_sales=[*feed, feed[0]])


def test_price_outliers_exclude_exactly_five_times_and_one_fifth_of_median(check):
    feed = make_sales("revenue", *zip([38, 40, 180, 220, 1000, 1002, -5000, 0]))
    expected = [(1, 19.0, 100.0, "low"), (6, 501.0, 100.0, "high")]
    columns = "row_id rev_per_unit median_price direction"
    check("price_outliers", expected, columns, bronze_sales=feed)


SALE_VERSIONS = make_sales(
    "date_id revenue modified_at landed_at",
    ("DT1", 10, day(0.5), day(1)),
    ("DT1", 10, day(1), day(2)),
    ("DT1", 99, day(0) + ONE_MICROSECOND, day(3)),
    ("DT1", None, day(1), day(4)),
    ("DT2", 7, day(0), day(2) - ONE_MICROSECOND),
)


def test_change_detection_compares_each_row_with_current_version_at_arrival(check):
    changes = [
        ("new", None),
        ("unchanged", 1),
        ("stale", 2),
        ("updated", 2),
        ("new", None),
    ]
    expected = [(row_id, *change) for row_id, change in enumerate(changes, 1)]
    check("feed_change_detection", expected, bronze_sales=SALE_VERSIONS * 2)


def test_daily_load_ignores_stale_versions_and_counts_duplicates_as_read(check):
    counts = [(3, 2, 0, 0, 2), (1, 0, 1, 0, 2), (1, 0, 0, 1, 2), (1, 0, 1, 0, 2)]
    expected = [
        (date(2024, 1, load_day), *row) for load_day, row in enumerate(counts, 2)
    ]
    check("load_audit", expected, bronze_sales=[*SALE_VERSIONS, SALE_VERSIONS[0]])


def test_rows_at_or_before_watermark_are_missed_except_in_initial_load(check):
    expected = [(3, "north", day(1), 86_399, False), (4, "north", day(1), 0, True)]
    check("watermark_missed_rows", expected, bronze_sales=SALE_VERSIONS * 2)


def test_restatement_compares_first_arrival_with_latest_version(check):
    check(
        "revenue_restatement", [(2024, 1, 2, 1, 17, 7, 10)], bronze_sales=SALE_VERSIONS
    )


def test_reporting_gap_must_exceed_90_days_and_may_be_open_ended(check):
    arrivals = [("A", 0), ("A", 90.9), ("A", 181), ("B", 90), ("C", 91), (None, 0)]
    feed = make_sales(
        "branch_id landed_at", *[(branch, day(offset)) for branch, offset in arrivals]
    )
    expected = [
        ("A", date(2024, 3, 31), date(2024, 6, 30), 91),
        ("B", date(2024, 3, 31), None, 91),
    ]
    check("branch_reporting_gaps", expected, bronze_sales=feed)


STORED_FACT_ROWS = make_fact_rows(
    (1, 1, 1, 1, 10, 2),
    (1, 1, 1, 1, None, 2),
    (1, 1, 1, 2, None, 2),
    (1, 5, 1, 3, 30, 2),
    (1, 1, 1, 4, 40, 2),
    *[(2, None, 9, 1, 5, 1)] * 2,
)
FEED_ROWS = make_sales(
    "revenue date_id",
    (10, "DT1"),
    (None, "DT2"),
    (33, "DT3"),
    (50, "DT5"),
    (6, "dt1"),
    (7, None),
)
STAR_TABLES = {"stored_fact": STORED_FACT_ROWS, "bronze_sales": FEED_ROWS, **MEMBERS}


def test_null_keys_are_excluded_from_duplicate_rows_but_included_in_group_counts(check):
    check(
        "fact_duplicate_rows", [(10, 2), (None, 2)], "revenue key_rows", **STAR_TABLES
    )
    check("fact_repeated_grains", [(1, 1, 1, 1, 2), (2, None, 9, 1, 2)], **STAR_TABLES)
    check("fact_repeated_branch_keys", [(1, 5), (2, 2)], **STAR_TABLES)


def test_incoming_duplicates_block_merge_only_when_key_exists_in_target(
    spark, tmp_path
):
    lake_dir = write_lake(tmp_path, **STAR_TABLES)
    feed = make_sales("date_id", *zip(["DT1", "DT1", "DT2", None, None, "dt1", "dt1"]))
    silver_df = with_derived_columns(frame(spark, feed))
    result_df = find_incoming_duplicates(
        silver_df, lake.dimensions(spark, lake_dir), lake.fact(spark, lake_dir)
    )
    assert values(
        result_df, "row_id", "dim_dealer_key", "key_rows", "blocks_merge"
    ) == [
        (1, 1, 2, True),
        (1, 5, 2, False),
        (2, 1, 2, True),
        (2, 5, 2, False),
    ]


def test_orphan_keys_exclude_members_with_null_business_id(check):
    check(
        "fact_orphan_keys",
        [("dealer", None, 2, 10), ("model", 9, 2, 10)],
        **STAR_TABLES,
    )


def test_audit_counts_null_and_duplicate_ids_and_handles_empty_dimension(check):
    expected = [
        ("branch", 2, 1, 0, 0, 3),
        ("dealer", 2, 0, 1, 0, 6),
        ("model", 0, 0, 0, 0, 1),
        ("date", 5, 0, 0, 1, 6),
    ]
    check("dim_integrity_audit", expected, **{**STAR_TABLES, "stored_model": []})


def test_reconciliation_assigns_first_matching_status_to_each_sale(check):
    expected = [
        ("DT1", "repeated", 1, 10, 10),
        ("DT2", "equal", 1, 0, 0),
        ("DT3", "different", 1, 33, 30),
        ("DT4", "fact_only", 1, 0, 40),
        ("DT5", "feed_only", 1, 50, 0),
        ("dt1", "feed_only", 1, 6, 0),
    ]
    check("feed_fact_reconciliation", expected, **STAR_TABLES)


def test_member_pair_lookup_joins_all_dimension_rows_with_matching_id(check):
    expected = [
        ("branch", "BR1", "North Yard", 1, "North Yard", "same", 1),
        ("branch", None, "North Yard", None, None, "new", 1),
        ("dealer", "DLR1", None, 1, None, "same", 2),
        ("dealer", "DLR1", None, 5, "Ridge Cars", "renamed", 2),
        ("dealer", "DLR1", "", 1, None, "renamed", 2),
        ("dealer", "DLR1", "", 5, "Ridge Cars", "renamed", 2),
    ]
    feed = make_sales("branch_id dealer_name", ("BR1", None), (None, ""))
    check("member_pair_lookup", expected, bronze_sales=feed, **MEMBERS)


def test_merge_changes_use_smallest_surrogate_key_and_skip_unchanged_rows(check):
    expected = [
        (1, 1, 1, 1, "update", None, 2, 10, 2),
        (1, 1, 1, 3, "insert", None, None, 33, 2),
        (1, 1, 1, 5, "insert", None, None, 50, 2),
    ]
    check("fact_merge_changes", expected, **STAR_TABLES)


def test_repair_resolves_late_arriving_members_and_leaves_null_ids_unknown(check):
    known = [(f"DT{key}", 1, key, 0) for key in (1, 2, 3, 5)]
    columns = "date_id dim_dealer_key dim_date_key unknown_count"
    null_id_row = (None, 1, -1, 1)
    check(
        "fact_unknown_members",
        [*known, ("dt1", 1, -1, 1), null_id_row],
        columns,
        **STAR_TABLES,
    )
    check(
        "fact_late_member_repair",
        [*known, ("dt1", 1, 6, 0), null_id_row],
        columns,
        **STAR_TABLES,
    )
