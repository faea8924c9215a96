"""Tests for silver, dimension and fact loads, including reruns and failure handling."""

import re
from functools import partial

import pytest

from starlot.operators.merge import AMBIGUOUS_MERGE_MESSAGE
from starlot.plans.dimensions import (
    INCREMENTAL,
    INITIAL,
    load_dimension,
    load_dimensions,
)
from starlot.plans.fact import load_fact, merge_into_fact, rebuild_period
from starlot.plans.placeholders import load_fact_with_placeholders, get_unresolved_sales
from starlot.plans.queries import dim_date_load, fact_first_load
from starlot.plans.silver import clean_sales, load_silver
from starlot.plans.status import last_load_outcomes
from starlot.plans.warehouse import Warehouse
from starlot.schema import DEALER, FEED_COLUMNS, SOURCE_COLUMN_NAMES
from starlot.scratch import staged
from tests.shuffles import (
    SALE_COUNT,
    measure_shuffle_bytes,
    make_large_sales_df,
    measure_single_shuffle_bytes,
)
from tests.support import (
    frame,
    make_sale,
    values,
    write_lake,
)


def get_table_versions(warehouse):
    tables = [warehouse.marks, *warehouse.gold_tables]
    return warehouse.silver.runs(), [table.current() for table in tables]


def read_dealers(warehouse):
    return values(
        warehouse.read_dimensions()[DEALER], DEALER.key, "dealer_id", "dealer_name"
    )


def add_to_silver(warehouse, *rows):
    warehouse.silver.append(clean_sales(frame(warehouse.spark, rows)))


def test_clean_sales_derives_category_and_price_without_dropping_rows(spark):
    cases = [
        ("Van-M1-x", 7, 2, "Van", 3.5),
        ("NoDash", -8, -2, "NoDash", 4.0),
        ("-M1", 5, 0, "", None),
        ("", None, 1, "", None),
        (None, 2**40, None, None, None),
    ]
    rows = [
        make_sale(i, model_id=case[0], revenue=case[1], units_sold=case[2])
        for i, case in enumerate(cases)
    ]
    cleaned = values(
        clean_sales(frame(spark, rows)), "row_id", "model_category", "rev_per_unit"
    )
    assert cleaned == [(i, *case[3:]) for i, case in enumerate(cases)]


@pytest.mark.parametrize("load_flag", [INITIAL, INCREMENTAL])
def test_dimension_load_never_changes_or_reuses_surrogate_keys(warehouse, load_flag):
    add_to_silver(warehouse, make_sale(1, dealer_id="M"), make_sale(2, dealer_id="Z"))
    load_dimension(warehouse, DEALER, load_flag)
    add_to_silver(
        warehouse,
        make_sale(3, dealer_id="Z", dealer_name=None),
        make_sale(4, dealer_id="A"),
    )
    load_dimension(warehouse, DEALER, load_flag)
    assert read_dealers(warehouse) == [
        (1, "M", "Ridge Cars"),
        (2, "Z", None),
        (3, "A", "Ridge Cars"),
    ]


def test_null_natural_key_inserts_new_member_each_time_it_is_processed(warehouse):
    add_to_silver(warehouse, make_sale(1, dealer_id=None))
    for load_flag in (INITIAL, INCREMENTAL, INITIAL):
        load_dimension(warehouse, DEALER, load_flag)
    load_dimension(warehouse, DEALER, INITIAL, skip_null_id=True)
    assert read_dealers(warehouse) == [(1, None, "Ridge Cars"), (2, None, "Ridge Cars")]


def test_new_member_does_not_reuse_orphaned_foreign_key(warehouse, tmp_path):
    stored_dealer = [{"dim_dealer_key": 7, "dealer_id": "OLD"}]
    folder = write_lake(
        tmp_path, stored_dealer=stored_dealer, stored_fact=[{"dim_dealer_key": 8}]
    )
    add_to_silver(warehouse.adopt_star(folder), make_sale(1))
    load_dimension(warehouse, DEALER)
    assert read_dealers(warehouse) == [(7, "OLD", None), (9, "DLR1", "Ridge Cars")]


def test_fact_load_fails_when_dimensions_are_stale(warehouse):
    for run_no in (1, 2):
        add_to_silver(warehouse, make_sale(run_no, branch_id=f"BR{run_no}"))
        with pytest.raises(
            ValueError, match=f"dim_branch has not taken in silver run {run_no}"
        ):
            load_fact(warehouse)
        load_dimensions(warehouse)
    assert not warehouse.fact.exists()


def test_fact_load_processes_pending_runs_idempotently(warehouse):
    add_to_silver(warehouse, make_sale(2, revenue=20), make_sale(3, branch_id=None))
    add_to_silver(warehouse, make_sale(1, revenue=10))
    load_dimensions(warehouse, skip_null_id=True)
    assert load_fact(warehouse) == load_fact(warehouse) == 2
    assert values(warehouse.fact.read(), "dim_branch_key", "revenue") == [
        (None, 1000),
        (1, 20),
    ]

    versions_before = get_table_versions(warehouse)
    fact_df = warehouse.fact.read()
    with pytest.raises(Exception, match=AMBIGUOUS_MERGE_MESSAGE):
        merge_into_fact(warehouse, staged(fact_df.union(fact_df)))
    assert get_table_versions(warehouse) == versions_before


def test_silver_load_rejects_feed_with_missing_columns(spark, tmp_path):
    feed_df = frame(spark, [make_sale(1)])
    feed_df.write.parquet(f"{tmp_path}/whole")
    feed_df.select(FEED_COLUMNS).withColumnsRenamed(SOURCE_COLUMN_NAMES).write.parquet(
        f"{tmp_path}/as_sent"
    )
    with pytest.raises(ValueError, match="row_id is missing.*load_parquet"):
        load_silver(spark, f"{tmp_path}/as_sent", f"{tmp_path}/silver")
    assert load_silver(spark, f"{tmp_path}/whole", f"{tmp_path}/silver") == 1


@pytest.mark.parametrize("query", [dim_date_load, fact_first_load])
def test_load_queries_write_all_eighteen_silver_columns(
    spark, warehouse, tmp_path, query, monkeypatch
):
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)
    query(spark, write_lake(tmp_path, bronze_sales=[make_sale(1)]))
    (silver_row,) = spark.read.parquet(f"{warehouse.silver.path}/run_no=1").collect()
    assert silver_row.asDict() == {
        **make_sale(1),
        "model_category": "Van",
        "rev_per_unit": 500,
    }


def test_silver_load_and_late_arriving_dimension_repair_avoid_full_shuffle(
    shuffling_spark, tmp_path
):
    spark = shuffling_spark
    warehouse = Warehouse.temporary(shuffling_spark)
    feed_df = make_large_sales_df(spark)
    feed_df.union(feed_df.filter("row_id < 100")).write.parquet(
        bronze_path := str(tmp_path / "bronze")
    )
    silver_shuffle_bytes = measure_shuffle_bytes(
        spark, partial(load_silver, spark, bronze_path, warehouse.silver.path)
    )
    load_dimensions(warehouse)
    add_to_silver(
        warehouse,
        *[make_sale(-n - 1, dealer_id="Late", date_id=f"DT{n}") for n in (0, 40)],
    )
    load_fact_with_placeholders(warehouse)
    assert values(get_unresolved_sales(warehouse), "row_id") == [-41, -1]

    load_dimension(warehouse, DEALER, INCREMENTAL)
    repair_shuffle_bytes = measure_shuffle_bytes(
        spark, partial(load_fact_with_placeholders, warehouse)
    )
    fact_df = warehouse.fact.read()
    assert values(fact_df, "row_id") == [-41, -1, *range(SALE_COUNT)]
    assert values(fact_df.filter("row_id < 0"), DEALER.key) == [101, 101]
    assert repair_shuffle_bytes < measure_single_shuffle_bytes(fact_df) / 5
    assert silver_shuffle_bytes < measure_single_shuffle_bytes(feed_df) / 3
