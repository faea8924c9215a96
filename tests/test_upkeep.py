"""Tests for backfills, repairs, compaction, summaries and exports."""

from unittest.mock import Mock

import pytest
from starlot.plans.fact import rebuild_period
from starlot.plans.repair import repair_duplicate_members
from starlot.plans.silver import compact_silver
from starlot.plans.summary import SalesSummary, monthly_dealer_summary
from starlot.schema import DEALER, FACT_KEYS
from starlot.sources.runs import RunFolder
from tests.shuffles import (
    SALE_COUNT,
    measure_shuffle_bytes,
    make_large_sales_df,
    measure_single_shuffle_bytes,
    make_sale_version,
)
from tests.support import (
    inject_failure,
    read_flat_sales,
    frame,
    make_sale,
    values,
    write_lake,
)


@pytest.fixture
def stored(warehouse, tmp_path):
    """Return a star schema with one dealer under two keys, two sales on day 1 and one on day 2."""

    def make_fact_row(revenue, **key_overrides):
        return {
            **dict.fromkeys(FACT_KEYS, 1),
            **key_overrides,
            "revenue": revenue,
            "units_sold": 1,
        }

    lake_dir = write_lake(
        tmp_path / "stored",
        stored_branch=[
            {"dim_branch_key": 1, "branch_id": "BR1", "branch_name": "North Yard"}
        ],
        stored_dealer=[{"dim_dealer_key": key, "dealer_id": "DLR1"} for key in (1, 9)],
        stored_model=[{"dim_model_key": 1, "model_id": "Van-M1"}],
        stored_date=[{"dim_date_key": key, "date_id": f"DT{key}"} for key in (1, 2)],
        stored_fact=[
            make_fact_row(10),
            make_fact_row(20, dim_dealer_key=9),
            make_fact_row(30, dim_date_key=2),
        ],
    )
    return warehouse.adopt_star(lake_dir)


def test_backfill_replaces_one_period_atomically_and_is_idempotent(spark, stored):
    feed_df = frame(spark, [make_sale(1), make_sale(2, date_id="DT2")])
    with pytest.raises(Exception, match="outage"):
        rebuild_period(stored, inject_failure(feed_df), "DT0", "DT1")
    assert values(read_flat_sales(stored), "revenue") == [10, 20, 30]
    for _ in range(2):
        rebuild_period(stored, feed_df, "DT0", "DT1")
        assert values(read_flat_sales(stored), "date_id", "revenue") == [
            ("DT1", 1000),
            ("DT2", 30),
        ]


def test_repair_records_removed_key_and_is_idempotent(stored):
    assert values(repair_duplicate_members(stored), "revenue", "merged_rows") == [
        (20, 2),
        (30, 1),
    ]
    assert values(repair_duplicate_members(stored), "revenue", "merged_rows") == [
        (20, 1),
        (30, 1),
    ]
    assert values(stored.fact.read_by_name(), DEALER.key, "revenue") == [
        (1, 20),
        (1, 30),
    ]
    assert values(stored.read_dimensions()[DEALER], DEALER.key) == [1]
    assert values(stored.audit("removed_keys").read()) == [("dealer", 9, 1, 1)]
    assert stored.reserved_keys()["dealer"] == 9


def test_sender_views_use_source_column_names(spark, stored):
    view_database = f"{stored.database}_as_sent"
    stored.create_sender_views(view_database)
    branches_df = spark.table(f"{view_database}.dim_branch")
    assert branches_df.columns == ["Branch_ID", "BranchName", "dim_branch_key"]
    sales_df = spark.table(f"{view_database}.fact_sales")
    assert sales_df.columns == ["Revenue", "Units_Sold", "RevPerUnit", *FACT_KEYS]
    stored.fact.replace(stored.fact.read().filter("revenue > 10"))
    assert values(spark.table(f"{view_database}.fact_sales"), "Revenue") == [20, 30]


def test_compaction_writes_one_file_per_year_and_keeps_source_readable(spark, tmp_path):
    source = RunFolder(spark, str(tmp_path / "old"))
    source.append(
        frame(
            spark,
            [make_sale(1, sale_year=2023), make_sale(2, date_id="DT2", sale_year=None)],
        )
    )
    source.append(frame(spark, [make_sale(3), make_sale(4, date_id="DT3")]))
    target_dir = tmp_path / "new"
    with pytest.raises(Exception, match="outage"):
        compact_silver(inject_failure(source.read()), str(target_dir))
    assert not target_dir.exists()

    compacted_df = compact_silver(source.read(), str(target_dir))
    assert values(compacted_df, "row_id", "stored_copies") == [(2, 1), (3, 2), (4, 1)]
    year_partitions = sorted(
        path.parent.name for path in target_dir.rglob("part-*.parquet")
    )
    assert year_partitions == ["sale_year=2024", "sale_year=__HIVE_DEFAULT_PARTITION__"]
    assert source.read().count() == 4


def test_summary_retracts_superseded_versions_and_drops_empty_groups(spark, tmp_path):
    summary = SalesSummary(
        spark, str(tmp_path), ["sale_month"], "revenue", days_per_partition=8
    )
    unchanged_sales = [
        make_sale(i, date_id=f"DT{i}", sale_month=12) for i in range(10, 50)
    ]
    first_batch = [
        make_sale(2),
        make_sale(3, date_id="DT2", sale_month=3),
        *unchanged_sales,
    ]
    summary.refresh(frame(spark, first_batch), "first")
    assert len(summary.counted.current().folders) > 1
    stale_sale = make_sale(1, date_id="DT2", revenue=5)
    corrected_sale = make_sale(4, sale_month=None, revenue=None)
    summary.refresh(frame(spark, [stale_sale, corrected_sale]), "second")
    assert values(summary.read()) == [(None, 1, None), (3, 1, 1000), (12, 40, 40_000)]


def test_interrupted_refresh_requires_retry_and_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    summary = monthly_dealer_summary(spark, str(tmp_path))
    batch_df = frame(spark, [make_sale(1)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(summary.totals, "update", Mock(side_effect=OSError))
        summary.refresh(batch_df, "first")
    with pytest.raises(ValueError, match="unfinished"):
        summary.refresh(batch_df, "second")
    for label in ("first", "first", "second"):
        summary.refresh(batch_df, label)
    assert values(summary.read()) == [("DLR1", 2024, 1, 1, 1000)]


def test_compaction_shuffles_non_duplicate_sales_only_once(shuffling_spark, tmp_path):
    spark = shuffling_spark
    target_dir = str(tmp_path / "new")
    source = RunFolder(spark, str(tmp_path / "old"))
    source.append(make_large_sales_df(spark))
    source.append(
        frame(
            spark,
            [make_sale_version(i, SALE_COUNT + i) for i in range(0, SALE_COUNT, 50)],
        )
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compact_silver(source.read(), target_dir)
    )
    expected = [(i, 1) if i % 50 else (SALE_COUNT + i, 2) for i in range(SALE_COUNT)]
    assert values(spark.read.parquet(target_dir), "row_id", "stored_copies") == sorted(
        expected
    )
    assert shuffle_bytes < 1.5 * measure_single_shuffle_bytes(source.read())
