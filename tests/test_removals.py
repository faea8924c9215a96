"""Tests for sale cancellations and retracted deliveries."""

from itertools import permutations

import pytest
from starlot.plans.cancellations import cancel_sales
from starlot.plans.fact import rebuild_period
from starlot.schema import DEALER, FACT_KEYS, CANCELLATION_NOTICE_SCHEMA
from starlot.streaming.loads import stream_star_with_cancellations
from starlot.streaming.runner import read_parquet_stream, run_available_now
from tests.support import (
    day,
    inject_failure,
    read_flat_sales,
    delete_last_commit,
    frame,
    make_sale,
    values,
    write_lake,
)


def make_cancellation(day_offset, **ids):
    return {**make_sale(0, **ids), "cancel_id": 1, "cancelled_at": day(day_offset)}


def make_delivered_sale(day_offset, row_id, **overrides):
    return make_sale(
        row_id,
        revenue=row_id,
        modified_at=day(day_offset),
        landed_at=day(day_offset),
        **overrides,
    )


@pytest.fixture
def adopted(warehouse, tmp_path):
    """Return a star schema with one sale stored under two duplicate dealer keys and an orphan key."""
    keys = dict.fromkeys(FACT_KEYS, 1)
    lake_dir = write_lake(
        tmp_path / "stored",
        **{
            f"stored_{name}": [make_sale(0, **keys)]
            for name in ("branch", "model", "date")
        },
        stored_dealer=[
            make_sale(0, dim_dealer_key=key, dealer_name="Kept") for key in (1, 2)
        ],
        stored_fact=[
            {**keys, DEALER.key: key, "revenue": 100 * key} for key in (1, 2, 3)
        ],
    )
    return warehouse.adopt_star(lake_dir)


def test_cancellation_wins_ties_deletes_all_matching_keys_and_is_idempotent(
    spark, adopted
):
    feed_df = frame(spark, [make_sale(1, modified_at=day(2))])
    cancel_sales(
        adopted,
        frame(
            spark,
            [make_cancellation(1), make_cancellation(9, date_id=None)],
            CANCELLATION_NOTICE_SCHEMA,
        ),
        feed=feed_df,
    )
    with pytest.raises(Exception, match="outage"):
        cancel_sales(
            adopted,
            frame(spark, [make_cancellation(2)], CANCELLATION_NOTICE_SCHEMA),
            feed=inject_failure(feed_df),
        )
    assert values(read_flat_sales(adopted), "revenue") == [100, 200, 300]
    assert values(adopted.quarantine("notices").read(), "cancelled_at") == [day(9)]

    cancel_sales(
        adopted,
        frame(spark, [make_cancellation(2)], CANCELLATION_NOTICE_SCHEMA),
        feed=feed_df,
    )
    versions_after_delete = [table.current() for table in adopted.gold_tables]
    cancel_sales(
        adopted,
        frame(spark, [make_cancellation(2)], CANCELLATION_NOTICE_SCHEMA),
        feed=feed_df,
    )
    assert [table.current() for table in adopted.gold_tables] == versions_after_delete
    assert values(read_flat_sales(adopted), "revenue") == [300]
    rebuild_period(adopted, feed_df, "DT1", "DT1")
    assert adopted.fact.read().isEmpty()


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2] + [(2, 1, 0)])
def test_streaming_result_is_independent_of_arrival_order(
    spark, warehouse, tmp_path, order
):
    batches = [
        (
            "sales",
            frame(
                spark,
                [
                    make_delivered_sale(1, 1),
                    make_delivered_sale(1, 2, dealer_id="BACK"),
                ],
            ),
        ),
        (
            "sales",
            frame(
                spark,
                [
                    make_delivered_sale(2, 3),
                    make_delivered_sale(3, 4, dealer_id="BACK"),
                ],
            ),
        ),
        (
            "notices",
            frame(
                spark,
                [make_cancellation(2), make_cancellation(2, dealer_id="BACK")],
                CANCELLATION_NOTICE_SCHEMA,
            ),
        ),
    ]
    (tmp_path / "sales").mkdir()
    (tmp_path / "notices").mkdir()

    def run_stream():
        sales_df = read_parquet_stream(spark, f"{tmp_path}/sales")
        notices_df = read_parquet_stream(
            spark, f"{tmp_path}/notices", CANCELLATION_NOTICE_SCHEMA
        )
        run_available_now(
            stream_star_with_cancellations(sales_df, notices_df, warehouse),
            f"{tmp_path}/checkpoint",
        )

    for folder, batch_df in map(batches.__getitem__, order):
        batch_df.write.parquet(f"{tmp_path}/{folder}", mode="append")
        run_stream()
    delete_last_commit(tmp_path / "checkpoint")
    run_stream()
    assert values(read_flat_sales(warehouse), "dealer_id", "revenue") == [("BACK", 4)]
    assert values(warehouse.read_dimensions()[DEALER], "dealer_id") == ["BACK", "DLR1"]
