"""Tests for streaming jobs with out-of-order files, restarts and batch replays."""

import os
import random
from datetime import timedelta
from functools import partial
from itertools import combinations
from pathlib import Path

import pytest
from starlot.plans.status import last_load_outcomes
from starlot.plans.summary import yearly_branch_summary
from starlot.schema import BRONZE_SCHEMA, DEALER, GRAIN, SILVER_SCHEMA
from starlot.scratch import staged
from starlot.sources import lake
from starlot.sources.partitions import partition_by_hash
from starlot.sources.runs import RunFolder
from starlot.sources.table import Table
from starlot.streaming import corrections, loads, monitors
from starlot.streaming.history import remember
from starlot.streaming.runner import (
    read_parquet_stream,
    read_text_stream,
    run_available_now,
    for_each_batch,
    start_with_interval,
)
from tests.odd_rows import HEADER
from tests.shuffles import (
    SALE_COUNT,
    measure_shuffle_bytes,
    make_large_sales_df,
    measure_single_shuffle_bytes,
    make_sale_version,
)
from tests.support import (
    day,
    read_flat_sales,
    get_replaced_folders,
    delete_last_commit,
    frame,
    max_partition_share,
    get_query_plan,
    make_sale,
    values,
    write_lake,
)

# The latest version of one sale arrives first, followed by a duplicate and two older versions.
LATEST_SALE = make_sale(3, revenue=30, dealer_name="New Name", branch_name="New Yard")
DELIVERIES = [
    [
        LATEST_SALE,
        LATEST_SALE,
        make_sale(4, dealer_id="Z", sale_year=2023),
        make_sale(5, dealer_id=None),
    ],
    [
        LATEST_SALE,
        make_sale(1, revenue=10),
        make_sale(2, revenue=30),
        make_sale(6, dealer_id="Z", revenue=60),
    ]
    + [make_sale(7, dealer_id="A", modified_at=day(-900))],
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job after each delivery, then replays its last batch."""

    def run_job(job, *targets, deliveries=DELIVERIES):
        landing_dir = str(tmp_path / "landing")
        checkpoint_dir = tmp_path / "checkpoint"
        for rows in deliveries:
            frame(spark, rows).coalesce(1).write.parquet(landing_dir, mode="append")
            run_available_now(
                job(read_parquet_stream(spark, landing_dir), *targets),
                str(checkpoint_dir),
            )
        delete_last_commit(checkpoint_dir)
        run_available_now(
            job(read_parquet_stream(spark, landing_dir), *targets), str(checkpoint_dir)
        )

    return run_job


def test_each_row_is_appended_exactly_once(spark, tmp_path, run):
    target = RunFolder(spark, str(tmp_path / "rows"), SILVER_SCHEMA)
    run(loads.append_new_rows, target)
    assert [values(target.read_run(run_no), "row_id") for run_no in target.runs()] == [
        [3, 4, 5],
        [1, 2, 6, 7],
    ]


def test_in_order_batches_skip_earlier_runs_and_late_batches_are_deduplicated(
    spark, tmp_path
):
    history = RunFolder(spark, str(tmp_path), BRONZE_SCHEMA)
    rows = [make_sale(i, landed_at=day(i)) for i in range(4)]
    for run_no in (1, 2, 3):
        overlapping_df = remember(
            history, frame(spark, [rows[run_no]]), f"batch {run_no}"
        )
        assert all(f"run_no={run_no}" in path for path in overlapping_df.inputFiles())
    remember(history, frame(spark, rows[:2]), "late")
    remember(history, frame(spark, []), "empty")
    remember(history, frame(spark, rows[2:]), "resent")
    assert values(history.read(), "row_id") == [0, 1, 2, 3]


def test_silver_keeps_latest_version_and_counts_each_delivery_once(
    spark, tmp_path, run
):
    table = loads.current_sales_table(spark, str(tmp_path / "silver"))
    run(loads.keep_sales_current, table)
    expected = [(None, 5, 1), ("A", 7, 1), ("DLR1", 3, 5), ("Z", 6, 2)]
    assert values(table.read(), "dealer_id", "row_id", "deliveries") == expected


def test_small_batch_is_merged_into_tables_too_large_to_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    table = loads.current_sales_table(session, str(tmp_path / "silver"))
    summary = yearly_branch_summary(session, str(tmp_path / "report"))
    other_sales = [
        make_sale(i, date_id=f"DT{i}", sale_year=2020) for i in range(100, 200)
    ]
    batches = [
        DELIVERIES[0] + other_sales,
        DELIVERIES[1],
        [make_sale(8, dealer_id=None, units_sold=9)],
    ]
    for batch_id, rows in enumerate(batches):
        loads.upsert_sales(table, frame(session, rows), f"batch {batch_id}")
        summary.refresh(frame(session, rows), f"batch {batch_id}")

    assert len(table.current().folders) > 1
    expected = [(3, 5), (6, 2), (7, 1), (8, 2), *[(i, 1) for i in range(100, 200)]]
    assert values(table.read(), "row_id", "deliveries") == expected
    assert values(summary.read(), "sale_count", "total") == [
        (1, 2),
        (3, 13),
        (100, 200),
    ]


def test_single_row_batch_rewrites_one_partition_of_silver_and_summary_tables(
    spark, tmp_path
):
    table = loads.current_sales_table(spark, str(tmp_path / "silver"), days=1)
    summary = yearly_branch_summary(spark, str(tmp_path / "report"))

    def process_batch(rows, label):
        loads.upsert_sales(table, frame(spark, rows), label)
        summary.refresh(frame(spark, rows), label)

    process_batch(
        [make_sale(i, date_id=f"DT{100 * i}", sale_year=2020 + i) for i in range(5)],
        "first",
    )
    process_single_row = partial(
        process_batch,
        [make_sale(9, date_id="DT100", sale_year=2021, units_sold=7)],
        "second",
    )
    replaced_folders = get_replaced_folders(
        process_single_row, table, summary.counted, summary.totals
    )
    assert replaced_folders == [["period=100"], ["period=3"], ["period=2021"]]
    assert (
        values(summary.read(), "total")
        == values(table.read(), "units_sold")
        == [2, 2, 2, 2, 7]
    )


def test_dimension_keeps_stable_keys_and_latest_names(warehouse, run):
    run(loads.keep_dimension_current, warehouse, DEALER)
    expected = [("A", "Ridge Cars", 3), ("DLR1", "New Name", 1), ("Z", "Ridge Cars", 2)]
    assert values(warehouse.read_dimensions()[DEALER]) == expected


def test_star_load_keeps_latest_versions_and_cleans_up_staged_files(
    spark, warehouse, run
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_paths = set(scratch_dir.iterdir())
    run(loads.keep_star_current, warehouse)
    expected = [("A", 1000), ("DLR1", 30), ("Z", 60)]
    assert values(read_flat_sales(warehouse), "dealer_id", "revenue") == expected
    assert values(warehouse.quarantine("null_ids").read(), "row_id") == [5]
    assert warehouse.silver.runs() == [1, 2]
    assert set(scratch_dir.iterdir()) == original_paths


def test_csv_uploads_are_loaded_into_fact_table(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "checkpoint"
    landing_dir.mkdir()

    def run_stream():
        job = loads.stream_uploads_to_star(
            read_text_stream(spark, str(landing_dir)), warehouse
        )
        run_available_now(job, str(checkpoint_dir))

    for revenue in (10, 20):
        # The last line is intentionally truncated.
        record = f"BR1,DLR1,Van-M1,{revenue},2,DT1,1,1,2024,North Yard,Ridge Cars,Vanto"
        (landing_dir / f"{revenue}.csv").write_text(f"{HEADER}\n{record}\nBR1,DL")
        run_stream()
    delete_last_commit(checkpoint_dir)
    run_stream()
    assert values(read_flat_sales(warehouse), "dealer_id", "revenue") == [("DLR1", 20)]
    assert (
        values(warehouse.quarantine("csv").read(), "raw_text", "line_no")
        == [("BR1,DL", 3)] * 2
    )


def test_streaming_summary_retracts_superseded_versions(spark, tmp_path, run):
    summary = yearly_branch_summary(spark, str(tmp_path / "report"))
    run(loads.keep_summary_current, summary)
    assert values(summary.read()) == [
        (2024, "New Yard", 1, 2),
        (2024, "North Yard", 3, 6),
    ]


def test_daily_volumes_use_event_date_regardless_of_lateness(spark, tmp_path, run):
    table = Table(spark, str(tmp_path / "volumes"), monitors.DAILY_VOLUMES_SCHEMA)
    run(monitors.watch_daily_volumes, table)
    delay_seconds = timedelta(days=900, minutes=8).total_seconds()
    assert values(table.read()) == [
        ("north", day(-900), 1, 1, delay_seconds),
        ("north", day(0), 8, 0, 60),
    ]


def test_unknown_members_are_counted_across_batches(spark, tmp_path, run):
    lake_dir = write_lake(
        tmp_path / "stored", stored_dealer=[{"dealer_id": "DLR1", DEALER.key: 1}]
    )
    partition_spec = [partition_by_hash("member_id", 4)]
    table = Table(
        spark,
        str(tmp_path / "alerts"),
        monitors.UNKNOWN_MEMBERS_SCHEMA,
        partition_by=partition_spec,
    )
    run(monitors.watch_unknown_members, lake.dimensions(spark, lake_dir), table)
    assert values(table.read().filter("dim_name = 'dealer'").drop("dim_name")) == [
        ("A", 1, make_sale(7)["landed_at"]),
        ("Z", 2, make_sale(4)["landed_at"]),
    ]


def test_each_quick_correction_is_reported_exactly_once(spark, tmp_path, run):
    def make_revision(row_id, revenue, landed_at):
        return make_sale(row_id, revenue=revenue, landed_at=landed_at)

    history = RunFolder(spark, str(tmp_path / "seen"), corrections.SEEN_REVENUES_SCHEMA)
    alerts = RunFolder(spark, str(tmp_path / "alerts"), corrections.ALERT_SCHEMA)
    first_batch = [
        make_revision(2, 20, day(1)),
        make_revision(3, 50, day(1) + timedelta(microseconds=1)),
    ]
    second_batch = [
        *first_batch,
        make_revision(1, 10, day(0)),
        make_revision(4, 20, day(1.5)),
        make_revision(5, None, day(1)),
    ]
    run(
        corrections.watch_quick_corrections,
        history,
        alerts,
        deliveries=[first_batch, second_batch],
    )
    actual = values(alerts.read(), "earlier_row_id", "later_row_id", "revenue_change")
    assert actual == [(1, 2, 10), (2, 3, 30), (3, 4, -30)]


def make_sale_revisions(spark, row_count, revenue_expr, is_new_expr):
    """Return revisions of a single sale with landing times one second apart."""
    revisions_df = spark.range(row_count).selectExpr(
        *[f"'X' AS {name}" for name in GRAIN],
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * id AS landed_at",
        "id AS row_id",
        f"bigint({revenue_expr}) AS revenue",
        f"{is_new_expr} AS is_new",
    )
    return staged(revisions_df)


def test_pairs_across_time_buckets_and_batches_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        make_sale(
            i, revenue=rng.choice([1, 1, 1, 2, 3]), landed_at=day(rng.randrange(12) / 4)
        )
        for i in range(400)
    ]
    history = RunFolder(spark, str(tmp_path / "seen"), corrections.SEEN_REVENUES_SCHEMA)
    alerts = RunFolder(spark, str(tmp_path / "alerts"), corrections.ALERT_SCHEMA)
    for label, batch in {"first": rows[150:], "second": rows[:200]}.items():
        corrections.alert_on_batch(history, alerts, frame(spark, batch), label)
    expected = [
        (earlier["row_id"], later["row_id"], later["revenue"] - earlier["revenue"])
        for earlier, later in combinations(
            sorted(rows, key=lambda row: row["landed_at"]), 2
        )
        if earlier["revenue"] != later["revenue"]
        and later["landed_at"] - earlier["landed_at"] <= corrections.CORRECTION_WINDOW
    ]
    assert values(alerts.read().drop("dealer_id", "run_no")) == sorted(expected)


@pytest.mark.parametrize("revenue, is_new", [("id", "id = 0"), ("id = 0", "true")])
def test_pairing_scales_linearly_with_one_new_or_differing_row(
    spark, monkeypatch, revenue, is_new
):
    revisions_df = make_sale_revisions(spark, 80_000, revenue, is_new)
    staged_dfs = []
    monkeypatch.setattr(
        corrections,
        "staged",
        lambda df: staged_dfs.append(staged(df)) or staged_dfs[-1],
    )
    assert (
        corrections.find_conflicting_pairs(
            revisions_df, corrections.CORRECTION_WINDOW
        ).count()
        == 79_999
    )
    assert max(df.count() for df in staged_dfs) == 80_000


def test_pairs_for_hot_key_are_balanced_across_partitions(wide_spark):
    revisions_df = make_sale_revisions(wide_spark, 4000, "id", "id < 5")
    pairs_df = corrections.find_conflicting_pairs(
        revisions_df, corrections.CORRECTION_WINDOW
    )
    assert max_partition_share(pairs_df) < 1 / 6 and "Broadcast" not in get_query_plan(
        pairs_df
    )


def test_old_files_are_read_and_batch_labels_are_unique(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    lines_by_label = {}
    landing_dir.mkdir()

    def record_batch(batch_df, label):
        lines_by_label[label] = values(batch_df, "value")

    for name, mtime, checkpoint_name in [
        ("a", 10**9, "one"),
        ("b", 0, "one"),
        ("c", 0, "another"),
    ]:
        (landing_dir / name).write_text(name)
        os.utime(landing_dir / name, (mtime, mtime))
        run_available_now(
            for_each_batch(read_text_stream(spark, str(landing_dir)), record_batch),
            str(tmp_path / checkpoint_name),
        )
    assert list(lines_by_label.values()) == [["a"], ["b"], ["a", "b", "c"]]


def test_interval_trigger_respects_batch_size_limit(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    target = RunFolder(spark, str(tmp_path / "rows"), SILVER_SCHEMA)
    for rows in DELIVERIES:
        frame(spark, rows).coalesce(1).write.parquet(landing_dir, mode="append")
    job = loads.append_new_rows(
        read_parquet_stream(spark, landing_dir, max_batch_bytes=1), target
    )
    query = start_with_interval(
        job, str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert target.runs() == [1, 2]
    assert values(target.read(), "row_id") == list(range(1, 8))


def test_silver_upsert_shuffles_batch_once_without_shuffling_unaffected_rows(
    shuffling_spark, tmp_path
):
    spark = shuffling_spark
    feed_df = make_large_sales_df(shuffling_spark)
    table = loads.current_sales_table(spark, str(tmp_path / "silver"))
    corrections_df = frame(
        spark, [make_sale_version(i, SALE_COUNT + i) for i in range(0, SALE_COUNT, 50)]
    )
    full_shuffle_bytes = measure_single_shuffle_bytes(feed_df)
    assert (
        measure_shuffle_bytes(spark, partial(loads.upsert_sales, table, feed_df, "a"))
        < 1.3 * full_shuffle_bytes
    )
    assert (
        measure_shuffle_bytes(
            spark, partial(loads.upsert_sales, table, corrections_df, "b")
        )
        < full_shuffle_bytes / 5
    )
    expected = [(i, 1) if i % 50 else (SALE_COUNT + i, 2) for i in range(SALE_COUNT)]
    assert values(table.read(), "row_id", "deliveries") == sorted(expected)


def test_silver_upsert_counts_hot_key_deliveries_and_compacts_small_files(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starlot.sources.table.SPARE_FILES", 2)
    table = loads.current_sales_table(shuffling_spark, str(tmp_path / "silver"))
    hot_key_rows = [make_sale(i) for i in range(5000)]
    file_counts = []
    for batch_id, rows in enumerate(
        [
            hot_key_rows,
            [make_sale(5000, dealer_id="A")],
            [make_sale(5001, dealer_id="B")],
        ]
    ):
        loads.upsert_sales(table, frame(shuffling_spark, rows), f"batch {batch_id}")
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 1]
    assert values(table.read(), "row_id", "deliveries") == [
        (4999, 5000),
        (5000, 1),
        (5001, 1),
    ]
