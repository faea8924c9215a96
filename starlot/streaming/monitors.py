"""Streaming jobs that monitor the feed and raise alerts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlot.frames import cached
from starlot.functions.columns import seconds_between
from starlot.functions.sales import explode_member_ids
from starlot.operators.joins import prefilter_by_keys
from starlot.operators.merge import merge
from starlot.plans.star_joins import Dimensions, union_dimensions
from starlot.schema import GRAIN, LONG, TEXT, TIMESTAMP_NTZ, struct
from starlot.sources.table import Table
from starlot.streaming.runner import for_each_batch

DAILY_VOLUMES_SCHEMA = struct(
    source_system=TEXT,
    window_start=TIMESTAMP_NTZ,
    row_count=LONG,
    late_rows=LONG,
    max_delay_seconds=LONG,
)
UNKNOWN_MEMBERS_SCHEMA = struct(
    dim_name=TEXT, member_id=TEXT, row_count=LONG, first_landed_at=TIMESTAMP_NTZ
)
_SOURCE_DAY_KEY = ["source_system", "window_start"]


def watch_daily_volumes(
    stream: DataFrame, table: Table, late_after: timedelta = timedelta(days=1)
) -> DataStreamWriter:
    """Maintain a ``DAILY_VOLUMES_SCHEMA`` table of row counts and delivery delays.

    The running totals are one small row per source and ``modified_at`` day, so they live in Spark's
    state store. Each batch upserts the totals of the affected days, so replays are idempotent.
    Spark keeps one store per shuffle partition, so start this job in a session that has only a few.
    """
    delay = F.greatest(seconds_between("modified_at", "landed_at"), F.lit(0))
    daily_stats = stream.groupBy("source_system", F.window("modified_at", "1 day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(delay > late_after.total_seconds()).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )

    def upsert(batch: DataFrame, _: int) -> None:
        with cached(batch) as updates:
            table.update(
                updates, lambda existing: merge(existing, updates, _SOURCE_DAY_KEY)
            )

    totals = daily_stats.withColumn("window_start", F.col("window.start")).drop(
        "window"
    )
    return totals.writeStream.outputMode("update").foreachBatch(upsert)


def watch_unknown_members(
    stream: DataFrame, dimensions: Dimensions, table: Table
) -> DataStreamWriter:
    """Maintain an ``UNKNOWN_MEMBERS_SCHEMA`` table of ids found in sales but not in the dimensions.

    If there are many, partition the table with ``partition_by_hash("member_id", ...)`` so that a
    batch rewrites only the affected buckets.
    """
    return for_each_batch(
        stream.select(*GRAIN, "landed_at"),
        partial(count_unknown_members, dimensions, table),
    )


def count_unknown_members(
    dimensions: Dimensions, table: Table, batch: DataFrame, label: str
) -> None:
    """Process one ``watch_unknown_members`` batch. Replays are skipped to avoid double counting."""
    if table.current().notes.get("label") == label:
        return
    key_columns = ["dim_name", "member_id"]
    batch_members = (
        batch.select(explode_member_ids(), "landed_at")
        .filter(F.col("member_id").isNotNull())
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"), F.min("landed_at").alias("first_landed_at")
        )
    )
    known_members = prefilter_by_keys(
        union_dimensions(dimensions).select(key_columns), batch_members, key_columns
    )
    unknown_members = batch_members.join(known_members, key_columns, "left_anti")

    def merge_counts(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(unknown_members)
            .groupBy(*key_columns)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.min("first_landed_at").alias("first_landed_at"),
            )
        )

    table.update(unknown_members, merge_counts, label=label)
