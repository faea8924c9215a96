"""Alerts for sales whose revenue is corrected shortly after delivery."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlot.frames import get_shuffle_partitions, get_skew_slice_count
from starlot.functions.columns import all_not_null, timestamp_ntz_lit
from starlot.operators.joins import lookup_join
from starlot.schema import (
    ARRIVAL_COLUMNS,
    BRONZE_SCHEMA,
    GRAIN,
    LONG,
    TEXT,
    select_fields,
    struct,
)
from starlot.scratch import staged
from starlot.sources.runs import RunFolder
from starlot.streaming.history import remember
from starlot.streaming.runner import for_each_batch

SEEN_REVENUES_SCHEMA = select_fields(
    BRONZE_SCHEMA, [*GRAIN, *ARRIVAL_COLUMNS, "revenue"]
)
ALERT_SCHEMA = struct(
    earlier_row_id=LONG, later_row_id=LONG, dealer_id=TEXT, revenue_change=LONG
)
CORRECTION_WINDOW = timedelta(hours=24)
_SALE_SLOT_KEY = [*GRAIN, "slot"]
_MATCHES_PER_SALT = 64


def watch_quick_corrections(
    stream: DataFrame,
    seen: RunFolder,
    alerts: RunFolder,
    within: timedelta = CORRECTION_WINDOW,
) -> DataStreamWriter:
    """Append an alert for each pair of a sale's revenues that landed at most ``within`` apart.

    ``seen`` is a folder with ``SEEN_REVENUES_SCHEMA`` that stores the rows of earlier batches.
    """
    valid_rows = stream.filter(all_not_null([*GRAIN, "revenue"])).select(
        SEEN_REVENUES_SCHEMA.fieldNames()
    )
    return for_each_batch(
        valid_rows, partial(alert_on_batch, seen, alerts, within=within)
    )


def alert_on_batch(
    seen: RunFolder,
    alerts: RunFolder,
    batch: DataFrame,
    label: str,
    within: timedelta = CORRECTION_WINDOW,
) -> None:
    """Process one ``watch_quick_corrections`` batch, alerting on pairs that include a new row."""
    alerts.append(
        find_conflicting_pairs(remember(seen, batch, label, within), within), label
    )


def find_conflicting_pairs(df: DataFrame, within: timedelta) -> DataFrame:
    """Return pairs of rows of the same sale that differ in revenue, at least one being ``is_new``.

    Rows are bucketed into time slots of length ``within``. Only new rows probe for matches, in
    their own slot and the two adjacent ones. Rows with a slot's most common revenue are never
    joined to each other, so redeliveries add no comparisons. Skewed slots are salted across tasks,
    and pairs are materialized only in the result.
    """
    candidates = staged(_find_conflict_candidates(df, within))
    slot_stats = staged(_compute_slot_stats(candidates))
    row_struct = F.struct(*ARRIVAL_COLUMNS, "revenue", "is_new")
    is_mode = F.expr("revenue = usual")
    num_salts = F.expr("IF(among_usual, usual_salts, other_salts)")
    salted_candidates = (
        lookup_join(candidates, slot_stats, _SALE_SLOT_KEY, "inner")
        .withColumn("among_usual", is_mode)
        .withColumn("salt", F.pmod(F.xxhash64("row_id"), num_salts))
    )
    probes = candidates.filter("is_new").withColumn("slot", _explode_slot_range(-1, 1))
    salted_probes = (
        lookup_join(probes, slot_stats, _SALE_SLOT_KEY, "inner")
        .withColumn(
            "among_usual", F.explode(F.array_distinct(F.array(F.lit(False), ~is_mode)))
        )
        .filter(num_salts > 0)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )

    join_keys = [*_SALE_SLOT_KEY, "among_usual", "salt"]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # An explicit partition count stops Spark from coalescing small inputs that have large outputs.
    left = salted_probes.select(*join_keys, row_struct.alias("asker")).repartition(
        num_partitions, *join_keys
    )
    right = salted_candidates.select(
        *join_keys, row_struct.alias("partner")
    ).repartition(num_partitions, *join_keys)
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(
            "asker.revenue != partner.revenue AND (NOT partner.is_new OR partner < asker)"
        )
        .selectExpr(
            "dealer_id",
            "least(asker, partner) earlier",
            "greatest(asker, partner) later",
        )
        .filter(F.col("later.landed_at") - F.col("earlier.landed_at") <= F.lit(within))
        .selectExpr(
            "earlier.row_id AS earlier_row_id",
            "later.row_id AS later_row_id",
            "dealer_id",
            "later.revenue - earlier.revenue AS revenue_change",
        )
    )


def _find_conflict_candidates(df: DataFrame, within: timedelta) -> DataFrame:
    """Prefilter to the few rows that could be in a conflicting pair, and add their ``slot``.

    A sale is kept if two adjacent slots together contain a new row and two distinct revenues. The
    check uses a hash of the sale key; a collision only keeps a few extra rows.
    """
    epoch_seconds = (F.col("landed_at") - timestamp_ntz_lit(datetime(1970, 1, 1))).cast(
        "bigint"
    )
    slotted = df.withColumns(
        {
            "slot": F.floor(epoch_seconds / within.total_seconds()),
            "sale_hash": F.xxhash64(*GRAIN),
        }
    )
    has_conflict = ((F.min("revenue") != F.max("revenue")) & F.bool_or("is_new")).alias(
        "disputed"
    )
    windows = slotted.withColumn("slot", _explode_slot_range(-1, 0)).groupBy(
        "sale_hash", "slot"
    )
    sale_hashes = staged(
        windows.agg(has_conflict).filter("disputed").select("sale_hash").distinct()
    )
    return lookup_join(slotted, sale_hashes, ["sale_hash"], "left_semi").drop(
        "sale_hash"
    )


def _compute_slot_stats(df: DataFrame) -> DataFrame:
    """Return the revenue mode per sale and slot, and salt counts for mode and non-mode rows."""

    def get_salt_count(row_count: Column) -> Column:
        return F.least(
            F.ceil(row_count / _MATCHES_PER_SALT),
            F.lit(get_skew_slice_count(df.sparkSession)),
        )

    revenue_counts = df.groupBy(*_SALE_SLOT_KEY, "revenue").count()
    return revenue_counts.groupBy(*_SALE_SLOT_KEY).agg(
        F.max_by("revenue", "count").alias("usual"),
        get_salt_count(F.max("count")).alias("usual_salts"),
        get_salt_count(F.sum("count") - F.max("count")).alias("other_salts"),
    )


def _explode_slot_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.col("slot") + first, F.col("slot") + last))
