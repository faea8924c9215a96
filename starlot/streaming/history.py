"""Persisted row history for a stream. Each batch reads only the time range it needs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.columns import timestamp_ntz_lit
from starlot.operators.newest import deduplicate_by_row_id
from starlot.sources.runs import RunFolder


def remember(
    seen: RunFolder, batch: DataFrame, label: str, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Deduplicate ``batch`` internally and against ``seen``, then append the new rows to ``seen``.

    Returns the stored rows that landed within ``margin`` of the batch, with ``is_new`` set on
    those just appended. A duplicate has its original's landing time, so only runs that overlap the
    batch's time range are read: at most the last one for an in-order feed. The range comes from the
    batch rather than the wall clock, so even a batch that is years late finds its nearby rows.
    """
    batch_min, batch_max = batch.agg(F.min("landed_at"), F.max("landed_at")).first()
    if batch_min is None:
        return batch.limit(0).withColumn("is_new", F.lit(True))
    start = batch_min - min(margin, batch_min - datetime.min)
    end = batch_max + min(margin, datetime.max - batch_max)
    in_range = F.col("landed_at").between(
        timestamp_ntz_lit(start), timestamp_ntz_lit(end)
    )

    cutoff_run = latest_run = seen.last_run()
    while cutoff_run > 0 and _get_landed_at_upper_bound(seen, cutoff_run) >= start:
        cutoff_run -= 1
    existing_rows = seen.read(after=cutoff_run).filter(in_range)
    new_rows = deduplicate_by_row_id(batch).join(existing_rows, "row_id", "left_anti")
    high_watermark = max(batch_max, _get_landed_at_upper_bound(seen, latest_run))
    run_no = seen.append(new_rows, label, landed_through=high_watermark.isoformat())

    rows_in_range = seen.read(cutoff_run, run_no).filter(in_range)
    return rows_in_range.withColumn("is_new", F.col("run_no") == run_no).drop("run_no")


def _get_landed_at_upper_bound(seen: RunFolder, run_no: int) -> datetime:
    """Return the ``landed_at`` high watermark as of a run, or ``datetime.max`` if not recorded."""
    if run_no == 0:
        return datetime.min
    high_watermark = seen.notes(run_no).get("landed_through")
    return datetime.fromisoformat(high_watermark) if high_watermark else datetime.max
