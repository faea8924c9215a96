"""Load the fact table from silver: look up each sale's four dimension keys and upsert on them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.columns import all_not_null
from starlot.operators.joins import fits_broadcast, lookup_join
from starlot.operators.merge import merge, get_unmatched_rows
from starlot.operators.newest import newest
from starlot.plans.cancellations import exclude_cancelled_sales
from starlot.plans.silver import clean_sales, with_derived_columns
from starlot.plans.star_joins import (
    Dimensions,
    with_all_matching_keys,
    with_smallest_key,
)
from starlot.plans.warehouse import Warehouse, get_next_run_stamp, with_run_stamp
from starlot.schema import DATE, FACT_KEYS, GRAIN, MEASURES, VERSION_COLUMNS
from starlot.scratch import staged, temporary_stages

KEYED_SALE_COLUMNS = [*MEASURES, *FACT_KEYS, *VERSION_COLUMNS]


def load_fact(warehouse: Warehouse) -> int:
    """Load the fact table from silver, creating it if absent; return the last run read.

    Only unprocessed runs are read. The checkpoint is committed atomically with the rows, so
    rerunning the load, even after a crash, never applies a run twice.
    """
    last_run = warehouse.silver.last_run()
    if warehouse.fact.current().notes.get("silver_run") == last_run:
        return last_run
    _require_current_dimensions(warehouse, last_run)
    sales, source_rows = get_pending_sales(warehouse, last_run)
    keyed = with_all_matching_keys(
        sales, warehouse.read_dimensions(), source_rows
    ).select(KEYED_SALE_COLUMNS)
    if warehouse.fact.exists():
        with temporary_stages(warehouse.spark):
            merge_into_fact(warehouse, staged(keyed), silver_run=last_run)
    else:
        notes = {"silver_run": last_run, "stamp": last_run, "reserved_keys": {}}
        warehouse.fact.replace(with_run_stamp(keyed, last_run), **notes)
    return last_run


def get_pending_sales(
    warehouse: Warehouse, last_run: int
) -> tuple[DataFrame, DataFrame]:
    """Return the latest non-cancelled sales in unprocessed silver runs, and those runs' rows."""
    last_processed_run = warehouse.fact.current().notes.get("silver_run", 0)
    pending = warehouse.silver.read(last_processed_run, last_run).select(
        *GRAIN, *MEASURES, *VERSION_COLUMNS
    )
    # A single run is already deduplicated.
    sales = pending if last_run - last_processed_run <= 1 else newest(pending, GRAIN)
    return exclude_cancelled_sales(warehouse, sales, pending), pending


def _require_current_dimensions(warehouse: Warehouse, run_no: int) -> None:
    """Raise if a dimension is missing or stale, which would leave sales with permanent null keys.

    A dimension that was never loaded from silver is maintained externally and is used as is.
    """
    for table in warehouse.dimensions.values():
        snapshot = table.current()
        if snapshot.number == 0 or snapshot.notes.get("silver_run", run_no) < run_no:
            raise ValueError(
                f"{table.name} has not taken in silver run {run_no}; load it first"
            )


def merge_into_fact(
    warehouse: Warehouse, keyed: DataFrame, *, null_safe: bool = False, **notes
) -> None:
    """Upsert staged, keyed sales into the fact table without rewriting files for other dates.

    Rows with a null key are always inserted unless ``null_safe`` is set. The merge fails if
    multiple sales match one stored row. A failed merge always leaves the table unchanged.
    """
    fact, affected_rows = warehouse.fact, keyed
    notes["stamp"] = get_next_run_stamp(fact, notes.get("silver_run", 0))
    if fact.current().divided_by and fits_broadcast(keyed):
        # A semi join on the keys needs no shuffle and avoids rewriting insert-only dates.
        affected_rows = lookup_join(
            fact.read(keyed), keyed, FACT_KEYS, "left_semi", null_safe=null_safe
        )
    source = with_run_stamp(keyed, notes["stamp"])
    upsert = partial(
        upsert_sales, source=source, null_safe=null_safe, cluster_by=fact.levels
    )
    fact.update_keys(
        keyed.select(FACT_KEYS), upsert, touched=affected_rows, clustered=True, **notes
    )


def upsert_sales(stored: DataFrame, source: DataFrame, **merge_options) -> DataFrame:
    """Upsert run-stamped ``source`` rows into ``stored`` without overwriting newer versions."""
    update_cols = [*MEASURES, *VERSION_COLUMNS, "updated_in_run"]
    return merge(
        stored,
        source,
        FACT_KEYS,
        update=update_cols,
        version=VERSION_COLUMNS,
        **merge_options,
    )


def build_idempotent_source(bronze: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Stage the latest row per key combination for a null-safe merge, treating nulls as equal.

    Sales that differ only in ids missing from the dimensions are deduplicated to a single row.
    """
    latest = newest(with_smallest_key(bronze, dimensions), FACT_KEYS)
    return staged(with_derived_columns(latest).select(KEYED_SALE_COLUMNS))


def get_fully_keyed_sales(bronze: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the cleaned, deduplicated sales that match all four dimensions, with their keys."""
    sales = clean_sales(bronze.filter(all_not_null(GRAIN)))
    return with_smallest_key(sales, dimensions, bronze).filter(all_not_null(FACT_KEYS))


def compute_merge_changes(fact: DataFrame, keyed: DataFrame) -> DataFrame:
    """Return the changes that merging ``keyed`` into ``fact`` would make, with old and new values.

    Matched rows with unchanged revenue and units are excluded.
    """

    def prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
        renames = {"revenue": f"{prefix}_revenue", "units_sold": f"{prefix}_units"}
        return df.select(*FACT_KEYS, *renames).withColumnsRenamed(renames)

    old = prefix_measures(fact, "old")
    new = staged(prefix_measures(keyed, "new"))
    is_unchanged = F.equal_null("old_revenue", "new_revenue") & F.equal_null(
        "old_units", "new_units"
    )
    updates = lookup_join(old, new, FACT_KEYS, "inner").filter(~is_unchanged)
    inserts = get_unmatched_rows(new, old, FACT_KEYS)
    return (
        updates.withColumn("change_kind", F.lit("update"))
        .unionByName(
            inserts.withColumn("change_kind", F.lit("insert")), allowMissingColumns=True
        )
        .select(
            *FACT_KEYS,
            "change_kind",
            "old_revenue",
            "old_units",
            "new_revenue",
            "new_units",
        )
    )


def rebuild_period(
    warehouse: Warehouse, bronze: DataFrame, first_date_id: str, last_date_id: str
) -> None:
    """Overwrite the fact rows in an inclusive date range with that range's sales from ``bronze``.

    Unlike a merge, this deletes stored sales that are missing from the feed. The period consists of
    the date dimension's ids between the bounds. The overwrite is atomic for readers, and the
    backfill is idempotent.
    """
    dimensions = warehouse.read_dimensions()
    in_period = F.col(DATE.id).between(first_date_id, last_date_id)
    period_keys = dimensions[DATE].filter(in_period).select(DATE.key)
    source_rows = bronze.filter(in_period)
    sales = exclude_cancelled_sales(warehouse, clean_sales(source_rows), source_rows)
    keyed = with_smallest_key(sales, dimensions, source_rows)
    rebuilt = keyed.filter(F.col(DATE.key).isNotNull()).select(KEYED_SALE_COLUMNS)

    def overwrite_period(stored: DataFrame) -> DataFrame:
        outside_period = lookup_join(stored, period_keys, [DATE.key], "left_anti")
        return outside_period.unionByName(rebuilt, allowMissingColumns=True)

    warehouse.fact.update(period_keys, overwrite_period)
