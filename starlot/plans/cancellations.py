"""Delete sales cancelled by the source system, since an upsert never removes rows.

A cancellation applies to every version of a sale up to its timestamp, including late-arriving
ones. Only a strictly later version rebooks the sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.frames import union_by_name
from starlot.functions.columns import all_not_null
from starlot.operators.joins import lookup_join, prefilter_by_keys, sparse_lookup_join
from starlot.plans.sale_state import merge_batch
from starlot.plans.star_joins import with_all_matching_keys
from starlot.plans.warehouse import Warehouse
from starlot.schema import FACT_KEYS, GRAIN
from starlot.scratch import staged, temporary_stages

_NOT_CANCELLED_CONDITION = "cancelled_at IS NULL OR modified_at > cancelled_at"


def cancel_sales(
    warehouse: Warehouse,
    cancellations: DataFrame,
    label: str | None = None,
    *,
    feed: DataFrame | None = None,
) -> None:
    """Record ``cancellations`` and delete the cancelled fact rows, leaving dimensions unchanged.

    Cancellations with a null id go to the ``notices`` quarantine. Imported fact rows have no
    version, so any matching cancellation deletes them unless the bronze ``feed`` shows a later
    booking. Only dates with deletions are rewritten, so replaying cancellations changes no sales.
    """
    has_ids = all_not_null(GRAIN)
    warehouse.quarantine("notices").append(cancellations.filter(~has_ids), label)
    with temporary_stages(warehouse.spark):
        latest = staged(_latest(cancellations.filter(has_ids)))
        merge_batch(
            warehouse.cancelled,
            latest,
            lambda stored: _latest(stored.unionByName(latest)),
        )
        effective = latest if feed is None else _exclude_rebooked_sales(latest, feed)
        keyed = with_all_matching_keys(effective, warehouse.read_dimensions(), latest)
        keyed = staged(
            keyed.filter(all_not_null(FACT_KEYS)).select(*FACT_KEYS, "cancelled_at")
        )

        def drop_cancelled(stored: DataFrame) -> DataFrame:
            return lookup_join(stored, keyed, FACT_KEYS).filter(
                _NOT_CANCELLED_CONDITION
            )

        joined = sparse_lookup_join(warehouse.fact.read(keyed), keyed, FACT_KEYS)
        keys_to_delete = staged(
            joined.filter(f"({_NOT_CANCELLED_CONDITION}) IS NOT TRUE").select(FACT_KEYS)
        )
        if not keys_to_delete.isEmpty():
            warehouse.fact.update_keys(keys_to_delete, drop_cancelled)


def exclude_cancelled_sales(
    warehouse: Warehouse, sales: DataFrame, source_rows: DataFrame
) -> DataFrame:
    """Filter out cancelled ``sales``. ``source_rows`` is the stored data they were derived from."""
    if not warehouse.cancelled.exists():
        return sales
    cancellations = prefilter_by_keys(
        warehouse.cancelled.read(source_rows), source_rows, GRAIN
    )
    return (
        sparse_lookup_join(sales, cancellations, GRAIN, source_rows)
        .filter(_NOT_CANCELLED_CONDITION)
        .drop("cancelled_at")
    )


def _latest(cancellations: DataFrame) -> DataFrame:
    return cancellations.groupBy(*GRAIN).agg(
        F.max("cancelled_at").alias("cancelled_at")
    )


def _exclude_rebooked_sales(cancellations: DataFrame, feed: DataFrame) -> DataFrame:
    versions = prefilter_by_keys(
        feed.select(*GRAIN, "modified_at"), cancellations, GRAIN
    )
    max_timestamps = [
        F.max(name).alias(name) for name in ("cancelled_at", "modified_at")
    ]
    return (
        union_by_name([cancellations, versions])
        .groupBy(*GRAIN)
        .agg(*max_timestamps)
        .filter(f"({_NOT_CANCELLED_CONDITION}) IS NOT TRUE")
    )
