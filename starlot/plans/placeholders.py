"""Handle late-arriving dimensions by assigning placeholder keys and resolving them later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators import bloom
from starlot.operators.joins import lookup_join
from starlot.operators.newest import newest
from starlot.plans.cancellations import exclude_cancelled_sales
from starlot.plans.fact import KEYED_SALE_COLUMNS, get_pending_sales, upsert_sales
from starlot.plans.star_joins import Dimensions, with_smallest_key
from starlot.plans.warehouse import Warehouse, get_next_run_stamp, with_run_stamp
from starlot.schema import (
    BRONZE_SCHEMA,
    FACT_SCHEMA,
    FACT_KEYS,
    GRAIN,
    INT,
    VERSION_COLUMNS,
    select_fields,
    struct,
)
from starlot.scratch import staged, temporary_stages

UNKNOWN_KEY = -1
_UNRESOLVED_SALES_SCHEMA = struct(
    select_fields(BRONZE_SCHEMA, [*GRAIN, *VERSION_COLUMNS]),
    FACT_SCHEMA,
    unknown_count=INT,
)


def with_placeholder_keys(
    sales: DataFrame, dimensions: Dimensions, source_rows: DataFrame | None = None
) -> DataFrame:
    """Add one set of dimension keys per sale, using a joinable placeholder for null or unknown ids.

    ``unknown_count`` records how many of the four keys are placeholders.
    """
    keyed = with_smallest_key(sales, dimensions, source_rows)
    unknown_count = sum(F.col(key).isNull().cast("int") for key in FACT_KEYS)
    return keyed.withColumn("unknown_count", unknown_count).fillna(
        UNKNOWN_KEY, FACT_KEYS
    )


def load_fact_with_placeholders(warehouse: Warehouse) -> int:
    """Like ``load_fact``, but without requiring up-to-date dimensions; return the last run read.

    A sale with an unknown member is stored with the placeholder key so that totals are complete,
    and its ids are saved in ``waiting_sales``. Every call retries the lookup for unresolved sales
    and assigns real keys where members now exist, in the same commit as the new sales. While any
    sale is unresolved, use this instead of ``load_fact``, which would insert its correction as a
    duplicate row.
    """
    fact = warehouse.fact
    last_run = warehouse.silver.last_run()
    unresolved, (pending, source_rows) = get_unresolved_sales(
        warehouse
    ), get_pending_sales(warehouse, last_run)
    run_stamp = get_next_run_stamp(fact, last_run)
    with temporary_stages(warehouse.spark):
        active_unresolved = exclude_cancelled_sales(
            warehouse, unresolved.select(pending.columns), unresolved
        )
        # Pending sales are unique, so only those that are also unresolved need deduplication.
        possible_matches, unmatched = bloom.split(pending, unresolved, GRAIN)
        sales = unmatched.union(
            newest(possible_matches.union(active_unresolved), GRAIN)
        )
        ids = source_rows.select(GRAIN).union(unresolved.select(GRAIN))
        keyed = with_placeholder_keys(sales, warehouse.read_dimensions(), ids)
        has_placeholder = F.col("unknown_count") > 0
        keyed = staged(
            keyed.withColumns(
                {name: F.when(has_placeholder, F.col(name)) for name in GRAIN}
            )
        )
        resolved = keyed.filter(~has_placeholder)
        still_unresolved = keyed.filter(has_placeholder)

        def to_fact_rows(df: DataFrame) -> DataFrame:
            return with_run_stamp(df.select(KEYED_SALE_COLUMNS), run_stamp)

        def rekey_and_upsert(stored: DataFrame) -> DataFrame:
            stored_resolved = lookup_join(
                stored, unresolved, [*FACT_KEYS, *VERSION_COLUMNS], "left_anti"
            )
            merged = upsert_sales(stored_resolved, to_fact_rows(resolved))
            return merged.unionByName(to_fact_rows(still_unresolved))

        fact.update_keys(
            keyed.unionByName(unresolved).select(FACT_KEYS),
            rekey_and_upsert,
            silver_run=last_run,
            stamp=run_stamp,
            waiting_run=warehouse.audit(
                "waiting_sales", _UNRESOLVED_SALES_SCHEMA
            ).append(still_unresolved),
            reserved_keys=warehouse.reserved_keys(),
        )
    return last_run


def get_unresolved_sales(warehouse: Warehouse) -> DataFrame:
    """Return the fact rows that have placeholder keys, with their ids and ``unknown_count``."""
    run_no = warehouse.fact.current().notes.get("waiting_run", 0)
    return (
        warehouse.audit("waiting_sales", _UNRESOLVED_SALES_SCHEMA)
        .read(run_no - 1, run_no)
        .drop("run_no")
    )
