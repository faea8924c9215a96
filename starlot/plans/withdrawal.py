"""Roll back a bad delivery from a loaded star schema while preserving later deliveries.

Silver and gold rows carry the ``row_id`` of their source row. Only rows derived from a withdrawn
row need correcting, so the rollback is a no-op once none remain.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.frames import union_by_name
from starlot.functions.columns import all_not_null, any_of, timestamp_ntz_lit
from starlot.functions.sales import version_struct
from starlot.operators.joins import lookup_join
from starlot.operators.merge import get_unmatched_rows, update_matched
from starlot.plans.cancellations import exclude_cancelled_sales
from starlot.plans.dimensions import extract_members
from starlot.plans.placeholders import get_unresolved_sales
from starlot.plans.silver import clean_sales
from starlot.plans.warehouse import Warehouse, get_next_run_stamp, with_run_stamp
from starlot.schema import (
    DIMENSIONS,
    FACT_KEYS,
    GRAIN,
    MEASURES,
    VERSION_COLUMNS,
    Dimension,
)
from starlot.scratch import staged, temporary_stages
from starlot.session import run_concurrently
from starlot.sources.runs import RunFolder
from starlot.sources.table import Table


def withdraw_delivery(
    warehouse: Warehouse,
    source_system: str,
    landed_from: datetime,
    landed_before: datetime,
    history: DataFrame | None = None,
) -> None:
    """Roll back one source system's rows in a landing time range from silver and gold.

    Each affected sale, branch or dealer reverts to its latest remaining row with all four ids,
    falling back to its row in the adopted star schema. If neither exists, a sale is deleted, while
    a member keeps its key and gets a null name. Silver lacks superseded versions, so they are read
    from ``history``: all loaded bronze rows, by default from the warehouse's bronze folder. Bronze
    is never modified. If the job is interrupted, rerun it before the next load.
    """
    warehouse.silver.finish_corrections()
    fact = warehouse.fact
    if fact.current().notes.get("silver_run") != warehouse.silver.last_run():
        raise ValueError(
            "finish the load that is under way before withdrawing a delivery"
        )
    delivery = [source_system, landed_from.isoformat(), landed_before.isoformat()]
    prior_withdrawals = fact.current().notes.get("withdrawn", [])
    history = warehouse.bronze.read().drop("run_no") if history is None else history
    is_excluded = any_of(
        _is_in_delivery(*withdrawal) for withdrawal in [*prior_withdrawals, delivery]
    )
    remaining = history.filter(all_not_null(GRAIN) & ~is_excluded)

    with temporary_stages(warehouse.spark):
        withdrawn = staged(
            history.filter(_is_in_delivery(*delivery))
            .select(*GRAIN, *VERSION_COLUMNS)
            .distinct()
        )
        _require_withdrawable(warehouse, _is_in_delivery(*delivery), withdrawn)
        if delivery not in prior_withdrawals:
            fact.note(withdrawn=[*prior_withdrawals, delivery])
        versions = staged(
            lookup_join(
                remaining, withdrawn.select(GRAIN).distinct(), GRAIN, "left_semi"
            )
        )
        jobs = [
            partial(
                _correct_silver, warehouse.silver, _is_in_delivery(*delivery), versions
            ),
            partial(_correct_fact, warehouse, withdrawn, versions),
            *[
                partial(
                    _correct_names, warehouse.dimensions[dim], dim, withdrawn, remaining
                )
                for dim in DIMENSIONS
                if dim.renamable
            ],
        ]
        run_concurrently(warehouse.spark, jobs)


def _is_in_delivery(source_system: str, landed_from: str, landed_before: str) -> Column:
    start, end = (
        timestamp_ntz_lit(datetime.fromisoformat(bound))
        for bound in (landed_from, landed_before)
    )
    in_period = (F.col("landed_at") >= start) & (F.col("landed_at") < end)
    return (F.col("source_system") == source_system) & in_period


def _require_withdrawable(
    warehouse: Warehouse, is_withdrawn: Column, withdrawn: DataFrame
) -> None:
    if not get_unmatched_rows(
        warehouse.silver.read().filter(is_withdrawn), withdrawn, VERSION_COLUMNS
    ).isEmpty():
        raise ValueError(
            "silver holds rows of the delivery that the history lacks; pass its feed"
        )
    if not lookup_join(
        get_unresolved_sales(warehouse), withdrawn, VERSION_COLUMNS, "left_semi"
    ).isEmpty():
        raise ValueError(
            "sales of the delivery are still stored under placeholder keys"
        )


def _correct_silver(
    silver: RunFolder, is_withdrawn: Column, versions: DataFrame
) -> None:
    """Replace the withdrawn rows in each silver run with the versions they superseded."""
    for (run_no,) in (
        silver.read().filter(is_withdrawn).select("run_no").distinct().collect()
    ):
        run_df = silver.read_run(run_no)
        affected = run_df.filter(is_withdrawn).select(
            *GRAIN, version_struct().alias("faulty")
        )
        older_versions = lookup_join(versions, affected, GRAIN, "inner").filter(
            version_struct() < F.col("faulty")
        )
        replacements = get_unmatched_rows(
            staged(clean_sales(older_versions.drop("faulty"))),
            silver.read(),
            VERSION_COLUMNS,
        )
        silver.correct(run_no, run_df.filter(~is_withdrawn).unionByName(replacements))


def _correct_fact(
    warehouse: Warehouse, withdrawn: DataFrame, versions: DataFrame
) -> None:
    fact = warehouse.fact
    affected = staged(lookup_join(fact.read(), withdrawn, VERSION_COLUMNS, "inner"))
    if affected.isEmpty():
        return
    previous_versions = staged(
        clean_sales(versions).select(*GRAIN, *MEASURES, *VERSION_COLUMNS)
    )
    restored = lookup_join(
        affected.drop(*MEASURES, *VERSION_COLUMNS), previous_versions, GRAIN, "inner"
    )
    unmatched = lookup_join(affected, previous_versions, GRAIN, "left_anti").select(
        *FACT_KEYS, *GRAIN
    )
    adopted = lookup_join(
        _read_adopted_rows(fact), unmatched.distinct(), FACT_KEYS, "inner"
    )
    replacements = exclude_cancelled_sales(
        warehouse, union_by_name([restored, adopted]), affected
    ).drop(*GRAIN)
    run_stamp = get_next_run_stamp(fact)

    def replace_withdrawn_rows(target: DataFrame) -> DataFrame:
        unaffected = lookup_join(target, withdrawn, VERSION_COLUMNS, "left_anti")
        return unaffected.unionByName(
            replacements.withColumn("updated_in_run", F.lit(run_stamp))
        )

    fact.update(affected, replace_withdrawn_rows, stamp=run_stamp)


def _correct_names(
    table: Table, dimension: Dimension, withdrawn: DataFrame, remaining: DataFrame
) -> None:
    affected = staged(
        lookup_join(table.read(), withdrawn, VERSION_COLUMNS, "left_semi")
    )
    if affected.isEmpty():
        return
    merge_keys = [dimension.id, dimension.key]
    member_history = lookup_join(
        remaining, affected.select(dimension.id), [dimension.id], "left_semi"
    )
    adopted = _read_adopted_rows(table).select(
        dimension.key, F.col(dimension.label).alias("adopted")
    )
    restored_names = (
        affected.select(merge_keys)
        .join(extract_members(member_history, dimension), dimension.id, "left")
        .join(adopted, dimension.key, "left")
        .withColumn(
            dimension.label, F.expr(f"IF(row_id IS NULL, adopted, {dimension.label})")
        )
    )
    run_stamp = get_next_run_stamp(table)
    update_columns = [dimension.label, *VERSION_COLUMNS, "updated_in_run"]
    source = staged(with_run_stamp(restored_names, run_stamp))
    table.update(
        affected,
        lambda target: update_matched(target, source, merge_keys, update_columns),
        stamp=run_stamp,
    )


def _read_adopted_rows(table: Table) -> DataFrame:
    return table.read_first_version().filter("row_id IS NULL")
