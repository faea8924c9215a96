"""Load dimensions from silver: assign surrogate keys to new members and update labels (SCD 1)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators.keys import assign_surrogate_keys, get_max_key
from starlot.operators.merge import get_unmatched_rows, update_matched
from starlot.operators.newest import newest
from starlot.plans.warehouse import Warehouse, get_next_run_stamp, with_run_stamp
from starlot.schema import DIMENSIONS, LINEAGE_SCHEMA, VERSION_COLUMNS, Dimension
from starlot.scratch import staged, temporary_stages
from starlot.session import run_concurrently
from starlot.sources.table import Table

INITIAL, INCREMENTAL = "0", "1"


def load_dimensions(
    warehouse: Warehouse, load_flag: str = INITIAL, *, skip_null_id: bool = False
) -> None:
    """Run ``load_dimension`` for all four dimensions concurrently."""
    # Resolve these first so the four jobs do not each scan the fact and race to save the result.
    warehouse.reserved_keys()
    load = partial(
        load_dimension, warehouse, load_flag=load_flag, skip_null_id=skip_null_id
    )
    run_concurrently(
        warehouse.spark, [partial(load, dimension) for dimension in DIMENSIONS]
    )


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    load_flag: str = INITIAL,
    *,
    skip_null_id: bool = False,
) -> int:
    """Upsert the members found in silver, creating the table if absent; return the last run read.

    Load flag '0' reads all of silver; any other value reads only the runs that this dimension has
    not processed. Existing surrogate keys are never changed or reused. A null id never matches,
    so every load that contains one inserts a new member for it unless ``skip_null_id`` is set.
    """
    table = warehouse.dimensions[dimension]
    last_run = warehouse.silver.last_run()
    last_processed_run = (
        None if load_flag == INITIAL else table.current().notes.get("silver_run")
    )
    if last_processed_run != last_run:
        sales = warehouse.silver.read(last_processed_run or 0, last_run)
        if skip_null_id:
            sales = sales.filter(F.col(dimension.id).isNotNull())
        reserved_key = warehouse.reserved_keys().get(dimension.name)
        upsert_dimension(table, dimension, sales, reserved_key, silver_run=last_run)
    return last_run


def upsert_dimension(
    table: Table,
    dimension: Dimension,
    sales: DataFrame,
    reserved_key: int | None = None,
    **notes,
) -> None:
    """Upsert the members in ``sales`` into a dimension table, overwriting labels in place.

    A member's label comes from its latest sale and is never replaced by an older one. New surrogate
    keys continue without gaps from the highest stored or reserved key. Only the buckets containing
    these members are rewritten.
    """
    notes["stamp"] = run_stamp = get_next_run_stamp(table, notes.get("silver_run", 0))
    members = with_run_stamp(extract_members(sales, dimension), run_stamp)

    def upsert(stored: DataFrame) -> DataFrame:
        last_key = get_max_key(table.read(), dimension.key, reserved_key)
        update_cols = [*dimension.labels, *VERSION_COLUMNS, "updated_in_run"]
        updated = update_matched(
            stored, members, [dimension.id], update_cols, version=VERSION_COLUMNS
        )
        return updated.unionByName(
            key_new_members(members, stored, dimension, last_key)
        )

    with temporary_stages(table.spark):
        if table.exists():
            members = staged(members)
            table.update(members, upsert, **notes)
        else:
            keyed = assign_surrogate_keys(
                members, dimension.id, dimension.key, after=reserved_key or 0
            )
            table.replace(keyed, **notes)


def extract_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per id in ``sales``, including null, with its label and source version."""
    if dimension.renamable:
        return newest(
            sales.select(dimension.id, *dimension.labels, *VERSION_COLUMNS),
            [dimension.id],
        )
    # Labels are the same in every version, so there is no need to sort or track versions.
    null_version_cols = {
        name: F.lit(None).cast(LINEAGE_SCHEMA[name].dataType)
        for name in VERSION_COLUMNS
    }
    return (
        sales.select(dimension.id, *dimension.labels)
        .distinct()
        .withColumns(null_version_cols)
    )


def key_new_members(
    members: DataFrame,
    stored: DataFrame,
    dimension: Dimension,
    last_key: int | None = None,
) -> DataFrame:
    """Return the ``members`` missing from ``stored``, with surrogate keys assigned.

    ``members`` must be distinct. Keys start after ``last_key``, by default the highest stored key.
    """
    max_key = get_max_key(stored, dimension.key) if last_key is None else last_key
    new_members = get_unmatched_rows(members, stored, [dimension.id])
    return assign_surrogate_keys(new_members, dimension.id, dimension.key, max_key)
