"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlot.operators.joins import find_hot_keys
from starlot.schema import VERSION_COLUMNS


def newest(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, treating null keys as equal.

    Spark applies the top-1 limit both before and after the shuffle, so a hot key shuffles only one
    row per input partition. Sorting by a hash first avoids most comparisons of long ids.
    """
    keys_sql = ", ".join(f"`{name}`" for name in keys)
    order_sql = ", ".join(f"`{name}` DESC" for name in version)
    row_number_sql = f"row_number() OVER (PARTITION BY hash({keys_sql}), {keys_sql} ORDER BY {order_sql})"
    return (
        rows.selectExpr("*", f"{row_number_sql} AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


def deduplicate_by_row_id(bronze: DataFrame) -> DataFrame:
    """Return one row per ``row_id``. Rows that share a ``row_id`` are exact duplicates."""
    return newest(bronze, ["row_id"], ["landed_at"])


def newest_with_total(
    rows: DataFrame,
    keys: Sequence[str],
    tally: str,
    version: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """Return the latest row per key, with the ``tally`` column summed over all rows of that key."""
    value_cols = [name for name in rows.columns if name not in [*keys, tally]]
    aggregated = rows.groupBy(F.hash(*keys), *keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version)).alias("_row"),
        F.sum(tally).alias(tally),
    )
    return aggregated.select(*keys, "_row.*", tally).select(rows.columns)


def get_clustered_latest_with_total(
    rows: DataFrame, keys: Sequence[str], tally: str, cluster_by: Mapping[str, str]
) -> DataFrame:
    """Compute ``newest_with_total`` and cluster the result for writing in the same shuffle.

    ``cluster_by`` maps names to SQL expressions over the keys, such as a table's partitions. Rows
    with equal values are colocated in as few tasks as their size allows. Hot keys are
    pre-aggregated to avoid skewed tasks. ``rows`` is read several times.
    """
    key_hash = F.xxhash64(*keys)
    cluster_exprs = list(map(F.expr, cluster_by.values()))
    if hot_key_hashes := find_hot_keys(rows, keys):
        is_hot = key_hash.isin(list(hot_key_hashes))
        rows = rows.filter(~is_hot).union(
            newest_with_total(rows.filter(is_hot), keys, tally)
        )
    latest_window = Window.partitionBy(*cluster_exprs, key_hash, *keys).orderBy(
        *map(F.desc, VERSION_COLUMNS)
    )
    total_window = latest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.repartitionByRange(*cluster_exprs, key_hash).withColumns(
        {
            "_age": F.row_number().over(latest_window),
            tally: F.sum(tally).over(total_window),
        }
    )
    return ranked.filter("_age = 1").drop("_age")
