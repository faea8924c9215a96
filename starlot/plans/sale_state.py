"""State tables with one row per sale, updated by each batch of the feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlot.schema import DATE, GRAIN
from starlot.sources.partitions import partition_by_range
from starlot.sources.table import Table

DAYS_PER_PARTITION = 32


def sales_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    days_per_partition: int = DAYS_PER_PARTITION,
) -> Table:
    """Return a table range-partitioned by sale date. Use one day per partition for large feeds."""
    return Table(
        spark,
        path,
        schema,
        partition_by=[partition_by_range(DATE.id, days_per_partition)],
    )


def merge_batch(
    table: Table,
    batch: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    *,
    clustered: bool = False,
    **notes,
) -> None:
    """Replace the existing rows for the batch's sales with the result of ``merge_fn`` on them.

    ``merge_fn`` may also receive other rows from the affected partitions and must pass them
    through. In a large table, most of those rows bypass it and are not shuffled. Set ``clustered``
    if its output is already clustered by the table's partition levels to avoid another shuffle.
    """
    table.update_keys(batch.select(GRAIN), merge_fn, clustered=clustered, **notes)
