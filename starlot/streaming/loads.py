"""Streaming loads for silver tables, dimensions, summaries and the full star schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlot.frames import union_by_name
from starlot.operators.newest import get_clustered_latest_with_total
from starlot.plans.cancellations import cancel_sales
from starlot.plans.dimensions import upsert_dimension
from starlot.plans.sale_state import DAYS_PER_PARTITION, merge_batch, sales_table
from starlot.plans.silver import with_derived_columns
from starlot.plans.star import load_csv, load_star
from starlot.plans.summary import SalesSummary
from starlot.plans.warehouse import Warehouse
from starlot.schema import (
    DERIVED_COLUMNS,
    GRAIN,
    LONG,
    SILVER_SCHEMA,
    VERSION_COLUMNS,
    Dimension,
    struct,
)
from starlot.sources.landing import number_lines
from starlot.sources.runs import RunFolder
from starlot.sources.table import Table
from starlot.streaming.history import remember
from starlot.streaming.runner import for_each_batch

CURRENT_SALES_SCHEMA = struct(SILVER_SCHEMA, deliveries=LONG)


def append_new_rows(stream: DataFrame, target: RunFolder) -> DataStreamWriter:
    """Append each incoming row once, with derived columns. Only exact duplicates are dropped."""
    return for_each_batch(with_derived_columns(stream), partial(remember, target))


def current_sales_table(
    spark: SparkSession, path: str, days: int = DAYS_PER_PARTITION
) -> Table:
    """Return a silver table with one row per sale and its ``deliveries`` count."""
    return sales_table(spark, path, CURRENT_SALES_SCHEMA, days)


def keep_sales_current(stream: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert each sale's latest version into a ``current_sales_table``, in any arrival order."""
    return for_each_batch(stream, partial(upsert_sales, table))


def upsert_sales(table: Table, batch: DataFrame, label: str) -> None:
    """Process one ``keep_sales_current`` batch. Replays are skipped to avoid double counting."""
    if table.current().notes.get("label") == label:
        return
    incoming = batch.drop(*DERIVED_COLUMNS).withColumn("deliveries", F.lit(1))

    def merge_versions(existing: DataFrame) -> DataFrame:
        versions = existing.drop(*DERIVED_COLUMNS).unionByName(incoming)
        latest_sales = get_clustered_latest_with_total(
            versions, GRAIN, "deliveries", table.levels
        )
        return with_derived_columns(latest_sales)

    merge_batch(table, batch, merge_versions, clustered=True, label=label)


def keep_dimension_current(
    stream: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> DataStreamWriter:
    """Upsert the dimension members referenced by the stream. Replayed batches are skipped."""
    table = warehouse.dimensions[dimension]

    def upsert(batch: DataFrame, label: str) -> None:
        if table.current().notes.get("label") != label:
            reserved_key = warehouse.reserved_keys().get(dimension.name)
            upsert_dimension(table, dimension, batch, reserved_key, label=label)

    members = with_derived_columns(stream).select(
        dimension.id, *dimension.labels, *VERSION_COLUMNS
    )
    return for_each_batch(members.filter(F.col(dimension.id).isNotNull()), upsert)


def keep_star_current(stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load each batch into the star schema. Rows with a null id are quarantined."""
    return for_each_batch(stream, partial(load_star, warehouse, require_ids=True))


def stream_star_with_cancellations(
    sales: DataFrame, cancellations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Like ``keep_star_current``, with a second stream of sale cancellations.

    Both streams share one checkpoint and one writer. Either stream may run ahead of the other.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        if not (df := batch.filter("is_sale").select(sales.columns)).isEmpty():
            load_star(warehouse, df, label, require_ids=True)
        if not (
            df := batch.filter("is_sale IS NULL").select(cancellations.columns)
        ).isEmpty():
            cancel_sales(warehouse, df, label)

    return for_each_batch(
        union_by_name([sales.withColumn("is_sale", F.lit(True)), cancellations]),
        process_batch,
    )


def stream_uploads_to_star(
    uploads: DataFrame, warehouse: Warehouse, loader: Callable[..., int] = load_csv
) -> DataStreamWriter:
    """Load files into the star schema as they are uploaded, using ``load_csv`` or ``load_json``.

    ``uploads`` comes from ``read_text_stream``, or is a stream of numbered lines that never splits
    a file across batches.
    """

    def load_batch(batch: DataFrame, label: str) -> None:
        is_numbered = "line_id" in batch.columns
        loader(
            warehouse,
            batch if is_numbered else number_lines(batch, warehouse.bronze),
            label,
        )

    return for_each_batch(uploads, load_batch)


def keep_summary_current(stream: DataFrame, summary: SalesSummary) -> DataStreamWriter:
    """Refresh a stored summary after each batch, retracting the old values of corrected sales."""
    return for_each_batch(stream.select(summary.input_columns), summary.refresh)
