"""Shared ingestion logic: assigning row ids and routing records to bronze or quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlot.frames import cached
from starlot.operators.joins import lookup_join
from starlot.operators.keys import get_max_key
from starlot.operators.windows import row_number, running_sum, sliced_window
from starlot.schema import FEED_COLUMNS
from starlot.scratch import staged
from starlot.sources.runs import RunFolder

ACCEPTED = "accepted"


def ingest_records(
    records: DataFrame,
    source_system: str,
    bronze: RunFolder,
    quarantine: RunFolder,
    label: str | None = None,
    number_by: Sequence[str] = (),
) -> int:
    """Append accepted ``records`` to bronze, quarantine the rest and return the bronze run number.

    Records must have the feed columns, ``verdict``, ``raw_text`` and ``landed_at``. Sources provide
    no modification time, so ``landed_at`` is used instead. Row ids default to ``line_id``; with
    ``number_by``, they are assigned in that order, continuing from the maximum row id in bronze.
    """
    is_accepted = F.col("verdict") == ACCEPTED
    max_row_id = get_max_row_id(bronze)
    with cached(
        records.withColumn("raw_text", F.when(~is_accepted, F.col("raw_text")))
    ) as parsed_df:
        quarantine.append(parsed_df.filter(~is_accepted).drop(*FEED_COLUMNS), label)
        accepted_df = parsed_df.filter(is_accepted).drop("verdict", "raw_text")
        if number_by:
            accepted_df = sliced_window(accepted_df, [], number_by, row_id=row_number())
        lineage = {
            "row_id": F.col("row_id") + max_row_id if number_by else F.col("line_id"),
            "source_system": F.lit(source_system),
            "modified_at": F.col("landed_at"),
        }
        return bronze.append(
            accepted_df.withColumns(lineage), label, last_earlier_id=max_row_id
        )


def get_max_row_id(bronze: RunFolder) -> int:
    """Return the maximum row id in ``bronze`` (at least 0), from which new row ids continue.

    Each upload's run metadata records the previous maximum, so earlier runs need not be scanned.
    """
    runs = bronze.runs()
    if not runs:
        return 0
    start_run = next(
        (run for run in reversed(runs) if "last_earlier_id" in bronze.notes(run)), 0
    )
    previous_max_id = bronze.notes(start_run).get("last_earlier_id", 0)
    return get_max_key(bronze.read(after=start_run - 1), "row_id", previous_max_id)


def read_upload_lines(upload: DataFrame | str, bronze: RunFolder) -> DataFrame:
    """Read a folder of text files as lines, numbered for the next run of ``bronze``.

    A DataFrame is assumed to contain numbered lines already and is returned unchanged.
    """
    if isinstance(upload, DataFrame):
        return upload
    return number_lines(
        bronze.spark.read.text(upload, recursiveFileLookup=True), bronze
    )


def number_lines(text_df: DataFrame, bronze: RunFolder) -> DataFrame:
    """Convert a text file scan into the numbered lines that the ingest jobs expect."""
    return number_file_rows(text_df, bronze).withColumnRenamed("value", "raw_line")


def number_file_rows(
    scan_df: DataFrame, bronze: RunFolder, row_index: str = ""
) -> DataFrame:
    """Add ``line_id``, ``file_name``, ``line_no`` and ``landed_at`` to a file scan.

    ``landed_at`` is the file's modification time in UTC. ``line_id`` increases with ``landed_at``
    and with position in the file. Large files are read in several splits; a row's number is its
    offset in its split plus the row counts of preceding splits, which avoids sorting the rows.
    If the format has no ``row_index``, the rows are staged to keep their generated ids stable.
    """
    data_columns = [name for name in scan_df.columns if name != "_metadata"]
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    df = scan_df.select(
        *data_columns,
        F.col("_metadata.file_path").alias("file_name"),
        (epoch + modified_micros * F.expr("INTERVAL 1 MICROSECOND")).alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.expr(row_index or "monotonically_increasing_id()").alias("_read_no"),
    )
    df = df if row_index else staged(df)
    split_order = ["landed_at", "file_name", "_split"]
    splits = df.groupBy(*split_order).agg(
        F.count("*").alias("_rows"), F.max("_read_no").alias("_last_read_no")
    )
    splits = sliced_window(
        staged(splits), [], split_order, _last_id=running_sum("_rows")
    )
    file_window = Window.partitionBy("file_name").orderBy("_split")
    splits = splits.withColumn("_last_line_no", F.sum("_rows").over(file_window))

    offset_from_end = F.col("_last_read_no") - F.col("_read_no")
    return lookup_join(df, staged(splits), split_order, "inner").select(
        (get_max_row_id(bronze) + F.col("_last_id") - offset_from_end).alias("line_id"),
        "file_name",
        (F.col("_last_line_no") - offset_from_end).alias("line_no"),
        "landed_at",
        *data_columns,
    )
