"""Helpers for reading file streams and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starlot.schema import BRONZE_SCHEMA
from starlot.scratch import temporary_stages

MAX_BATCH_BYTES = 256 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = BRONZE_SCHEMA,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``path``, in size-limited batches."""
    return _file_reader(spark, max_batch_bytes).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Like ``read_parquet_stream`` for text: one row per line, with its file's ``_metadata``."""
    return _file_reader(spark, max_batch_bytes).text(path).select("value", "_metadata")


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch, label)`` for each micro-batch.

    After a failure, Spark replays the last batch. Labels are stable across replays and unique
    across batches and streams, so a job can use them to detect a batch it has already processed.
    """

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_stages(batch.sparkSession):
            process_batch(batch, f"stream-{query_id}-batch-{batch_id}")

    return stream.writeStream.foreachBatch(process_with_label)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process the files that arrived since the progress recorded in ``checkpoint``, then stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def start_with_interval(
    writer: DataStreamWriter, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Start a query that polls for new files at a fixed interval until it is stopped."""
    return writer.trigger(processingTime=every).start(checkpointLocation=checkpoint)


def _file_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    # With the default maxFileAge, Spark silently skips files over a week older than the newest one.
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
