"""Dry runs of the ingest jobs on the raw inputs in a data folder.

Each job writes to scratch space, and its output is read back as the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.frames import union_by_name
from starlot.schema import FEED_COLUMNS
from starlot.scratch import create_scratch_folder
from starlot.sources import csv_files, json_files, lake, service
from starlot.sources.landing import ACCEPTED
from starlot.sources.runs import RunFolder


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV data line with its verdict and, if accepted, its typed values."""
    ingested_df = _ingest(csv_files.ingest_csv, lake.read(spark, data_dir, "csv_lines"))
    return ingested_df.select("line_id", "file_name", "verdict", *FEED_COLUMNS)


def ingest_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records accepted when columns are matched by name instead of position."""
    job = partial(csv_files.ingest_csv, by_header=True)
    ingested_df = _ingest(job, lake.read(spark, data_dir, "csv_lines"))
    return ingested_df.filter("accepted").select("line_id", "file_name", *FEED_COLUMNS)


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON line with an ``accepted`` flag and, if accepted, its typed values."""
    ingested_df = _ingest(
        json_files.ingest_json, lake.read(spark, data_dir, "json_lines")
    )
    return ingested_df.select("line_id", "accepted", *FEED_COLUMNS)


def ingest_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from usable responses with an ``accepted`` flag and, if set, typed values."""
    ingested_df = _ingest(
        service.ingest_responses, lake.read(spark, data_dir, "api_responses")
    )
    records = ingested_df.filter(F.col("verdict") != service.UNUSABLE_RESPONSE)
    return records.select("response_id", "record_no", "accepted", *FEED_COLUMNS)


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each field name and type pair was first and last seen in the JSON feed."""
    return json_files.detect_field_drift(lake.read(spark, data_dir, "json_lines"))


def _ingest(job: Callable[..., int], input_df: DataFrame) -> DataFrame:
    """Run an ingest job and return the union of its bronze and quarantine output."""
    spark = input_df.sparkSession
    root = create_scratch_folder(spark, "ingest")
    bronze = RunFolder(spark, f"{root}/bronze")
    quarantine = RunFolder(spark, f"{root}/quarantine")
    job(input_df, bronze, quarantine)
    accepted_df = bronze.read().withColumn("verdict", F.lit(ACCEPTED))
    ingested_df = union_by_name([accepted_df, quarantine.read()])
    return ingested_df.withColumn("accepted", F.col("verdict") == ACCEPTED)
