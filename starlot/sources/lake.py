"""Readers for a data folder's input tables, each a ``<name>.parquet`` with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlot.schema import (
    BRONZE_SCHEMA,
    DIMENSIONS,
    FACT_SCHEMA,
    INT,
    LONG,
    CANCELLATION_NOTICE_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    Dimension,
    struct,
)

SCHEMAS = {
    "bronze_sales": BRONZE_SCHEMA,
    "csv_lines": struct(
        line_id=LONG,
        file_name=TEXT,
        line_no=INT,
        landed_at=TIMESTAMP_NTZ,
        raw_line=TEXT,
    ),
    "json_lines": struct(line_id=LONG, landed_at=TIMESTAMP_NTZ, raw_line=TEXT),
    "api_responses": struct(
        response_id=LONG, landed_at=TIMESTAMP_NTZ, http_status=INT, raw_body=TEXT
    ),
    "extract_runs": struct(
        run_id=LONG,
        source_system=TEXT,
        started_at=TIMESTAMP_NTZ,
        run_status=TEXT,
        high_mark=TIMESTAMP_NTZ,
    ),
    "cancellations": CANCELLATION_NOTICE_SCHEMA,
    "stored_fact": FACT_SCHEMA,
    **{f"stored_{dimension.name}": dimension.schema for dimension in DIMENSIONS},
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path(data_dir, name))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, which has one row per delivered version of a sale."""
    return read(spark, data_dir, "bronze_sales")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table written by previous loads."""
    return read(spark, data_dir, "stored_fact")


def dimensions(spark: SparkSession, data_dir: str) -> dict[Dimension, DataFrame]:
    """Read the four dimension tables written by previous loads."""
    return {
        dimension: read(spark, data_dir, f"stored_{dimension.name}")
        for dimension in DIMENSIONS
    }
