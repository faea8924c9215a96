"""Ingestion of Parquet files containing only the twelve feed columns, under their source names."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlot.schema import BRONZE_SCHEMA, FEED_SCHEMA, SOURCE_COLUMN_NAMES, struct
from starlot.sources.landing import get_max_row_id, number_file_rows
from starlot.sources.runs import RunFolder


def ingest_parquet(folder: str, bronze: RunFolder, label: str | None = None) -> int:
    """Append the files in ``folder`` to bronze and return the run number.

    The rows have no version column, so versions of a sale are ordered by file modification time
    and then by position in the file. The last row is treated as the latest version.
    """
    spark = bronze.spark
    reader = spark.read.option("recursiveFileLookup", True)
    actual_columns = {name.lower() for name in reader.parquet(folder).columns}
    if missing := [
        name
        for name in SOURCE_COLUMN_NAMES.values()
        if name.lower() not in actual_columns
    ]:
        raise ValueError(f"{folder} lacks the columns {', '.join(missing)}")

    source_schema = struct(
        **{SOURCE_COLUMN_NAMES[field.name]: field.dataType for field in FEED_SCHEMA}
    )
    scan_df = reader.schema(source_schema).parquet(folder)
    df = number_file_rows(scan_df, bronze, "_metadata.row_index").select(
        F.col("line_id").alias("row_id"),
        *[
            F.col(source_name).alias(name)
            for name, source_name in SOURCE_COLUMN_NAMES.items()
        ],
        F.lit("parquet").alias("source_system"),
        F.col("landed_at").alias("modified_at"),
        "landed_at",
    )
    return bronze.append(
        df.to(BRONZE_SCHEMA), label, last_earlier_id=get_max_row_id(bronze)
    )
