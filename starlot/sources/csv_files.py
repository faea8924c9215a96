"""Ingestion of uploaded CSV files, each with a header line followed by one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.frames import ensure_min_parallelism
from starlot.functions.columns import all_of
from starlot.functions.strict_csv import split_fields, parse_integer
from starlot.operators.joins import lookup_join
from starlot.schema import FEED_SCHEMA, GRAIN, SOURCE_COLUMN_NAMES, TEXT
from starlot.scratch import staged
from starlot.sources.landing import ACCEPTED, ingest_records, read_upload_lines
from starlot.sources.runs import RunFolder

_HEADER_NAMES = {column: name.lower() for column, name in SOURCE_COLUMN_NAMES.items()}


def ingest_csv(
    upload: DataFrame | str,
    bronze: RunFolder,
    quarantine: RunFolder,
    label: str | None = None,
    *,
    by_header: bool = False,
) -> int:
    """Ingest a folder of CSV files, or a DataFrame of lines, into bronze; return the run number.

    Lines rejected by ``parse_lines`` are quarantined with their raw text and file name.
    """
    records = parse_lines(read_upload_lines(upload, bronze), by_header=by_header)
    return ingest_records(records, "csv", bronze, quarantine, label)


def parse_lines(lines: DataFrame, *, by_header: bool = False) -> DataFrame:
    """Parse each data line into the feed columns and a validation ``verdict``.

    The verdict is ``bad_header`` unless the file's header lists exactly the feed columns in order,
    ignoring case. With ``by_header``, only the four id columns are required: columns are matched
    by name, unknown ones are ignored and missing ones are null. A line is ``malformed`` if its
    quoting is invalid, its field count differs from the header's, or a number does not fit its type.
    """
    headers = staged(_parse_headers(lines, by_header))
    data_lines = lookup_join(
        ensure_min_parallelism(lines, "line_id"), headers, ["file_name"], "inner"
    )
    data_lines = data_lines.filter(F.col("line_id") != F.col("header_line_id"))
    split_df = data_lines.withColumn(
        "fields", F.when(F.col("usable"), split_fields(F.col("raw_line")))
    )

    def get_raw_value(index: int) -> Column:
        return F.nullif(F.get("fields", F.col("places")[index]), F.lit(""))

    raw_df = split_df.withColumns(
        {field.name: get_raw_value(index) for index, field in enumerate(FEED_SCHEMA)}
    )
    numeric_columns = {
        field.name: parse_integer(F.col(field.name), field.dataType)
        for field in FEED_SCHEMA
        if field.dataType != TEXT
    }
    numbers_valid = all_of(
        F.isnull(name) | value.isNotNull() for name, value in numeric_columns.items()
    )
    verdict = (
        F.when(~F.col("usable"), "bad_header")
        .when((F.array_size("fields") == F.col("width")) & numbers_valid, ACCEPTED)
        .otherwise("malformed")
    )
    return raw_df.select(
        "line_id",
        "file_name",
        "line_no",
        "landed_at",
        verdict.alias("verdict"),
        F.col("raw_line").alias("raw_text"),
        *[
            numeric_columns.get(field.name, F.col(field.name)).alias(field.name)
            for field in FEED_SCHEMA
        ],
    )


def _parse_headers(lines: DataFrame, by_header: bool) -> DataFrame:
    """Return one row per file with its header validity, field count and feed column positions."""
    first_lines = lines.groupBy("file_name").agg(
        F.min(F.struct("line_no", "line_id", "raw_line")).alias("header")
    )
    header_names = F.transform(
        split_fields(F.col("header.raw_line")), lambda name: F.lower(name)
    )
    if by_header:
        is_valid = all_of(
            F.array_contains("names", _HEADER_NAMES[column]) for column in GRAIN
        )
    else:
        is_valid = F.col("names") == F.lit(list(_HEADER_NAMES.values()))
    positions = [
        F.array_position("names", name).cast("int") - 1
        for name in _HEADER_NAMES.values()
    ]
    return first_lines.withColumn("names", header_names).select(
        "file_name",
        F.col("header.line_id").alias("header_line_id"),
        F.coalesce(is_valid, F.lit(False)).alias("usable"),
        F.array_size("names").alias("width"),
        F.array(*positions).alias("places"),
    )
