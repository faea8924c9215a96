"""Ingestion of JSON Lines files (one object per line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.frames import ensure_min_parallelism
from starlot.functions import strict_json
from starlot.functions.columns import all_of
from starlot.schema import FEED_SCHEMA, SOURCE_COLUMN_NAMES, TEXT
from starlot.sources.landing import ACCEPTED, ingest_records, read_upload_lines
from starlot.sources.runs import RunFolder


def ingest_json(
    upload: DataFrame | str,
    bronze: RunFolder,
    quarantine: RunFolder,
    label: str | None = None,
) -> int:
    """Ingest a JSON Lines folder, or a DataFrame of lines, into bronze; return the run number.

    Corrupt and mistyped lines are quarantined with their raw text.
    """
    lines = ensure_min_parallelism(read_upload_lines(upload, bronze), "line_id")
    lines = lines.withColumnRenamed("raw_line", "raw_text")
    records = with_feed_columns(lines, strict_json.tag_strings(F.col("raw_text")))
    return ingest_records(records, "json", bronze, quarantine, label)


def with_feed_columns(df: DataFrame, tagged_record: Column) -> DataFrame:
    """Add the feed columns parsed from a JSON record and a validation ``verdict``.

    A record is ``corrupt`` unless it is exactly one valid object, and ``mistyped`` unless each feed
    field is absent, null or of its column's type: a string, or an in-range integer literal. Field
    names are case-sensitive, and unknown fields are ignored.
    """
    fields = strict_json.parse_named_fields(tagged_record, SOURCE_COLUMN_NAMES.values())
    parsed_df = df.withColumn("_fields", fields)
    raw_values = {
        name: strict_json.field(F.col("_fields"), SOURCE_COLUMN_NAMES[name])
        for name in FEED_SCHEMA.names
    }
    typed_values = {
        field.name: (
            strict_json.string_value(raw_values[field.name])
            if field.dataType == TEXT
            else strict_json.integer_value(raw_values[field.name], field.dataType)
        )
        for field in FEED_SCHEMA
    }
    verdict = (
        F.when(F.col("_fields").isNull(), "corrupt")
        .when(
            all_of(
                raw_values[name].isNull() | typed_values[name].isNotNull()
                for name in typed_values
            ),
            ACCEPTED,
        )
        .otherwise("mistyped")
    )
    return parsed_df.withColumns({"verdict": verdict, **typed_values}).drop("_fields")


def detect_field_drift(lines: DataFrame) -> DataFrame:
    """Return the line count and first and last seen times per top-level field name and JSON type.

    A field outside the schema, or a second type for a known field, indicates schema drift at the
    source. Lines that are not a single valid object are ignored.
    """
    fields = strict_json.parse_all_fields(strict_json.tag_strings(F.col("raw_line")))
    # A line's schema is its ordered field names and types. Few are distinct, so pre-aggregate by it.
    line_schema = F.transform(
        fields,
        lambda entry: F.struct(
            strict_json.string_value(entry.key).alias("field_name"),
            strict_json.json_type(entry.value).alias("value_kind"),
        ),
    )
    lines = ensure_min_parallelism(lines, "line_id").withColumn(
        "last_first", F.reverse(line_schema)
    )
    schema_stats = lines.groupBy("last_first").agg(
        F.count("*").alias("line_count"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )
    deduplicated_fields = F.filter(
        "last_first",
        lambda entry, index: F.array_position("names", entry.field_name) == index + 1,
    )
    return (
        schema_stats.withColumn("names", F.col("last_first.field_name"))
        .select(F.inline(deduplicated_fields), "line_count", "first_seen", "last_seen")
        .groupBy("field_name", "value_kind")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "in_schema", F.col("field_name").isin(*SOURCE_COLUMN_NAMES.values())
        )
    )
