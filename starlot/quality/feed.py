"""Data quality checks on the contents of the raw feed."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starlot.frames import require_schema
from starlot.functions.columns import all_not_null, any_of, is_blank, total
from starlot.functions.sales import explode_member_ids, is_priced, sale_date
from starlot.operators.joins import lookup_join
from starlot.operators.median import exact_median
from starlot.operators.newest import deduplicate_by_row_id
from starlot.schema import BRONZE_SCHEMA, FEED_SCHEMA, GRAIN, LONG, TEXT
from starlot.scratch import staged
from starlot.session import run_concurrently
from starlot.sources.runs import RunFolder


def build_violation_flags() -> dict[str, Column]:
    """Build a non-null violation flag for each validation rule. Sales returns are valid."""
    return {
        "missing_id": any_of(is_blank(name) for name in GRAIN),
        "missing_measure": ~all_not_null(["revenue", "units_sold"]),
        "zero_units": F.col("units_sold").eqNullSafe(0),
        "bad_date": sale_date().isNull(),
    }


def validate(
    bronze: DataFrame,
    valid_folder: RunFolder,
    quarantine: RunFolder,
    label: str | None = None,
) -> DataFrame:
    """Append valid rows to ``valid_folder`` and invalid rows, with their flags, to ``quarantine``.

    Returns the quarantined rows, which are deduplicated. Valid rows skip that shuffle because
    silver deduplicates them anyway. Nothing is written if the feed fails schema validation.
    """
    require_schema(bronze, BRONZE_SCHEMA)
    flags = build_violation_flags()
    is_invalid = any_of(flags.values())
    valid = bronze.filter(~is_invalid)
    invalid = deduplicate_by_row_id(bronze.filter(is_invalid)).withColumns(flags)
    writes = [
        lambda: quarantine.append(invalid, label),
        lambda: valid_folder.append(valid, label),
    ]
    return quarantine.read_run(run_concurrently(bronze.sparkSession, writes)[0])


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile the feed, returning one row per column.

    Reports null and exact distinct counts, plus blank count and max length for text columns or
    min and max for numeric ones. A single scan unpivots the feed and counts each value; all
    metrics are derived from those counts.
    """

    def to_struct(field: StructField, value: Column) -> Column:
        is_text = F.lit(field.dataType == TEXT)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            is_text.alias("is_text"),
            F.when(is_text, value).cast(TEXT).alias("text"),
            F.when(~is_text, value).cast(LONG).alias("number"),
        )

    unpivoted = bronze.select(
        F.inline(F.array(*[to_struct(f, F.col(f.name)) for f in FEED_SCHEMA]))
    )
    # Zero-count null placeholders ensure every column gets a row even if the feed is empty.
    placeholders = bronze.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*[to_struct(f, F.lit(None)) for f in FEED_SCHEMA])),
        F.lit(0).alias("count"),
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns).count().unionByName(placeholders)
    )

    is_null = F.col("text").isNull() & F.col("number").isNull()
    blank_count = total(F.when(F.trim("text") == "", F.col("count")))
    profile = value_counts.groupBy("column_name", "is_text").agg(
        F.sum("count").alias("row_count"),
        total(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.when(F.col("is_text"), blank_count).alias("blank_count"),
        F.max(F.length("text")).alias("max_length"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    return profile.drop("is_text")


def find_id_variants(bronze: DataFrame) -> DataFrame:
    """Return ids that differ only in ASCII case or padding, with their most frequent variant."""
    normalized_id = F.translate(
        F.trim("member_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    variants = staged(
        bronze.select(explode_member_ids())
        .groupBy("dim_name", "member_id")
        .agg(normalized_id.alias("normal_id"), F.count("*").alias("row_count"))
        .filter(F.col("normal_id") != "")
    )
    most_frequent_id = F.min_by("member_id", F.struct(-F.col("row_count"), "member_id"))
    inconsistent_ids = (
        variants.groupBy("dim_name", "normal_id")
        .agg(most_frequent_id.alias("preferred_id"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
        .drop("spellings")
    )
    return lookup_join(variants, inconsistent_ids, ["dim_name", "normal_id"], "inner")


def resolve_calendar(bronze: DataFrame) -> DataFrame:
    """Resolve each date id to its most frequent valid sale date, taking the earliest on a tie."""
    sale_dates = (
        bronze.filter(F.col("date_id").isNotNull())
        .select("row_id", "date_id", sale_date().alias("typed"))
        .distinct()
    )
    date_counts = sale_dates.groupBy("date_id", "typed").count()
    is_valid = F.col("typed").isNotNull()
    most_frequent_date = F.min_by(
        "typed", F.when(is_valid, F.struct(-F.col("count"), "typed"))
    )
    return date_counts.groupBy("date_id").agg(
        most_frequent_date.alias("calendar_date"),
        F.quarter(most_frequent_date).alias("calendar_quarter"),
        (F.weekday(most_frequent_date) + 1).alias("iso_weekday"),
        F.max(F.when(is_valid, F.col("count")).otherwise(0)).alias("votes"),
        F.count("typed").alias("dates_seen"),
        total(F.when(~is_valid, F.col("count"))).alias("invalid_rows"),
    )


def price_outliers(sales: DataFrame, factor: float = 5) -> DataFrame:
    """Return cleaned sales priced over ``factor`` times above or below the exact model median."""
    priced = staged(
        sales.filter(is_priced() & F.col("model_id").isNotNull()).select(
            "row_id", "dealer_id", "model_id", "rev_per_unit"
        )
    )
    medians = staged(exact_median(priced, ["model_id"], "rev_per_unit", "median_price"))
    price = F.col("rev_per_unit")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    flagged = lookup_join(priced, medians, ["model_id"], "inner").withColumn(
        "direction", direction
    )
    return flagged.filter(F.col("direction").isNotNull())
