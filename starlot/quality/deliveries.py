"""Data quality checks on feed delivery: corrections, resends, late rows and reporting gaps.

Most checks pre-aggregate to one row per key and day, so windows stay small even for hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlot.functions.columns import cast_to_date, seconds_between, total
from starlot.functions.sales import version_struct
from starlot.operators.joins import lookup_join, prefilter_by_keys
from starlot.operators.windows import preceding_max, running_sum, sliced_window
from starlot.schema import ARRIVAL_COLUMNS, FEED_COLUMNS, GRAIN, VERSION_COLUMNS
from starlot.scratch import staged


def classify_changes(bronze: DataFrame) -> DataFrame:
    """Classify each row as new, stale, unchanged or updated.

    A row is compared with the latest version of the same sale that arrived before it.
    """
    content_columns = [name for name in FEED_COLUMNS if name not in GRAIN]
    delivered = bronze.select(*FEED_COLUMNS, *VERSION_COLUMNS, "landed_at")
    incoming_version = version_struct(F.struct(*content_columns).alias("content"))
    with_existing = sliced_window(
        delivered,
        GRAIN,
        ARRIVAL_COLUMNS,
        ties_to=["row_id"],
        held=preceding_max(incoming_version),
    )
    existing_version = F.col("held")
    change_kind = (
        F.when(existing_version.isNull(), "new")
        .when(incoming_version < existing_version, "stale")
        .when(incoming_version.content == existing_version.content, "unchanged")
        .otherwise("updated")
    )
    return with_existing.select(
        "row_id",
        change_kind.alias("change_kind"),
        existing_version.row_id.alias("held_row_id"),
    )


def audit_daily_loads(bronze: DataFrame) -> DataFrame:
    """Count the rows read and the sales inserted, updated and ignored per load date."""
    sale_key = ["sale_hash", *GRAIN]
    df = bronze.withColumns(
        {"sale_hash": F.hash(*GRAIN), "load_date": cast_to_date("landed_at")}
    )
    daily_versions = df.groupBy(*sale_key, "load_date").agg(
        F.count("*").alias("rows"), F.max(version_struct()).alias("offered")
    )
    existing_version = _max_over_prior_days("offered", sale_key, "load_date")
    daily_counts = (
        daily_versions.withColumn("held", existing_version)
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("rows_read"),
            F.count_if(F.col("held").isNull()).alias("inserted"),
            F.count_if(F.col("offered") > F.col("held")).alias("updated"),
            F.count_if(F.col("offered") <= F.col("held")).alias("ignored"),
        )
    )
    return sliced_window(
        staged(daily_counts), [], ["load_date"], total_grains=running_sum("inserted")
    )


def find_missed_by_daily_extract(bronze: DataFrame) -> DataFrame:
    """Return late rows that a daily extract skips: those at or behind their source's watermark.

    ``is_newest`` flags the rows that matter, as no later version of the sale supersedes them.
    """
    df = bronze.withColumn("landing_day", cast_to_date("landed_at"))
    join_keys = ["source_system", "landing_day"]
    prior_watermark = _max_over_prior_days("reached", ["source_system"], "landing_day")
    watermarks = staged(
        df.groupBy(*join_keys)
        .agg(F.max("modified_at").alias("reached"))
        .select(*join_keys, prior_watermark.alias("faced_mark"))
    )
    missed = staged(
        lookup_join(df, watermarks, join_keys, "inner")
        .filter(F.col("modified_at") <= F.col("faced_mark"))
        .select(*GRAIN, *VERSION_COLUMNS, "source_system", "faced_mark")
        .distinct()
    )
    versions = prefilter_by_keys(bronze, missed, GRAIN, null_safe=True)
    latest_ids = versions.groupBy(*GRAIN).agg(
        F.max(version_struct()).row_id.alias("newest_row_id")
    )
    return lookup_join(missed, latest_ids, GRAIN, "inner", null_safe=True).select(
        "row_id",
        "source_system",
        "faced_mark",
        seconds_between("modified_at", "faced_mark").alias("seconds_behind"),
        (F.col("row_id") == F.col("newest_row_id")).alias("is_newest"),
    )


def find_reporting_gaps(bronze: DataFrame, longer_than_days: int = 90) -> DataFrame:
    """Return gaps in each branch's deliveries, including any still open at the end of the feed."""
    delivery_days = bronze.select(
        "branch_id", cast_to_date("landed_at").alias("last_day")
    )
    feed_end = delivery_days.agg(F.max("last_day")).scalar()
    next_day = F.lead("last_day").over(
        Window.partitionBy("branch_id").orderBy("last_day")
    )
    return (
        delivery_days.filter(F.col("branch_id").isNotNull())
        .distinct()
        .withColumn("next_day", next_day)
        .withColumn(
            "gap_days", F.datediff(F.coalesce("next_day", feed_end), "last_day")
        )
        .filter(F.col("gap_days") > longer_than_days)
    )


def revenue_restatement(bronze: DataFrame) -> DataFrame:
    """Compare first-reported revenue with corrected revenue for each sale month."""
    sales = bronze.groupBy(F.hash(*GRAIN), *GRAIN).agg(
        F.min_by("revenue", F.struct(*ARRIVAL_COLUMNS)).alias("first"),
        F.max_by(
            F.struct("sale_year", "sale_month", "revenue"), version_struct()
        ).alias("final"),
    )
    return (
        sales.select("first", "final.*")
        .groupBy("sale_year", "sale_month")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if(~F.equal_null("first", "revenue")).alias("restated_count"),
            total("first").alias("first_revenue"),
            total("revenue").alias("final_revenue"),
            total(F.abs(F.zeroifnull("revenue") - F.zeroifnull("first"))).alias(
                "gross_change"
            ),
        )
    )


def _max_over_prior_days(column: str, keys: list[str], date_column: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(column).over(window)
