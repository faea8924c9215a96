"""Queries that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlot.operators.sampling import stratified_sample
from starlot.plans.silver import clean_sales
from starlot.quality import deliveries, feed, star
from starlot.schema import BRANCH, DEALER, FACT_KEYS, FEED_COLUMNS
from starlot.scratch import create_scratch_folder, staged
from starlot.sources import lake
from starlot.sources.runs import RunFolder


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows quarantined for invalid keys, measures or dates, with violation flags."""
    scratch_dir = create_scratch_folder(spark, "validation")
    # Infer the schema from the files: an explicit one would fill a missing column with nulls.
    bronze = spark.read.parquet(lake.path(data_dir, "bronze_sales"))
    valid_folder = RunFolder(spark, f"{scratch_dir}/passed")
    quarantine = RunFolder(spark, f"{scratch_dir}/quarantine")
    rejected = feed.validate(bronze, valid_folder, quarantine)
    return rejected.select("row_id", "source_system", *feed.build_violation_flags())


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts, value range and max length for each feed column."""
    return feed.profile_columns(lake.bronze(spark, data_dir))


def business_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that differ only in case or padding but would load as separate members."""
    return feed.find_id_variants(lake.bronze(spark, data_dir))


def date_calendar_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each date id to its most frequently entered calendar date."""
    return feed.resolve_calendar(lake.bronze(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely entry errors: sales priced over five times above or below the model median."""
    return feed.price_outliers(clean_sales(lake.bronze(spark, data_dir)))


def audit_sample(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Return a reproducible sample of sales for manual audit, stratified by source and year."""
    sales = clean_sales(lake.bronze(spark, data_dir))
    population = staged(sales.select("row_id", "source_system", *FEED_COLUMNS))
    return stratified_sample(
        population, ["source_system", "sale_year"], "row_id", one_in
    )


def feed_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered row as a new sale, an update, a resend or a stale version."""
    return deliveries.classify_changes(lake.bronze(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read and the sales inserted, updated and ignored by each daily load."""
    return deliveries.audit_daily_loads(lake.bronze(spark, data_dir))


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving rows missed by a daily extract watermarked on ``modified_at``."""
    return deliveries.find_missed_by_daily_extract(lake.bronze(spark, data_dir))


def branch_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 90 days in each branch's deliveries."""
    return deliveries.find_reporting_gaps(lake.bronze(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue as first reported and after all corrections."""
    return deliveries.revenue_restatement(lake.bronze(spark, data_dir))


def fact_repeated_branch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branch keys that occur in more than one fact row."""
    return star.find_duplicate_keys(lake.fact(spark, data_dir), [BRANCH.key])


def fact_repeated_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate combinations of the four fact keys, including those with a null key."""
    return star.find_duplicate_keys(lake.fact(spark, data_dir), FACT_KEYS)


def fact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows that violate the grain by sharing all four keys."""
    return star.find_duplicate_rows(lake.fact(spark, data_dir), FACT_KEYS)


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys with no matching dimension row, and the revenue affected."""
    return star.find_orphan_keys(
        lake.fact(spark, data_dir), lake.dimensions(spark, data_dir)
    )


def dim_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the integrity of each stored dimension before a load."""
    return star.audit_dimensions(
        lake.fact(spark, data_dir), lake.dimensions(spark, data_dir)
    )


def feed_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the fact table, counting sales by day and match status."""
    bronze = lake.bronze(spark, data_dir)
    return star.reconcile(
        bronze, lake.fact(spark, data_dir), lake.dimensions(spark, data_dir)
    )


def member_pair_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which id and name pairs the branch and dealer loads see as new, same or renamed."""
    dimensions = lake.dimensions(spark, data_dir)
    named_dimensions = {
        dimension: dimensions[dimension] for dimension in (BRANCH, DEALER)
    }
    return star.preview_members(
        clean_sales(lake.bronze(spark, data_dir)), named_dimensions
    )
