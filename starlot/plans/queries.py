"""Dry runs of the load jobs against the tables in a data directory.

Each query runs the real job in a scratch directory and returns its output without modifying the
source data. Use them to preview a load before running it against a warehouse.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.frames import union_by_name
from starlot.functions.columns import total
from starlot.operators.joins import sparse_lookup_join
from starlot.operators.newest import newest
from starlot.plans import (
    cancellations,
    fact,
    placeholders,
    repair,
    silver,
    status,
    withdrawal,
)
from starlot.plans.dimensions import (
    INCREMENTAL,
    key_new_members,
    load_dimension,
    load_dimensions,
)
from starlot.plans.star_joins import (
    union_dimensions,
    with_dimension_attributes,
    drop_labels,
)
from starlot.plans.summary import monthly_dealer_summary
from starlot.plans.warehouse import Warehouse, outcome_of_run
from starlot.schema import (
    BRANCH,
    BRONZE_SCHEMA,
    DATE,
    DEALER,
    DERIVED_COLUMNS,
    FACT_KEYS,
    FEED_COLUMNS,
    GRAIN,
    LABEL_COLUMNS,
    MEASURES,
    MODEL,
    SILVER_SCHEMA,
    Dimension,
)
from starlot.scratch import create_scratch_folder
from starlot.session import run_concurrently
from starlot.sources import lake
from starlot.sources.runs import RunFolder

# Dry runs that need two deliveries split the feed at this landing time.
SECOND_DELIVERY_FROM = "2024-07-01"
DEALER_SALE_COLUMNS = [*GRAIN, "dealer_name", "revenue", "units_sold"]
_EXTRACT_COLUMNS = ["row_id", *FEED_COLUMNS, "source_system", "modified_at"]


def silver_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full feed into silver and query the result by path."""
    path = create_scratch_folder(spark, "silver")
    silver.load_silver(spark, lake.path(data_dir, "bronze_sales"), path)
    return spark.sql(f"SELECT * FROM parquet.`{path}`").select(
        *FEED_COLUMNS, *DERIVED_COLUMNS
    )


def silver_append_runs(
    spark: SparkSession, data_dir: str, cut: str = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Return silver after appending two deliveries. A sale in both is stored in both runs."""
    folder = RunFolder(spark, create_scratch_folder(spark, "silver"), SILVER_SCHEMA)
    for delivery in split_deliveries(lake.bronze(spark, data_dir), cut):
        folder.append(silver.clean_sales(delivery))
    return folder.read().select("run_no", *FEED_COLUMNS, *DERIVED_COLUMNS)


def units_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed for consumers that expect ``units_sold`` as a string."""
    return silver.with_units_as_text(
        lake.bronze(spark, data_dir).select("row_id", *FEED_COLUMNS)
    )


def dim_branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch dimension and return each row with its load outcome."""
    return _run_dimension_load(spark, data_dir, BRANCH)


def dim_dealer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dealer dimension and return each row with its load outcome."""
    return _run_dimension_load(spark, data_dir, DEALER)


def dim_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model dimension and return each row with its load outcome."""
    return _run_dimension_load(spark, data_dir, MODEL)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and return each row with its load outcome."""
    return _run_dimension_load(spark, data_dir, DATE)


def dims_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of all four dimensions after an initial load, with keys starting at 1."""
    warehouse = Warehouse.temporary(spark)
    _load_silver(warehouse, data_dir)
    load_dimensions(warehouse)
    return union_dimensions(warehouse.read_dimensions())


def dense_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed ids missing from the dimensions, with the consecutive keys they would get."""
    bronze = lake.bronze(spark, data_dir)
    dimensions = lake.dimensions(spark, data_dir)
    jobs = [
        partial(
            key_new_members, bronze.select(dim.id).dropna().distinct(), members, dim
        )
        for dim, members in dimensions.items()
    ]
    return union_dimensions(dict(zip(dimensions, run_concurrently(spark, jobs)))).drop(
        "member_label"
    )


def fact_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new fact table from the cleaned feed and the existing dimensions."""
    warehouse = Warehouse.temporary(spark).adopt_dimensions(data_dir)
    _load_silver(warehouse, data_dir)
    fact.load_fact(warehouse)
    return warehouse.fact.read_by_name().select(*MEASURES, *FACT_KEYS)


def fact_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned feed into the fact table and return each row with its load outcome."""
    warehouse = Warehouse.temporary(spark).adopt_star(data_dir)
    _load_silver(warehouse, data_dir)
    run_no = fact.load_fact(warehouse)
    return warehouse.fact.read_by_name().select(
        *MEASURES, *FACT_KEYS, outcome_of_run(run_no)
    )


def fact_merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a null-safe merge of the feed and an idempotent replay."""
    warehouse = Warehouse.temporary(spark).adopt_star(data_dir)
    source = fact.build_idempotent_source(
        lake.bronze(spark, data_dir), warehouse.read_dimensions()
    )
    fact.merge_into_fact(warehouse, source, null_safe=True)
    fact.merge_into_fact(warehouse, source, null_safe=True)
    return warehouse.fact.read_by_name().select(*MEASURES, *FACT_KEYS)


def fact_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change table for a merge of the feed into the fact table."""
    keyed_sales = fact.get_fully_keyed_sales(
        lake.bronze(spark, data_dir), lake.dimensions(spark, data_dir)
    )
    changes = fact.compute_merge_changes(lake.fact(spark, data_dir), keyed_sales)
    change_table = RunFolder(spark, create_scratch_folder(spark, "changes"))
    return change_table.read_run(change_table.append(changes))


def fact_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned sale, with key -1 for unknown members and ids for later repair."""
    bronze = lake.bronze(spark, data_dir)
    dimensions = lake.dimensions(spark, data_dir)
    keyed_sales = placeholders.with_placeholder_keys(
        silver.clean_sales(bronze), dimensions, bronze
    )
    return keyed_sales.select(
        *GRAIN, *FACT_KEYS, "revenue", "units_sold", "unknown_count"
    )


def fact_late_member_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``fact_unknown_members`` sales after loading late-arriving dimension members."""
    warehouse = Warehouse.temporary(spark).adopt_dimensions(data_dir)
    _load_silver(warehouse, data_dir)
    placeholders.load_fact_with_placeholders(warehouse)
    load_dimensions(warehouse, INCREMENTAL, skip_null_id=True)
    placeholders.load_fact_with_placeholders(warehouse)

    unresolved = placeholders.get_unresolved_sales(warehouse).select(
        "row_id", "unknown_count"
    )
    fact_df = warehouse.fact.read_by_name()
    with_counts = sparse_lookup_join(fact_df, unresolved, ["row_id"]).fillna(
        {"unknown_count": 0}
    )
    denormalized = with_dimension_attributes(
        with_counts, drop_labels(warehouse.read_dimensions())
    )
    return denormalized.select(
        *GRAIN, *FACT_KEYS, "revenue", "units_sold", "unknown_count"
    )


def fact_source_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after deleting sales that were cancelled and not rebooked."""
    warehouse = Warehouse.temporary(spark).adopt_star(data_dir)
    notices = lake.read(spark, data_dir, "cancellations")
    cancellations.cancel_sales(warehouse, notices, feed=lake.bronze(spark, data_dir))
    return warehouse.fact.read_by_name().select(*MEASURES, *FACT_KEYS)


def fact_period_rebuild(
    spark: SparkSession,
    data_dir: str,
    first_date_id: str = "DT21462",
    last_date_id: str = "DT21552",
) -> DataFrame:
    """Return the fact table after backfilling a date range (Q1 2024 by default)."""
    warehouse = Warehouse.temporary(spark).adopt_star(data_dir)
    fact.rebuild_period(
        warehouse, lake.bronze(spark, data_dir), first_date_id, last_date_id
    )
    is_rebuilt = F.col("row_id").isNotNull().alias("rebuilt")
    return warehouse.fact.read_by_name().select(*MEASURES, *FACT_KEYS, is_rebuilt)


def dim_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after deduplicating dimension members, with merged row counts."""
    repaired = repair.repair_duplicate_members(
        Warehouse.temporary(spark).adopt_star(data_dir)
    )
    return repaired.select(*FACT_KEYS, "revenue", "units_sold", "merged_rows")


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, cut: str = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Return the monthly dealer summary before and after refreshing with the second delivery."""
    summary = monthly_dealer_summary(spark, create_scratch_folder(spark, "summary"))
    snapshots = []
    for label, delivery in zip(
        ["old", "new"], split_deliveries(lake.bronze(spark, data_dir), cut)
    ):
        summary.refresh(delivery, label=label)
        metric_columns = {"sale_count": f"{label}_count", "total": f"{label}_revenue"}
        snapshots.append(summary.read().withColumnsRenamed(metric_columns))
    grouped = union_by_name(snapshots).groupBy(*summary.group_by)
    metric_columns = ["old_count", "old_revenue", "new_count", "new_revenue"]
    return grouped.agg(*[total(name).alias(name) for name in metric_columns])


def split_deliveries(
    bronze: DataFrame, cut: str = SECOND_DELIVERY_FROM
) -> list[DataFrame]:
    """Split bronze into rows that landed before ``cut`` and rows that landed at or after it."""
    is_before_cutoff = F.col("landed_at") < F.lit(cut).cast("timestamp_ntz")
    return [bronze.filter(is_before_cutoff), bronze.filter(~is_before_cutoff)]


def sales_by_dealer_name(
    warehouse: Warehouse, condition: Column | str = "true"
) -> DataFrame:
    """Return matching fact rows with their four business ids and the dealer name."""
    dimensions = drop_labels(warehouse.read_dimensions(), but=DEALER)
    return with_dimension_attributes(
        warehouse.fact.read_by_name().filter(condition), dimensions
    )


def _load_silver(warehouse: Warehouse, data_dir: str) -> None:
    silver.load_silver(
        warehouse.spark, lake.path(data_dir, "bronze_sales"), warehouse.silver.path
    )


def _run_dimension_load(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark).adopt_dimensions(data_dir, [dimension])
    _load_silver(warehouse, data_dir)
    run_no = load_dimension(warehouse, dimension, INCREMENTAL)
    prior_key = F.when(F.col("created_in_run").isNull(), F.col(dimension.key)).alias(
        "prior_key"
    )
    members = warehouse.dimensions[dimension].read_by_name()
    return members.select(
        *dimension.schema.fieldNames(), prior_key, outcome_of_run(run_no)
    )
