"""Materialized aggregates that are refreshed incrementally instead of being recomputed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.columns import total
from starlot.functions.sales import version_struct
from starlot.plans.sale_state import DAYS_PER_PARTITION, merge_batch, sales_table
from starlot.schema import (
    BRONZE_SCHEMA,
    GRAIN,
    INT,
    LONG,
    VERSION_COLUMNS,
    select_fields,
    struct,
)
from starlot.sources.partitions import partition_by_hash, partition_by_range
from starlot.sources.table import Table

_AGGREGATE_COLUMNS = ["sale_count", "value_count", "value_sum"]
_GROUP_BUCKETS = 16


class SalesSummary:
    """Sale count and sum of one ``measure`` per group, counting each sale once.

    A correction must retract the sale's previous contribution, possibly from another group, so a
    state table partitioned by sale date stores each sale's aggregation inputs. A refresh reads
    only the increment and the state for its dates, never earlier feed rows. It first updates the
    state, recording previous values in ``replaced``, then applies the resulting deltas to the
    totals. Totals are partitioned by year if grouped by it, and by hash otherwise. Only affected
    partitions are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group_by: Sequence[str],
        measure: str,
        days_per_partition: int = DAYS_PER_PARTITION,
    ):
        self.group_by = list(group_by)
        self.measure = measure
        self.input_columns = list(
            dict.fromkeys([*GRAIN, *VERSION_COLUMNS, *group_by, measure])
        )
        self._changeable = self.input_columns[len(GRAIN) + len(VERSION_COLUMNS) :]
        state_schema = struct(
            select_fields(BRONZE_SCHEMA, self.input_columns),
            changed_in=INT,
            replaced=select_fields(BRONZE_SCHEMA, self._changeable),
        )
        self.counted = sales_table(
            spark, f"{root}/counted", state_schema, days_per_partition
        )
        totals_schema = struct(
            select_fields(BRONZE_SCHEMA, group_by),
            **dict.fromkeys(_AGGREGATE_COLUMNS, LONG),
        )
        is_grouped_by_year = "sale_year" in group_by
        partitioning = (
            partition_by_range("sale_year", 1)
            if is_grouped_by_year
            else partition_by_hash(group_by[0], _GROUP_BUCKETS)
        )
        self.totals = Table(
            spark, f"{root}/totals", totals_schema, partition_by=[partitioning]
        )

    def read(self) -> DataFrame:
        """Return ``sale_count`` and ``total`` (null if all values are null) per non-empty group."""
        total_column = F.when(F.col("value_count") > 0, F.col("value_sum")).alias(
            "total"
        )
        return self.totals.read().select(*self.group_by, "sale_count", total_column)

    def refresh(self, increment: DataFrame, label: str) -> None:
        """Apply an increment of bronze rows, ignoring stale versions of sales already counted.

        If a refresh fails, retry it with the same ``label`` before starting another.
        """
        state_label, totals_label = (
            t.current().notes.get("label") for t in (self.counted, self.totals)
        )
        if state_label not in (totals_label, label):
            raise ValueError(
                f"the refresh labelled {state_label!r} is unfinished; repeat it first"
            )
        increment = increment.select(self.input_columns)
        if state_label != label:
            merge_fn = partial(
                self._newest_versions, increment, self.counted.current().number + 1
            )
            merge_batch(self.counted, increment, merge_fn, label=label)
        if totals_label != label:
            state = self.counted.read(touched=increment)
            changed_sales = state.filter(
                F.col("changed_in") == self.counted.current().number
            )
            deltas = self._moves(changed_sales)
            self.totals.update(deltas, partial(self._moved_totals, deltas), label=label)

    def _moved_totals(self, deltas: DataFrame, totals: DataFrame) -> DataFrame:
        grouped = totals.unionByName(deltas).groupBy(*self.group_by)
        return grouped.agg(
            *[total(name).alias(name) for name in _AGGREGATE_COLUMNS]
        ).filter("sale_count > 0")

    def _newest_versions(
        self, increment: DataFrame, refresh_no: int, state: DataFrame
    ) -> DataFrame:
        row_struct = version_struct(*self._changeable).alias("row")
        versions = state.select(*GRAIN, row_struct, F.lit(True).alias("is_held")).union(
            increment.select(*GRAIN, row_struct, F.lit(False))
        )
        version_pairs = versions.groupBy(F.hash(*GRAIN), *GRAIN).agg(
            F.max("row").alias("new"),
            F.max(F.when(F.col("is_held"), F.col("row"))).alias("old"),
        )
        return version_pairs.select(
            *GRAIN,
            "new.*",
            F.when(~F.equal_null("new", "old"), refresh_no).alias("changed_in"),
            F.when(
                F.expr("new != old"), F.col("old").dropFields(*VERSION_COLUMNS)
            ).alias("replaced"),
        )

    def _moves(self, changed_sales: DataFrame) -> DataFrame:
        """Return deltas that add each new version and retract the old, each in its own group."""

        def to_deltas(sales: DataFrame, sign: int) -> DataFrame:
            count_delta = F.lit(sign).cast("bigint")
            value = F.col(self.measure)
            return sales.select(
                *self.group_by,
                count_delta.alias("sale_count"),
                F.when(value.isNotNull(), count_delta).alias("value_count"),
                (count_delta * value).alias("value_sum"),
            )

        previous_versions = changed_sales.filter(F.col("replaced").isNotNull()).select(
            *GRAIN, "replaced.*"
        )
        return to_deltas(changed_sales, 1).union(to_deltas(previous_versions, -1))


def monthly_dealer_summary(spark: SparkSession, root: str) -> SalesSummary:
    """Return a summary of sale count and revenue by dealer and sale month."""
    return SalesSummary(
        spark, root, ["dealer_id", "sale_year", "sale_month"], "revenue"
    )


def yearly_branch_summary(spark: SparkSession, root: str) -> SalesSummary:
    """Return a summary of sale count and units sold by sale year and branch name."""
    return SalesSummary(spark, root, ["sale_year", "branch_name"], "units_sold")
