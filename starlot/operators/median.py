"""Exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators.windows import group_sum, running_sum, sliced_window


def exact_median(
    rows: DataFrame, group_by: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Compute each group's median, ignoring nulls and averaging the middle two for even counts.

    Spark's built-in ``median`` holds all of a group's values in one task's memory. This instead
    counts each distinct value, then finds the middle with a cumulative count over slices of the
    group.
    """
    non_null_rows = rows.filter(F.col(column).isNotNull())
    value_counts = non_null_rows.groupBy(*group_by, column).agg(
        F.count("*").alias("copies")
    )
    cumulative_counts = sliced_window(
        value_counts,
        group_by,
        [column],
        skewed_like=non_null_rows,
        up_to=running_sum("copies"),
        group_rows=group_sum("copies"),
    )
    preceding_count = F.col("up_to") - F.col("copies")
    running_count = F.col("up_to")
    spans_median = F.col("group_rows").between(2 * preceding_count, 2 * running_count)
    return (
        cumulative_counts.filter(spans_median)
        .groupBy(*group_by)
        .agg(F.avg(column).alias(alias))
    )
