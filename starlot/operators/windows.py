"""Window functions over groups too large for one task.

A regular window sorts each group in a single task. Here, large groups are split into consecutive
slices at sampled range boundaries. Each slice gets its own window, and the state it needs from
other slices (a count, a sum, an adjacent value) is carried in from one summary row per slice. The
result is exact for any boundaries; sampling only affects how balanced the slices are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starlot.frames import estimate_size_in_bytes, get_skew_slice_count
from starlot.operators.joins import equi_join
from starlot.operators.newest import newest

SAMPLES_PER_SLICE = 20
MIN_SLICE_ROWS = 1000
# Below this size, sorting a group is faster than computing its slice boundaries.
MIN_BYTES_TO_SLICE = 1 << 19
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedFunction:
    """A window function evaluated over slices in three phases."""

    summarise: Callable[[Column], Column]
    """Aggregates one slice, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-in value, given the slice summaries and a window over them."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's result, given the carry-in (null if none) and a window over its slice."""


def sliced_window(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    *,
    ties_to: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
    **functions: SlicedFunction,
) -> DataFrame:
    """Add a column for each of ``functions``, computed per ``group`` by ascending ``order_by``.

    An empty ``group`` means all rows. ``order_by`` must be unique within a group unless ``ties_to``
    lists tiebreaker columns, in which case only the tied row with the highest values is kept.

    ``df`` is read several times. If it is expensive to compute, stage it or pass a cheaper
    DataFrame with a similar distribution as ``skewed_like`` to sample the boundaries from.
    """
    group_hash = F.xxhash64(*group) if group else F.lit(0)
    sort_key = F.struct(group_hash.alias("group_hash"), *order_by)
    large_groups, boundaries, boundary_count = _cut(
        df if skewed_like is None else skewed_like, sort_key
    )
    is_large = group_hash.isin(large_groups) if group else F.lit(True)
    # A small group is a single slice. Using its hash as the slice id speeds up the sort.
    slice_id = F.when(
        is_large, _find_slice_index(sort_key, boundaries, boundary_count)
    ).otherwise(group_hash)
    sliced = df.withColumn("_slice", slice_id)
    slice_key = ["_slice", *group]

    carry_cols = dict.fromkeys(functions, F.lit(None))
    if large_groups:
        large_group_rows = sliced.filter(is_large)
        if ties_to:
            # Tied rows cannot be split across slices, so deduplicate them first in large groups.
            large_group_rows = newest(
                large_group_rows, [*slice_key, *order_by], ties_to
            )
            sliced = sliced.filter(~is_large).union(large_group_rows)
        # One row per slice; the slice count scales with the session's partitions, not data size.
        carries = F.broadcast(
            _compute_slice_carries(large_group_rows, group, order_by, functions)
        )
        sliced = equi_join(sliced, carries, slice_key, "left", null_safe=True)
        carry_cols = {name: F.col(f"_{name}") for name in functions}

    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    if ties_to:
        # Unlike ``newest``, this shares its shuffle and sort with the window that follows.
        order_key = F.struct(*order_by)
        tiebreak_window = slice_window.orderBy(*order_by, *map(F.desc, ties_to))
        is_tied = F.equal_null(order_key, F.lag(order_key).over(tiebreak_window))
        sliced = sliced.withColumn("_is_tied", is_tied).filter("NOT _is_tied")
    result_cols = [
        f.finish(carry_cols[name], slice_window).alias(name)
        for name, f in functions.items()
    ]
    return sliced.select(*df.columns, *result_cols)


def should_slice(df: DataFrame) -> bool:
    """Check whether ``df`` is large enough to slice. If not, ``sliced_window`` reads it once."""
    return estimate_size_in_bytes(df) > MIN_BYTES_TO_SLICE


def row_number() -> SlicedFunction:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def running_sum(value: Column | str) -> SlicedFunction:
    """Compute the cumulative sum of a non-null ``value``, including the current row."""
    return SlicedFunction(
        summarise=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        finish=lambda carry_in, window: F.sum(value).over(_running_frame(window))
        + _coalesce_zero(carry_in),
    )


def group_sum(value: Column | str) -> SlicedFunction:
    """Compute the sum of ``value`` over the entire group."""
    return SlicedFunction(
        summarise=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        finish=lambda carry_in, window: F.coalesce(
            carry_in, F.sum(value).over(_unbounded_frame(window))
        ),
    )


def preceding_max(value: Column | str) -> SlicedFunction:
    """Compute the maximum ``value`` over the preceding rows of the group."""
    return SlicedFunction(
        summarise=lambda _: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        finish=lambda carry_in, window: F.greatest(
            carry_in, F.max(value).over(_preceding_frame(window))
        ),
    )


def lag(value: Column | str) -> SlicedFunction:
    """Get ``value`` from the previous row, or null for the first row of the group."""
    return _offset_function(value, F.max_by, F.lag)


def lead(value: Column | str) -> SlicedFunction:
    """Get ``value`` from the next row, or null for the last row of the group."""
    return _offset_function(value, F.min_by, F.lead)


def _offset_function(
    value: Column | str, boundary_agg: Callable, shift: Callable
) -> SlicedFunction:
    def finish(carry_in: Column, window: WindowSpec) -> Column:
        has_adjacent_row = shift(F.lit(True)).over(window)
        return F.when(has_adjacent_row, shift(value).over(window)).otherwise(carry_in)

    return SlicedFunction(
        summarise=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda boundary_values, window: shift(boundary_values).over(window),
        finish=finish,
    )


def _cut(df: DataFrame, sort_key: Column) -> tuple[list[int], Column, int]:
    """Return the hashes of the groups to split, the sorted slice boundaries and their count."""
    keys = df.select(sort_key.alias("key"))
    large_groups = []
    boundaries_json = "[]"
    boundary_count = 0
    if should_slice(df):
        rows_per_slice = max(
            df.count() / get_skew_slice_count(df.sparkSession), MIN_SLICE_ROWS
        )
        sample_rank = F.row_number().over(
            Window.partitionBy("key.group_hash").orderBy("key")
        )
        large_groups, boundaries_json, boundary_count = (
            keys.sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)
            .withColumn("place", sample_rank)
            .filter(F.col("place") % SAMPLES_PER_SLICE == 0)
            .agg(
                F.collect_set("key.group_hash"),
                F.to_json(
                    F.sort_array(F.collect_list("key")), _MICROSECOND_FORMAT_OPTIONS
                ),
                F.count("*"),
            )
            .first()
        )
    boundaries = F.from_json(
        F.lit(boundaries_json),
        ArrayType(keys.schema["key"].dataType),
        _MICROSECOND_FORMAT_OPTIONS,
    )
    return large_groups, boundaries, boundary_count


def _find_slice_index(
    sort_key: Column, boundaries: Column, boundary_count: int
) -> Column:
    """Count the sorted ``boundaries`` at or below ``sort_key`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    step_sizes = [2**power for power in range(boundary_count.bit_length(), -1, -1)]
    return F.aggregate(F.lit(step_sizes), F.lit(0), advance)


def _compute_slice_carries(
    large_group_rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    functions: dict[str, SlicedFunction],
) -> DataFrame:
    """Compute each function's carry-in value for every slice of the large groups."""
    summaries = large_group_rows.groupBy("_slice", *group).agg(
        F.first(F.xxhash64(F.lit(0), *group)).alias("_group_hash"),
        *[
            f.summarise(F.struct(*order_by)).alias(f"_{name}")
            for name, f in functions.items()
        ],
    )
    window = Window.partitionBy("_group_hash", *group).orderBy("_slice")
    carries = [
        f.carry(F.col(f"_{name}"), window).alias(f"_{name}")
        for name, f in functions.items()
    ]
    return summaries.select("_slice", *group, *carries)


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
