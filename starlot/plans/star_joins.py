"""Dimension lookups that map business ids to surrogate keys and back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.frames import union_by_name
from starlot.operators.joins import multi_lookup_join, prefilter_by_keys
from starlot.schema import Dimension

Dimensions = Mapping[Dimension, DataFrame]


def with_all_matching_keys(
    sales: DataFrame, dimensions: Dimensions, source_df: DataFrame | None = None
) -> DataFrame:
    """Add the surrogate keys for each sale. A null or unknown id yields a null key.

    A duplicated id yields one row per key, so a merge matches fact rows stored under any of them.
    If ``sales`` is expensive to compute, pass its materialized source as ``source_df``. It is used
    to detect skewed ids and to avoid shuffling a large dimension for a small increment.
    """
    source_df = sales if source_df is None else source_df
    key_lookups = {
        dim.id: prefilter_by_keys(members.select(dim.id, dim.key), source_df, [dim.id])
        for dim, members in dimensions.items()
    }
    return multi_lookup_join(sales, key_lookups, skewed_like=source_df)


def with_smallest_key(
    sales: DataFrame, dimensions: Dimensions, source_df: DataFrame | None = None
) -> DataFrame:
    """Like ``with_all_matching_keys``, but use each id's smallest key to avoid join fan-out."""
    min_keys = {
        dim: members.groupBy(dim.id).agg(F.min(dim.key).alias(dim.key))
        for dim, members in dimensions.items()
    }
    return with_all_matching_keys(sales, min_keys, source_df)


def with_dimension_attributes(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add dimension ids and labels to fact rows. A null or orphaned key yields nulls."""
    return multi_lookup_join(
        fact, {dim.key: members for dim, members in dimensions.items()}
    )


def drop_labels(dimensions: Dimensions, *, but: Dimension | None = None) -> Dimensions:
    """Select only the id and key columns of every dimension except ``but``.

    The narrower dimensions are much more likely to fit in a broadcast join.
    """
    return {
        dim: members if dim == but else members.select(dim.id, dim.key)
        for dim, members in dimensions.items()
    }


def union_dimensions(dimensions: Dimensions) -> DataFrame:
    """Union the dimensions as ``dim_name``, ``member_id``, ``member_label``, ``member_key``."""

    def to_common_schema(dimension: Dimension, members: DataFrame) -> DataFrame:
        label = (
            F.col(dimension.label)
            if dimension.label in members.columns
            else F.lit(None)
        )
        return members.select(
            F.lit(dimension.name).alias("dim_name"),
            F.col(dimension.id).alias("member_id"),
            label.cast("string").alias("member_label"),
            F.col(dimension.key).alias("member_key"),
        )

    return union_by_name(to_common_schema(*item) for item in dimensions.items())
