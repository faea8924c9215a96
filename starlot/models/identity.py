"""Entity resolution: find dealer ids that belong to the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.columns import is_blank
from starlot.operators.components import connected_components
from starlot.operators.joins import lookup_join
from starlot.scratch import staged


def resolve_identity_groups(bronze: DataFrame) -> DataFrame:
    """Group dealer ids transitively linked by shared names, ignoring spaces and case in names.

    Each group is identified by its smallest id. An id is linked only to the smallest id with the
    same name, so a name shared by n ids produces n edges rather than n squared.
    """
    normalized_name = F.lower(F.replace("dealer_name", F.lit(" "), F.lit("")))
    names = staged(
        bronze.select("dealer_id", "dealer_name")
        .filter(~is_blank("dealer_id") & ~is_blank("dealer_name"))
        .distinct()
        .select(F.col("dealer_id").alias("a"), normalized_name.alias("name"))
    )
    min_id_by_name = names.groupBy("name").agg(F.min("a").alias("b"))
    edges = staged(
        lookup_join(names, min_id_by_name, ["name"], "inner").select("a", "b")
    )

    dealers = connected_components(edges).withColumnRenamed("node", "dealer_id")
    groups = dealers.groupBy("leader").agg(
        F.min("dealer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(dealers, groups, ["leader"], "inner").drop("leader")
