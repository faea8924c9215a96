"""Connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.frames import coalesce_like
from starlot.operators.joins import lookup_join
from starlot.scratch import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the materialized edges ``(a, b)`` with its component's ``leader``.

    Uses randomized contraction: in each iteration, every node picks the lowest-hash node among
    itself and its neighbours, and nodes with the same pick are merged. Reseeding the hash each
    iteration shrinks any graph by a constant factor on average, so even a long chain takes a
    logarithmic number of progressively smaller iterations. See Bögeholz, Brand and Todor,
    "In-database connected component analysis" (2020). Represent an isolated node as a self-loop.
    """
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        # Stage leaders as they are read several times; coalesce as late iterations have few rows.
        leader_maps.append(
            staged(coalesce_like(_choose_leaders(edges, seed=len(leader_maps)), edges))
        )
        edges = staged(coalesce_like(_contract_edges(edges, leader_maps[-1]), edges))

    components = leader_maps.pop()
    for leaders in reversed(leader_maps):
        joined = lookup_join(
            leaders, components.toDF("leader", "last_leader"), ["leader"]
        )
        components = staged(
            joined.selectExpr("node", "coalesce(last_leader, leader) AS leader")
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined = edges.filter("a != b")
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.toDF(endpoint, f"{endpoint}_leader")
        joined = lookup_join(
            joined, endpoint_leaders, [endpoint], "inner", skewed_like=edges
        )
    endpoint_exprs = [
        "least(a_leader, b_leader) AS a",
        "greatest(a_leader, b_leader) AS b",
    ]
    return joined.filter("a_leader != b_leader").selectExpr(*endpoint_exprs).distinct()
