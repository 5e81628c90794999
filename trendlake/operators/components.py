"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node near it; a
small-star step does so for the smaller neighbours. Alternated, they turn each component
into a star around its smallest node after about log(n) rounds. Neighbours are never
gathered in one place: each step is a minimum per node, which aggregates before the
shuffle, and a join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.session import stored


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Links (u, v) as (v, m) and (u, m), m being the smallest of u and its neighbours."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return links.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (u, v) between ids: (node, root), the root being the smallest id that the
    node can reach. Roots themselves have no row, nor have nodes without an edge to
    another. Repeated edges and loops are fine; edges with a null end are left out."""
    links = stored(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _toward_minimum(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = stored(small.where("u <> v").distinct(), "components")
