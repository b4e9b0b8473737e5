"""Connected components of a link table, by alternating star contractions.

Every round hangs each node on the smallest neighbour it can see, first from
the side of the larger ends, then of the smaller ones (the large-star and
small-star operations of Kiveris et al., "Connected Components in MapReduce
and Beyond").  Only grouped minima and equi-joins are used, so no node's
neighbour list is ever gathered, and a node with very many links is combined
before the shuffle and split by adaptive skew joins after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage


def _is_settled(links: DataFrame) -> bool:
    """True when every node hangs on one root and no root hangs on anything."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("above")).unionByName(
        links.select(F.col("lo").alias("node"), F.lit(0).alias("above"))
    )
    mixed = (
        ends.groupBy("node")
        .agg(F.sum("above").alias("above"), F.min("above").alias("least"))
        .where("above > 1 or (above = 1 and least = 0)")
    )
    return mixed.isEmpty()


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node with a link to another node.

    ``component`` is the smallest node reachable.  Links may repeat, point
    either way or join a node with itself; null ends are ignored.
    """
    links = stage(
        edges.select(
            F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")
        ).where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct(),
        "links",
    )
    while not _is_settled(links):
        seen = links.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
            links.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
        )
        nearest = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            links.join(nearest, links["lo"] == nearest["u"])
            .select("hi", F.col("m").alias("lo"))
            .distinct()
        )
        large = stage(large, "large-star")
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (
            large.join(lowest, "hi")
            .where("lo <> m")
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(lowest.select("hi", F.col("m").alias("lo")))
            .distinct()
        )
        links = stage(small, "small-star")
    roots = links.select("lo").distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    )
