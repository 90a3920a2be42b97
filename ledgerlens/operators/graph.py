"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps: each replaces a node's links by
links to its smallest neighbour, first for the larger neighbours and then for
the rest, until every component is a star around its smallest node. The number
of rounds grows with the logarithm of the component size, also for long paths.
There is no limit on the rounds: the work ends when only stars are left.
Each round is checkpointed to the session's checkpoint folder, so the lineage
stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link ``(u, v)`` with ``m``, the smallest of ``u`` and its neighbours ``v``."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return links.join(smallest, "u")


def _only_stars(links: DataFrame) -> bool:
    """Whether every node links to one smaller node at most, and that one to none."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 1 or (up = 1 and down = 1)").count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint_root: str | None = None) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``; ``component`` is
    the smallest node id of its connected component. Null ends and self-links are left out."""
    checkpoint_dir(edges.sparkSession, checkpoint_root)
    a, b = F.col(src), F.col(dst)
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint(eager=True)
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        links = small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        links = links.distinct().checkpoint(eager=True)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
