"""Connected components of a graph given as pairs of long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With ``larger_only`` the neighbours above the node are linked, otherwise those
    below it and the node itself. Only one minimum per node is gathered, so a
    node with very many neighbours needs no long list in one task.
    """
    if larger_only:
        around = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = saved(around.groupBy("node").agg(F.min("other").alias("least"))
                  .select(F.col("node"), F.least("node", "least").alias("least")), "least")
    linked = around.join(least, "node")
    if larger_only:
        linked = linked.filter("other > node").select("other", "least")
    else:
        linked = linked.select("other", "least").union(least.select("node", "least"))
    return saved(linked.toDF("a", "b").filter("a != b").distinct(), "stars")


def _mark(edges: DataFrame) -> tuple:
    """Number of edges and a sum over them, which together change with any edge."""
    return tuple(edges.agg(F.count("*"),
                           F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (two long columns) to the smallest node it reaches.

    Alternates two star operations until nothing changes, in a number of rounds
    that grows with the logarithm of the longest chain. Every round is written to
    the shared work folder. Returns ``node`` and ``root``; nodes without an edge
    to another node have no row.
    """
    edges = saved(edges.toDF("a", "b").dropna().filter("a != b").distinct(), "edges")
    before = None
    while (now := _mark(edges)) != before and now[0]:
        before = now
        edges = _stars(_stars(edges, larger_only=True), larger_only=False)
    roots = edges.toDF("node", "root")
    return roots.union(roots.select("root", "root").distinct())
