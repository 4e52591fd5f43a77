"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``) that has a neighbour.

    ``component`` is the smallest node of the node's component. Large-star and
    small-star steps hang every node below smaller ones until each component is
    a star around its smallest node; a step groups and joins edges, so a node
    with very many neighbours is pre-summed and its join split like any other.
    Edges with a null end and loops are ignored; no edges give no rows.
    """
    tree = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "edges",
    )
    before, now = None, _fingerprint(tree)
    while now != before:
        tree = written(_small_star(_large_star(tree)), "edges")
        before, now = now, _fingerprint(tree)
    roots = tree.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return tree.select("node", F.col("low").alias("component")).unionByName(roots)


def _large_star(tree: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours below its smallest neighbour."""
    both = tree.unionByName(tree.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(tree: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours below the smallest of them."""
    least = tree.groupBy("node").agg(F.min("low").alias("least"))
    moved = tree.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def _fingerprint(tree: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "low").cast("decimal(38,0)")
    return tuple(tree.agg(F.count("*"), F.sum(hashed)).first())
