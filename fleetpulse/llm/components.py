"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. The number of rounds grows with the
    logarithm of the number of nodes, and no step holds a node's neighbours together. Each
    round is checkpointed. Links with a null end are ignored, and so are self-links.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v")
    edges = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        outward = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        outward = outward.unionByName(least.filter("m < u").select("u", F.col("m").alias("v"))).distinct()
        least = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = inward.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
