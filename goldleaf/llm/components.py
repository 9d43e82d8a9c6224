"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.storage import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Add to each edge (u, v) the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for each node of ``edges`` (u, v) but the roots.

    Alternating star contraction: each round points neighbours at the smallest
    one they know of, first the larger and then the smaller ones. Components
    become stars after a number of rounds logarithmic in their size.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        found = _least_neighbour(larger.distinct())
        smaller = found.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        edges = stored(smaller.where("u <> v").distinct(), "edges")
