"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.tables import stored, with_group


def _nearest(edges: DataFrame) -> DataFrame:
    """Add to each edge (node, other) the smallest other of its node."""
    return with_group(edges, ["node"], "other", {"least": F.min("other")}, {"least": F.min("least")})


def components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (two long columns) the smallest node it is connected with.

    Returns node and component, without nodes that are the smallest themselves. Alternates
    two steps that hang neighbours onto the smallest node around until nothing changes; the
    number of steps grows with the logarithm of the longest chain, and edges never multiply.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "edges")
    before = None
    while True:
        # Each node's larger neighbours move to the smallest of its neighbours and itself.
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _nearest(both).where("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        # Then each node and its smaller neighbours move to the smallest of those.
        small = _nearest(large.distinct())
        moved = F.explode(F.array("node", "other")).alias("node")
        edges = stored(small.select(moved, F.col("least").alias("other")).where("node != other").distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            return edges.withColumnRenamed("other", "component")
        before = now
