"""Connected components of an edge table, by alternating star contraction on Spark.

Each round points every node at the smallest node near it: first the larger neighbours of a
node, then the smaller ones.  The number of edges never grows and the rounds needed grow
with the logarithm of the longest chain.  Every round is kept in the shared checkpoint
folder, so a lost executor costs a re-read and not the rounds before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import cut_lineage


PARTS = 64


def with_least(pairs: DataFrame) -> DataFrame:
    """Pairs ``u``, ``n`` with ``m``, the smallest of ``u`` and all its ``n``.

    A node may be near most others.  So its pairs are dealt into parts, whose minima are found and joined first.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("n"), F.lit(PARTS)))
    parts = dealt.groupBy("u", "part").agg(F.min("n").alias("n"))
    least = parts.groupBy("u").agg(F.least(F.min("n"), F.col("u")).alias("m"))
    return dealt.join(parts.select("u", "part").join(least, "u"), ["u", "part"]).select("u", "n", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``): the smallest node it can reach.

    Rows with a null end, loops and repeated edges change nothing.  A node without an edge to
    another one has no row.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    stars = cut_lineage(edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct())
    before = None
    while True:
        # larger neighbours of each node move to the smallest node around it
        both = stars.union(stars.select("m", "v")).toDF("u", "n")
        large = with_least(both).where("n > u").select(F.col("n").alias("u"), F.col("m").alias("n")).distinct()
        # smaller neighbours and the node itself move to the smallest of them
        small = with_least(large)
        moved = small.select(F.col("n").alias("v"), "m").union(small.select("u", "m"))
        stars = cut_lineage(moved.where("v <> m").distinct())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "m"))).first()
        if state == before:
            return stars.union(stars.select("m", "m").distinct()).toDF("node", "root")
        before = state
