"""Set similarity over a bipartite edge table ``(set_id, member)``.

* ``minhash_signatures`` - ``n_hashes`` minima per set, each of a 64-bit hash of
  the member.  The aggregate is combined map-side, so a set holding a large share of the edges (the busiest
  listing) is reduced inside every task before the shuffle.
* ``lsh_bands`` / ``lsh_candidate_pairs`` - banding: sets that agree on all
  values of any band become a candidate pair (equi-join on band and bucket).
* ``jaccard_for_pairs`` - exact Jaccard for given pairs, counting shared members
  by joining the edges of the smaller set of each pair against the larger one.
* ``exact_similar_pairs`` - every pair with Jaccard at least ``t``, exactly, by
  prefix filtering: members are ordered rarest first and each set is indexed
  only by the first ``n - ceil(t * n) + 1`` of its members.  Any two sets with
  Jaccard >= t share a member in those prefixes, so only pairs meeting in a
  prefix are verified, and of these only pairs of like size whose members from
  there on are enough for t.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import global_positions

#: Minima that one aggregate keeps.  Spark compiles aggregates of up to 100 columns only.
_MINIMA = 75
_EPS = 1e-9


def minhash_signatures(
    edges: DataFrame,
    set_col: str,
    member_col: str,
    n_hashes: int = 150,
    seed: int = 42,
    out_col: str = "signature",
) -> DataFrame:
    """``set_col, signature``: for each hash, the minimum over the set's members.

    Hash ``k`` of a member is ``xxhash64(xxhash64(seed, member), k)``, a signed 64-bit number.
    """
    parts = -(-n_hashes // _MINIMA)
    width = -(-n_hashes // parts)
    # The member's base hash is computed once per edge, before the aggregate.
    hashed = (
        edges.where(F.col(set_col).isNotNull() & F.col(member_col).isNotNull())
        .select(set_col, F.xxhash64(F.lit(seed), member_col).alias("_hm"))
        .select(set_col, "_hm", F.explode(F.array(*[F.lit(p * width) for p in range(parts)])).alias("_first"))
    )
    minima = [F.min(F.xxhash64("_hm", F.col("_first") + k)).alias(f"_h{k}") for k in range(width)]
    pieces = hashed.groupBy(set_col, "_first").agg(*minima)
    piece = F.struct("_first", F.array(*[f"_h{k}" for k in range(width)]).alias("values"))
    whole = pieces.groupBy(set_col).agg(F.array_sort(F.collect_list(piece)).alias("_pieces"))
    return whole.select(set_col, F.slice(F.flatten("_pieces.values"), 1, n_hashes).alias(out_col))


def lsh_bands(signatures: DataFrame, set_col: str, bands: int = 50, rows: int = 3, sig_col: str = "signature") -> DataFrame:
    """``set_col, band, bucket``: band ``b`` holds signature values ``b*rows .. b*rows+rows-1``."""
    cut = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.slice(sig_col, b * rows + 1, rows))
    return signatures.select(set_col, F.posexplode(cut).alias("band", "bucket")).select(
        set_col, F.col("band").cast("int"), "bucket"
    )


def lsh_candidate_pairs(banded: DataFrame, set_col: str, out1: str = "id_1", out2: str = "id_2") -> DataFrame:
    """Distinct pairs ``out1 < out2`` that share a bucket in some band."""
    a = banded.select(F.col(set_col).alias(out1), "band", "bucket")
    b = banded.select(F.col(set_col).alias(out2), "band", "bucket")
    return a.join(b, ["band", "bucket"]).where(F.col(out1) < F.col(out2)).select(out1, out2).distinct()


def set_sizes(edges: DataFrame, set_col: str, member_col: str) -> DataFrame:
    return edges.groupBy(set_col).agg(F.count(member_col).cast("long").alias("_n"))


def jaccard_for_pairs(
    pairs: DataFrame,
    edges: DataFrame,
    set_col: str,
    member_col: str,
    id1: str = "id_1",
    id2: str = "id_2",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Pairs with ``n_1, n_2, common, similarity``; ``edges`` must be distinct.

    Shared members are counted by walking the edges of the smaller set of each
    pair and probing the larger set's edges, so the work per pair is bounded by
    the smaller set.  ``similarity`` is null when both sets are empty.
    """
    sizes = sizes if sizes is not None else set_sizes(edges, set_col, member_col)
    s1 = sizes.select(F.col(set_col).alias(id1), F.col("_n").alias("n_1"))
    s2 = sizes.select(F.col(set_col).alias(id2), F.col("_n").alias("n_2"))
    sized = (
        pairs.join(s1, id1, "left")
        .join(s2, id2, "left")
        .withColumn("n_1", F.coalesce("n_1", F.lit(0).cast("long")))
        .withColumn("n_2", F.coalesce("n_2", F.lit(0).cast("long")))
    )
    first_small = F.col("n_1") <= F.col("n_2")
    oriented = sized.withColumn("_small", F.when(first_small, F.col(id1)).otherwise(F.col(id2))).withColumn(
        "_large", F.when(first_small, F.col(id2)).otherwise(F.col(id1))
    )
    small_edges = edges.select(F.col(set_col).alias("_small"), F.col(member_col).alias("_m"))
    large_edges = edges.select(F.col(set_col).alias("_large"), F.col(member_col).alias("_m"))
    common = (
        oriented.select(id1, id2, "_small", "_large")
        .join(small_edges, "_small")
        .join(large_edges, ["_large", "_m"])
        .groupBy(id1, id2)
        .agg(F.count(F.lit(1)).cast("long").alias("common"))
    )
    out = sized.join(common, [id1, id2], "left").withColumn("common", F.coalesce("common", F.lit(0).cast("long")))
    union = F.col("n_1") + F.col("n_2") - F.col("common")
    return out.withColumn(
        "similarity", F.when(union > 0, F.col("common").cast("double") / union).otherwise(F.lit(None).cast("double"))
    )


def exact_similar_pairs(
    edges: DataFrame,
    set_col: str,
    member_col: str,
    threshold: float = 0.5,
    id1: str = "id_1",
    id2: str = "id_2",
) -> DataFrame:
    """``id1, id2, similarity`` for every pair of sets with Jaccard >= ``threshold``
    (``id1 < id2``); ``edges`` must be distinct ``(set, member)`` rows."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    e = edges.select(F.col(set_col).alias("_s"), F.col(member_col).alias("_m"))
    member_freq = e.groupBy("_m").agg(F.count(F.lit(1)).alias("_f"))
    sizes = e.groupBy("_s").agg(F.count(F.lit(1)).cast("long").alias("_n"))
    # Position of each member inside its set, rarest members first.
    ordered = e.join(member_freq, "_m")
    positioned = global_positions(ordered, ["_s", "_f", "_m"], "_pos")
    starts = positioned.groupBy("_s").agg(F.min("_pos").alias("_start"))
    prefix_len = F.col("_n") - F.ceil(F.col("_n") * threshold - _EPS) + 1
    prefixes = (
        positioned.join(starts, "_s")
        .join(sizes, "_s")
        .where(F.col("_pos") - F.col("_start") < prefix_len)
        .select("_s", "_m", "_n", (F.col("_n") - F.col("_pos") + F.col("_start")).alias("_left"))
    )
    a = prefixes.select(F.col("_s").alias(id1), "_m", F.col("_n").alias("_n1"), F.col("_left").alias("_left1"))
    b = prefixes.select(F.col("_s").alias(id2), "_m", F.col("_n").alias("_n2"), F.col("_left").alias("_left2"))
    small = F.least("_n1", "_n2")
    large = F.greatest("_n1", "_n2")
    # Where a pair first meets, it has no common member behind it: all of them are among those left in both sets.
    enough = F.least("_left1", "_left2") * (1 + threshold) >= (small + large) * threshold - _EPS
    candidates = (
        a.join(b, "_m")
        .where((F.col(id1) < F.col(id2)) & (small >= large * threshold - _EPS) & enough)
        .select(id1, id2)
        .distinct()
    )
    scored = jaccard_for_pairs(
        candidates, edges, set_col, member_col, id1, id2, sizes=sizes.withColumnRenamed("_s", set_col)
    )
    return scored.where(F.col("similarity") >= threshold).select(id1, id2, "similarity")
