"""Exact search for the largest inner products, pruned by segment statistics.

Cut a vector into equal segments and keep each segment's mean and deviation.  Two vectors are at
least as far apart as these statistics say, so the statistics alone give a lower bound of their
distance, and with both norms an upper bound of their inner product.  A few
segments rule out most candidates cheaply, more segments rule out others, and only
the survivors are compared in full.  The result is exact whatever the bounds rule out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.vector_blocks import best_matches, top, usable

#: Segments per vector, coarse to fine.
RESOLUTIONS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that distances between them bound real distances.

    For two segments of n components, the squared distance is at least
    n * ((difference of means)^2 + (difference of deviations)^2).
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scaled = [np.sqrt(p.shape[1]) * np.stack([p.mean(axis=1), p.std(axis=1)], axis=1) for p in parts]
    return np.concatenate(scaled, axis=1)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``; other columns are ignored.  Components x count as
    floor(``scale`` * x), so scores are whole numbers (below 2^63; larger ones have no defined
    result).  Ties go to the smaller id.  Rows with a null id or vector, or with a null or
    non-finite component, take no part.  Vectors of different lengths do not meet.  A query with
    fewer than ``k`` candidates gets all; empty tables give an empty result.  A repeated row is
    another candidate with the same id, but rows with the query's own id never are.
    """

    def search(query_ids, queries, ids, vectors):
        squares = (vectors**2).sum(axis=1)
        levels = [(segment_statistics(queries, r), segment_statistics(vectors, r)) for r in RESOLUTIONS]
        whole = vectors.astype(np.int64)
        found = []
        for q, (own, vector) in enumerate(zip(query_ids, queries)):
            others = np.flatnonzero(ids != own)
            norm, exact = vector @ vector, vector.astype(np.int64)
            least = None
            for of_queries, of_vectors in levels:
                distance = ((of_vectors[others] - of_queries[q]) ** 2).sum(axis=1)
                # |q - x|^2 = |q|^2 + |x|^2 - 2 q.x; the margin covers rounding
                bound = (norm + squares[others] - distance) / 2
                bound += 1 + 1e-9 * (norm + squares[others])
                if least is None and len(others) > k:
                    promising = others[np.argpartition(-bound, k - 1)[:k]]
                    least = (whole[promising] @ exact).min()
                if least is not None:
                    others = others[bound >= least]
            scores = whole[others] @ exact
            best = top(scores, ids[others], k)
            found.append((np.full(len(best), q), others[best], scores[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def whole(df: DataFrame) -> DataFrame:
        vector = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
        return df.where(F.col("id").isNotNull() & usable(F.col("vector"))).select(F.col("id").cast("long").alias("id"), vector.alias("vector"))

    return best_matches(whole(vectors), whole(queries), k, search, "long")
