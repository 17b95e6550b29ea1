"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

Each table turns unit vectors by a pseudo-random rotation (three rounds of random signs and a fast
Hadamard transform) and files them under the nearest signed axis.  Near vectors often share
an axis.  A query looks under its few nearest axes in every table, and all vectors found there are
ranked by their exact cosine.

How many axes a query must try depends on the data: the more vectors there are, the closer are the nearest.  So
a bounded sample of the queries is compared with all vectors first, and every query tries as many axes as would have
found nearly all neighbours of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.vector_blocks import CANDIDATES_PER_BLOCK, best_matches, pack, top, usable
from revlens.session import cut_lineage

TABLES = 12
#: Share of the sample's neighbours that must be found.
RECALL = 0.97
#: So many queries are compared with all vectors to choose the number of axes.
SAMPLE = 200
#: A bucket with more vectors is dealt into parts of about this size.
PART_ROWS = 100_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row, whose length is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(rows, width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x / np.sqrt(width)


def rotate(units: np.ndarray, table: int) -> np.ndarray:
    """Signed coordinates of unit vectors after the rotation of one table: first all axes, then their opposites."""
    width = 1 << max(0, units.shape[1] - 1).bit_length()
    x = np.pad(units, ((0, 0), (0, width - units.shape[1])))
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    return np.concatenate([x, -x], axis=1)


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def cosines_to_all(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query: places of query and vector, and their cosine; a query's own id is left out."""
    sizes, query_sizes = norms(vectors), norms(queries)
    units = vectors / sizes[:, None]
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for q, (own, vector) in enumerate(zip(query_ids, queries)):
        places = np.flatnonzero(ids != own)
        if len(places) > k:
            # a fast product finds the candidates; its rounding depends on their position, so their cosines are taken anew
            about = units[places] @ (vector / query_sizes[q]) if len(places) < len(ids) else units @ (vector / query_sizes[q])
            places = places[about >= np.partition(about, len(about) - k)[len(about) - k] - 1e-9]
        scores = (vectors[places] * vector).sum(axis=1) / (sizes[places] * query_sizes[q])
        best = top(scores, ids[places], k)
        found.append((np.full(len(best), q), places[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def file_vectors(vectors: DataFrame, tables: int, axes: int, with_data: bool = True) -> DataFrame:
    """Blocks of vectors that share one of their ``axes`` nearest axes in a table: ``width``, ``bucket``, ``n``, ``ids`` and ``data``.

    Without ``with_data``, ids and data are null, which is enough to count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, data in zip(*(batch.column(i) for i in range(3))):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                block = np.frombuffer(data.as_buffer(), np.float64).reshape(-1, width.as_py())
                units = block / norms(block)[:, None]
                for table in range(tables):
                    turned = rotate(units, table)
                    count = min(axes, turned.shape[1])
                    near = np.argpartition(-turned, count - 1, axis=1)[:, :count].ravel()
                    order = np.argsort(near, kind="stable")
                    groups = np.split(order, np.flatnonzero(np.diff(near[order])) + 1)
                    rows = [(width.as_py(), table * turned.shape[1] + int(near[g[0]]), len(g), *((ids[g // count].tobytes(), block[g // count].tobytes()) if with_data else (None, None))) for g in groups]
                    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["width", "bucket", "n", "ids", "data"])

    return pack(vectors, CANDIDATES_PER_BLOCK).mapInArrow(run, "width long, bucket long, n long, ids binary, data binary")


def axes_needed(vectors: DataFrame, queries: DataFrame, k: int, tables: int, recall: float) -> int:
    """The number of axes per table under which a share ``recall`` of the true neighbours of sampled queries lies.

    The sample has at most ``SAMPLE`` queries; they and their neighbours are all that reaches the driver.
    """
    sample = cut_lineage(queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
    true = best_matches(vectors, sample, k, lambda *block: cosines_to_all(*block, k), "double").select("query_id", "vec_id")
    near = vectors.join(F.broadcast(true), F.col("id") == F.col("vec_id")).select("query_id", F.col("vector").alias("near"))
    pairs = near.join(F.broadcast(sample), F.col("query_id") == F.col("id")).where(F.size("near") == F.size("vector")).select("vector", "near").collect()
    needed = []
    for width in {len(p.near) for p in pairs}:
        asked, found = (np.array([p[i] for p in pairs if len(p.near) == width]) for i in (0, 1))
        asked, found = asked / norms(asked)[:, None], found / norms(found)[:, None]
        places = []
        for table in range(tables):
            turned, axis = rotate(asked, table), rotate(found, table).argmax(axis=1)
            places.append((turned > turned[np.arange(len(axis)), axis][:, None]).sum(axis=1) + 1)
        needed.extend(np.min(places, axis=0))
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def cosine_neighbours(vectors: DataFrame, queries: DataFrame, k: int, tables: int = TABLES, recall: float = RECALL) -> DataFrame:
    """About the ``k`` nearest vectors of each query by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``; other columns are ignored.  ``score`` is the exact cosine
    in double precision.  Ties go to the smaller id; a query's own id is no candidate.  Rows with a null
    id, a null or zero vector, or a null or non-finite component take no part, and vectors of different
    lengths do not meet.  Queries for which the tables hold fewer than ``k`` vectors are compared with all,
    so each gets ``k`` neighbours wherever there are as many.  No bucket has a cap; large ones are dealt into parts,
    and the queries go to each.  Empty tables give an empty result; a repeated row counts once.
    """

    def nonzero(df: DataFrame) -> DataFrame:
        usable_rows = df.where(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
        return usable_rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, data, q_ids, q_data in zip(*(batch.column(i) for i in range(5))):
                ids, q_ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, q_ids))
                data, q_data = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, width.as_py()) for x in (data, q_data))
                query, found, score = cosines_to_all(q_ids, q_data, ids, data, k)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[query]), pa.array(ids[found]), pa.array(score)], ["query_id", "vec_id", "score"])

    vectors, queries = nonzero(vectors), nonzero(queries)
    axes = axes_needed(vectors, queries, k, tables, recall)
    sizes = file_vectors(vectors, tables, 1, with_data=False).groupBy("width", "bucket").agg(F.ceil(F.sum("n") / PART_ROWS).alias("parts"))
    large = cut_lineage(sizes.where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    filed = file_vectors(vectors, tables, 1).join(large, ["width", "bucket"], "left").withColumn("part", F.pmod(F.xxhash64("ids"), parts))
    asked = file_vectors(queries, tables, axes).join(large, ["width", "bucket"], "left")
    asked = asked.select("width", "bucket", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    met = filed.join(asked, ["width", "bucket", "part"]).select("width", "ids", "data", "q_ids", "q_data")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # several tables may hold the same vector
    found = met.mapInArrow(run, "query_id long, vec_id long, score double").distinct()
    ranked = cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
    served = ranked.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    rest = best_matches(vectors, queries.join(served, "id", "left_anti"), k, lambda *block: cosines_to_all(*block, k), "double")
    return ranked.join(served.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select("query_id", "rank", "vec_id", "score").union(rest)
