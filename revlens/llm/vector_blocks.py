"""Search a set of query vectors against every vector of a table, block by block.

Vectors are packed into blocks of bounded size, one row each.  Every block of queries meets every
block of candidates once, in whatever task Spark gives the pair to; a search function
returns the best few of that pair, and the best few of all pairs are the result.  No task ever
holds more than one block of each kind, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import shuffle_partitions

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024

#: (query ids, query vectors, candidate ids, candidate vectors) -> (place of query, place of candidate, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one length: ``width``, ``ids`` and ``data`` as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, data = (np.concatenate(x) for x in zip(*held.pop(width)))
            return pa.RecordBatch.from_arrays([pa.array([width]), pa.array([ids.tobytes()]), pa.array([data.tobytes()])], ["width", "ids", "data"])

        for batch in batches:
            ids, values = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            widths = values.value_lengths().to_numpy(zero_copy_only=False)
            flat, starts = values.flatten().to_numpy(zero_copy_only=False), np.cumsum(widths) - widths
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                for some in np.split(at, range(rows, len(at), rows)):
                    held.setdefault(width, []).append((ids[some], flat[starts[some][:, None] + np.arange(width)]))
                    if sum(len(x[0]) for x in held[width]) >= rows:
                        yield block(width)
        for width in list(held):
            yield block(width)

    return vectors.select("id", "vector").mapInArrow(run, "width long, ids binary, data binary")


def best_matches(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score_type: str) -> DataFrame:
    """The ``k`` best-scoring candidates of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` and ``queries`` have ``id`` and ``vector`` (array of double).  Only vectors of equal
    length meet.  A query's own row is no candidate; ties go to the smaller id.
    """
    slots = shuffle_partitions(vectors.sparkSession)
    candidates = pack(vectors, CANDIDATES_PER_BLOCK).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    asked = pack(queries, QUERIES_PER_BLOCK).select("width", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    kind = np.int64 if score_type == "long" else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, data, q_ids, q_data in zip(*(batch.column(i) for i in range(5))):
                ids, q_ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, q_ids))
                data, q_data = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, width.as_py()) for x in (data, q_data))
                query, found, score = search(q_ids, q_data, ids, data)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[query]), pa.array(ids[found]), pa.array(score.astype(kind))], ["query_id", "vec_id", "score"])

    pairs = candidates.join(asked, ["slot", "width"]).select("width", "ids", "data", "q_ids", "q_data")
    found = pairs.mapInArrow(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]
