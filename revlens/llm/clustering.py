"""K-means over whole-number vectors that skips most distances, with bounds from centroid history.

A vector keeps its own centroid while that one is certainly nearer than every other.  To tell, each vector
remembers two distances and the round in which it measured them: to its own centroid, and to the nearest
other one.  The positions of all centroids in all rounds are kept, so a remembered distance is loosened by how
far the centroid lies now from where it was measured.  That is never more, and often much less, than
the sum of its steps since then, as centroids turn back.  Vectors whose bounds overlap are compared
with all centroids again, in exact integers, so bounds change the work but never the result.

Vectors stay in blocks that no round shuffles.  Each round writes the blocks with their bounds to the shared
checkpoint folder and sends on only what its changed vectors add to and take from the centroids' sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.vector_blocks import CANDIDATES_PER_BLOCK, pack
from revlens.llm.whole_numbers import narrow, squared_distances
from revlens.session import new_run_dir

#: For each vector: its centroid, the distance measured to it, the least distance to another, and the rounds of both.
BOUNDS = np.dtype([("own", "<i4"), ("near", "<f8"), ("near_round", "<i4"), ("far", "<f8"), ("far_round", "<i4")])
BLOCKS = "ids binary, kind string, data binary, bounds binary, changes array<long>"


@dataclass
class Clustering:
    """``rows``: ``id``, ``cluster`` and ``distance`` (squared) of every vector; ``centroids``: one a row."""

    rows: DataFrame
    centroids: np.ndarray


def assign(vectors: np.ndarray, bounds: np.ndarray | None, history: list[np.ndarray]) -> np.ndarray:
    """New bounds, with each vector at its nearest centroid of the last round; ties go to the smaller number."""
    now, latest = len(history) - 1, history[-1]
    if bounds is None:
        bounds = np.zeros(len(vectors), BOUNDS)
        unsure = np.arange(len(vectors))
    else:
        bounds = bounds.copy()
        # how far each centroid is from where it was in every round, a little more to cover rounding
        moved = np.stack([np.sqrt(((latest - then).astype(np.float64) ** 2).sum(axis=1)) for then in history]) * (1 + 1e-12)
        own, others = bounds["own"], moved[bounds["far_round"]]
        others[np.arange(len(own)), own] = 0
        least_far = bounds["far"] - others.max(axis=1)
        unsure = np.flatnonzero((bounds["near"] + moved[bounds["near_round"], own]) * (1 + 1e-9) >= least_far)
        # measuring the own centroid anew settles some without a full scan
        bounds["near"][unsure] = np.sqrt(own_distances(vectors[unsure], own[unsure], latest).astype(np.float64))
        bounds["near_round"][unsure] = now
        unsure = unsure[bounds["near"][unsure] * (1 + 1e-9) >= least_far[unsure]]
    if len(unsure):
        distances = squared_distances(vectors[unsure], latest)
        nearest = distances.argmin(axis=1)
        rows = np.arange(len(unsure))
        near = distances[rows, nearest]
        distances[rows, nearest] = np.iinfo(np.int64).max
        bounds["own"][unsure], bounds["near"][unsure] = nearest, np.sqrt(near.astype(np.float64))
        bounds["far"][unsure] = np.sqrt(distances.min(axis=1).astype(np.float64)) * (1 - 1e-9)
        bounds["near_round"][unsure] = bounds["far_round"][unsure] = now
    return bounds


def own_distances(vectors: np.ndarray, own: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors.astype(np.int64) - centroids[own]) ** 2).sum(axis=1)


def changes(vectors: np.ndarray, before: np.ndarray | None, after: np.ndarray, k: int) -> np.ndarray:
    """What vectors that changed their centroid add to the sums and sizes of all ``k``, one row each."""
    total = np.zeros((k, vectors.shape[1] + 1), np.int64)
    some = np.arange(len(after)) if before is None else np.flatnonzero(before != after)
    counted = np.column_stack([vectors[some].astype(np.int64), np.ones(len(some), np.int64)])
    np.add.at(total, after[some], counted)
    if before is not None:
        np.subtract.at(total, before[some], counted)
    return total


def one_round(history: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    k, width = history[-1].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["data"], row["kind"]).reshape(-1, width)
                before = np.frombuffer(row["bounds"], BOUNDS) if row["bounds"] else None
                after = assign(vectors, before, history)
                changed = changes(vectors, None if before is None else before["own"], after["own"], k)
                row |= {"bounds": after.tobytes(), "changes": changed.ravel()}
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row.values()], list(row))

    return run


def first_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, data in zip(batch["ids"].to_pylist(), batch["data"].to_pylist()):
            small = narrow(np.frombuffer(data, np.int64))
            values = [pa.array([ids]), pa.array([small.dtype.str]), pa.array([small.tobytes()]), pa.array([None], pa.binary()), pa.array([None], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(values, ["ids", "kind", "data", "bounds", "changes"])


def kmeans(vectors: DataFrame, start: np.ndarray, rounds: int) -> Clustering:
    """Moves the centroids ``start`` for ``rounds`` rounds and assigns every vector to its nearest one.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long), as long as the rows of ``start``; null ids,
    null vectors and vectors of other lengths take no part, and other columns are ignored.  Each round
    moves a centroid to the mean of its vectors, every component rounded down; one without vectors stays.
    Distances are squared Euclidean, ties go to the smaller centroid number, and repeated rows count each
    time.  Squared distances and sums must stay below 2^63.  An empty table gives an empty
    result, as does an empty ``start``.  Memory grows with the centroids and rounds, not with the vectors.
    """
    spark, start = vectors.sparkSession, np.asarray(start, np.int64)
    if not start.size:
        return Clustering(spark.createDataFrame([], "id long, cluster int, distance long"), start)
    fitting = vectors.where(F.col("id").isNotNull() & (F.size("vector") == start.shape[1])).select("id", "vector")
    blocks = pack(fitting, CANDIDATES_PER_BLOCK).mapInArrow(first_blocks, BLOCKS)
    history, sums, out = [start], np.zeros((len(start), start.shape[1] + 1), np.int64), new_run_dir(spark, "kmeans")
    for i in range(rounds + 1):
        blocks.mapInArrow(one_round(history), BLOCKS).write.parquet(f"{out}/round-{i}")
        blocks = spark.read.schema(BLOCKS).parquet(f"{out}/round-{i}")
        if i < rounds:
            # one row for every component of every centroid
            for place, change in blocks.select(F.posexplode("changes").alias("place", "change")).groupBy("place").agg(F.sum("change")).collect():
                sums.flat[place] += change
            filled = sums[:, -1] > 0
            moved = history[-1].copy()
            moved[filled] = sums[filled, :-1] // sums[filled, -1:]
            history.append(moved)
    final = history[-1]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, kind, data, bounds in zip(*(batch[c].to_pylist() for c in ("ids", "kind", "data", "bounds"))):
                own = np.frombuffer(bounds, BOUNDS)["own"]
                distances = own_distances(np.frombuffer(data, kind).reshape(-1, final.shape[1]), own, final)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)), pa.array(own), pa.array(distances)], ["id", "cluster", "distance"])

    return Clustering(blocks.select("ids", "kind", "data", "bounds").mapInArrow(unpack, "id long, cluster int, distance long"), final)
