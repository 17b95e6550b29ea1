"""Hard negatives for contrastive training: unlike-labelled rows that score close to an anchor's positives.

Every vector keeps its angles to a few reference directions.  By the triangle inequality for angles, two
vectors are at least as far apart as their angles to any reference differ, and at most as far as these
add up to.  So the angles alone give an interval for the cosine, and with both norms one for the score.  Only
candidates whose interval meets the wanted scores are scored, in exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.vector_blocks import CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK, pack, top
from revlens.llm.whole_numbers import inner_products, narrow
from revlens.session import cut_lineage, shuffle_partitions

REFERENCES = 8
BLOCKS = "width long, ids binary, heads binary, kind string, data binary, norms binary, angles binary"

#: (block of anchors, block of candidates) -> (place of the anchor, slot, places of the candidates found, their scores)
Pick = Callable[[tuple[np.ndarray, ...], tuple[np.ndarray, ...]], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]


def reference_directions(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the mean vectors of the ``REFERENCES`` commonest labels.

    Any directions give right bounds.  These give narrow ones where rows of one label lie together.
    """
    label = F.col("head")[0].alias("label")
    common = rows.groupBy(F.size("vector").alias("width"), label).count()
    order = Window.partitionBy("width").orderBy(F.desc("count"), "label")
    common = common.withColumn("place", F.row_number().over(order)).where(F.col("place") <= REFERENCES)
    parts = rows.select(F.size("vector").alias("width"), label, F.posexplode("vector").alias("axis", "x"))
    means = parts.groupBy("width", "label", "axis").agg(F.avg("x").alias("x")).join(common, ["width", "label"])
    found: dict[int, dict[int, np.ndarray]] = {}
    for r in means.select("width", "place", "axis", "x").collect():
        found.setdefault(r.width, {}).setdefault(r.place, np.zeros(r.width))[r.axis] = r.x
    return {width: np.stack([places[p] for p in sorted(places)]) for width, places in found.items()}


def angles_to(references: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    sizes = norms[:, None] * np.linalg.norm(references, axis=1)
    cosines = np.divide(vectors @ references.T, sizes, out=np.zeros(sizes.shape), where=sizes > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(angles: np.ndarray, norms: np.ndarray, angle: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with one whose angles and norm are given.

    The margins cover the rounding of angles, cosines and products.
    """
    nearest = np.abs(angles - angle).max(axis=1) - 1e-7
    sums = angles + angle
    farthest = np.minimum(sums, 2 * np.pi - sums).min(axis=1) + 1e-7
    size = norms * norm
    slack = 1 + 1e-9 * size
    return np.cos(np.clip(farthest, 0, np.pi)) * size - slack, np.cos(np.clip(nearest, 0, np.pi)) * size + slack


def with_angles(rows: DataFrame, references: dict[int, np.ndarray], size: int, head: int = 1) -> DataFrame:
    """Blocks of at most ``size`` vectors, with each vector's norm, angles to the references and ``head`` numbers of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, data in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(data, np.int64).reshape(-1, width)
                heads, vectors = data[:, :head], data[:, head:]
                norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
                angles, small = angles_to(references[width - head], vectors, norms), narrow(vectors)
                values = [width - head, ids, heads.tobytes(), small.dtype.str, small.tobytes(), norms.tobytes(), angles.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["width", "ids", "heads", "kind", "data", "norms", "angles"])

    return pack(rows.select("id", F.concat("head", "vector").alias("vector")), size).mapInArrow(run, BLOCKS)


def read_block(row: dict) -> tuple[np.ndarray, ...]:
    """Ids, heads, vectors, norms and angles of a block."""
    ids, norms = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["norms"])
    heads, angles = np.frombuffer(row["heads"], np.int64).reshape(len(ids), -1), np.frombuffer(row["angles"]).reshape(len(ids), -1)
    return ids, heads, np.frombuffer(row["data"], row["kind"]).reshape(-1, row["width"]), norms, angles


def search(candidates: DataFrame, anchors: DataFrame, k: int, pick: Pick) -> DataFrame:
    """The ``k`` best rows that ``pick`` finds for each anchor and slot: ``anchor_id``, ``slot``, ``rank``, ``id``, ``score``.

    Every block of anchors meets every block of candidates once.
    """
    parts = shuffle_partitions(candidates.sparkSession)
    asked = anchors.select("width", F.struct(*anchors.columns).alias("anchors"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = candidates.select("width", F.struct(*candidates.columns).alias("rows"), F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, rows in zip(batch["anchors"], batch["rows"]):
                anchors, rows = read_block(anchors.as_py()), read_block(rows.as_py())
                for q, slot, found, scores in pick(anchors, rows):
                    n = len(found)
                    columns = [np.full(n, anchors[0][q]), np.full(n, slot, np.int32), rows[0][found], scores]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "id", "score"])

    found = dealt.join(asked, ["part", "width"]).select("anchors", "rows").mapInArrow(run, "anchor_id long, slot int, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_alike(k: int) -> Pick:
    """The ``k`` rows of an anchor's label that score highest with it."""

    def pick(anchors, rows):
        ids, heads, vectors, norms, angles = rows
        for q, (own, (label,), vector, norm, angle) in enumerate(zip(*anchors)):
            alike = np.flatnonzero((heads[:, 0] == label) & (ids != own))
            least, most = score_bounds(angles[alike], norms[alike], angle, norm)
            if len(alike) > k:
                # k rows score at least this much, so a row that cannot reach it is none of the best
                alike = alike[most >= np.partition(least, len(least) - k)[len(least) - k]]
            scores = inner_products(vectors[alike], vector[None])[:, 0]
            best = top(scores, ids[alike], k)
            yield q, 0, alike[best], scores[best]

    return pick


def within_windows(k: int, low: int, high: int) -> Pick:
    """The ``k`` highest-scoring rows of other labels between ``low`` and ``high`` percent of each positive's score."""

    def pick(anchors, rows):
        ids, heads, vectors, norms, angles = rows
        for q, (own, (label, *of_positives), vector, norm, angle) in enumerate(zip(*anchors)):
            others = np.flatnonzero((heads[:, 0] != label) & (ids != own))
            least, most = score_bounds(angles[others], norms[others], angle, norm)
            wanted = [(slot, low * score, high * score) for slot, score in enumerate(map(int, of_positives), 1)]
            meets = np.zeros(len(others), bool)
            for _, start, end in wanted:
                meets |= (100 * most >= start) & (100 * least <= end)
            others = others[meets]
            scores = inner_products(vectors[others], vector[None])[:, 0]
            for slot, start, end in wanted:
                inside = np.flatnonzero((100 * scores >= start) & (100 * scores <= end))
                best = inside[top(scores[inside], ids[others[inside]], k)]
                yield q, slot, others[best], scores[best]

    return pick


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables have ``id``, ``label`` and ``vector`` (whole numbers; scores are inner products).  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores; for each, the first ``negatives`` rows
    of other labels whose score is ``low`` to ``high`` percent of the positive's are returned, or all if
    fewer.  Higher scores come first, ties by the smaller id.  A positive with a negative score has none.

    Rows with a null id, label or vector take no part, vectors of different lengths do not meet, and other columns are
    ignored.  A repeated row is another candidate with the same id, but rows with the anchor's id never are; an
    anchor given more than once counts once.  A hundred times any score must stay below 2^63.  Empty tables
    give an empty result.
    """
    complete = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    head, vector = F.array(F.col("label").cast("long")).alias("head"), F.col("vector").cast("array<long>").alias("vector")
    rows, anchors = (df.where(complete).select(F.col("id").cast("long").alias("id"), head, vector) for df in (rows, anchors))
    anchors = anchors.groupBy("id").agg(F.max(F.struct("head", "vector")).alias("row")).select("id", "row.*")
    references = reference_directions(rows.unionByName(anchors))
    candidates = cut_lineage(with_angles(rows, references, CANDIDATES_PER_BLOCK))
    alike = search(candidates, with_angles(anchors, references, QUERIES_PER_BLOCK), positives, nearest_alike(positives))
    chosen = cut_lineage(alike.select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    # the scores of an anchor's positives follow its label; -1 stands for a missing one, as no score lies in its window
    ranked = F.sort_array(F.collect_list(F.struct("slot", "positive_score")))
    scores = chosen.groupBy("anchor_id").agg(F.transform(ranked, lambda x: x["positive_score"]).alias("scores"))
    missing = F.array_repeat(F.lit(-1).cast("long"), positives)
    with_scores = anchors.join(scores, anchors.id == scores.anchor_id).select("id", F.slice(F.concat("head", "scores", missing), 1, positives + 1).alias("head"), "vector")
    found = search(candidates, with_angles(with_scores, references, QUERIES_PER_BLOCK, positives + 1), negatives, within_windows(negatives, low, high))
    return found.join(chosen, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
