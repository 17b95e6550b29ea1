"""The businesses that a factor model scores highest for each user, without scoring every pair.

Users are halved until those left together point nearly the same way.  A business is dropped for all of them as soon as
enough others are certain to score higher.  What remains is scored in full, so the results are those of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUSINESSES_PER_BLOCK = 250_000
RATINGS_PER_GROUP = 1_000_000
GROUPS_PER_CORE = 2
USERS_TOGETHER = 32


def _vectors(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)


def _contenders(directions: np.ndarray, vectors: np.ndarray, need: int) -> np.ndarray:
    """Which vectors can be among the ``need`` best of any of the directions."""
    if len(vectors) <= need:
        return np.arange(len(vectors))
    low, high = directions.min(axis=0), directions.max(axis=0)
    # the small addition covers the rounding of single precision
    middle, reach = vectors @ ((low + high) / 2), np.abs(vectors) @ ((high - low) / 2 + 1e-5)
    return np.flatnonzero(middle + reach >= np.partition(middle - reach, -need)[-need])


def narrowed(directions: np.ndarray, users: np.ndarray, vectors: np.ndarray, businesses: np.ndarray, need: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``users`` in small groups, each with all ``businesses`` that can be among the ``need`` best of one of them."""
    todo = [(users, businesses)]
    while todo:
        users, businesses = todo.pop()
        near = directions[users]
        businesses = businesses[_contenders(near, vectors[businesses], need)]
        if len(users) <= USERS_TOGETHER:
            yield users, businesses
            continue
        half = len(users) // 2
        order = np.argpartition(near[:, np.ptp(near, axis=0).argmax()], half)
        todo += [(users[order[:half]], businesses), (users[order[half:]], businesses)]


def _best(users: pa.Table, businesses: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of users and of the ``k`` best businesses that each has not rated, and the scores."""
    businesses = businesses.sort_by("id")
    codes, copies, vectors = businesses["id"].to_numpy(), businesses["copy"].to_numpy(), _vectors(businesses)
    factors = _vectors(users)
    length = np.linalg.norm(factors, axis=1, keepdims=True)
    directions = factors / np.where(length > 0, length, 1)  # the length of a user's vector does not change the order
    n_rated = pc.list_value_length(users["rated"]).to_numpy()
    rated = np.repeat(np.arange(len(users)), n_rated) << 32 | pc.list_flatten(users["rated"]).to_numpy()
    # rated businesses may be the best ones, so users who rated many need more; those with similar numbers go together
    classes, found = np.ceil(np.log2(n_rated) / 2).astype(int), []
    for c in np.unique(classes):
        need = k + 4 ** int(c)
        for some, among in narrowed(directions, np.flatnonzero(classes == c), vectors, np.flatnonzero(copies <= need), need):
            # single precision summed in one order, as the model predicts: equal vectors have equal scores
            scores = sum(np.multiply.outer(x, y) for x, y in zip(factors[some].T, vectors[among].T))
            least = np.partition(scores, -min(need, len(among)), axis=1)[:, -min(need, len(among))]
            row, column = np.nonzero(scores >= least[:, None])
            found.append((some[row], among[column], scores[row, column]))
    user, business, score = map(np.concatenate, zip(*found))
    new = ~np.isin(user << 32 | codes[business], rated)
    user, business, score = user[new], business[new], score[new]
    order = np.lexsort((business, -score, user))
    of_user = user[order]
    first = order[np.arange(len(order)) - np.searchsorted(of_user, of_user) < k]
    return users["id"].to_numpy()[user[first]], codes[business[first]], score[first].astype(float)


def _best_of_cell(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        rows = pa.Table.from_batches(held)
        is_business = pc.is_null(rows["rated"])
        users, businesses = rows.filter(pc.invert(is_business)), rows.filter(is_business)
        if len(users) and len(businesses):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _best(users, businesses, k)], ["user_code", "business_code", "score"])

    return best


def best_unrated(users: DataFrame, businesses: DataFrame, k: int) -> DataFrame:
    """``user_code, rank, business_code, score``: for each user the ``k`` businesses with the greatest inner products that are
    not among those ``rated``, or all if there are fewer; ties by code.

    ``users`` holds ``id, features, rated`` with at least one rated code each, ``businesses`` holds ``id, features``.
    Groups of users meet blocks of businesses, one pair of them in a task.
    """
    n_ratings = users.agg(F.sum(F.size("rated"))).first()[0] or 0
    groups = max(GROUPS_PER_CORE * users.sparkSession.sparkContext.defaultParallelism, -(-n_ratings // RATINGS_PER_GROUP))
    blocks = max(1, -(-businesses.count() // BUSINESSES_PER_BLOCK))

    def one_of(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each_of(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # businesses with the same few ratings have equal vectors, of which only the first can be among the best
    copy = F.row_number().over(Window.partitionBy("features").orderBy("id"))
    held = businesses.select("id", "features", F.lit(None).cast("array<int>").alias("rated"), copy.alias("copy"), one_of(blocks).alias("_block"))
    asking = users.select("id", "features", "rated", F.lit(0).alias("copy"), one_of(groups).alias("_group"))
    dealt = held.select("*", each_of(groups).alias("_group")).unionByName(asking.select("*", each_of(blocks).alias("_block")))
    cells = dealt.repartitionById(groups * blocks, F.col("_group") * blocks + F.col("_block"))
    best = cells.select("id", "features", "rated", "copy").mapInArrow(_best_of_cell(k), "user_code int, business_code int, score double")
    rank = F.row_number().over(Window.partitionBy("user_code").orderBy(F.desc("score"), "business_code"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("user_code", "rank", "business_code", "score")
