"""K-means, hard negatives and text probabilities against plain versions of the same results.

All vectors and texts here are made up for the tests.
"""

import math
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import clustering, hard_negatives, suffix_tree

ODD_VECTORS = [(None, 1, [1] * 6), (900, None, [1] * 6), (901, 1, None), (902, 1, [1, None, 1, 1, 1, 1]), (903, 2, [0] * 6), (904, 2, [5, 5]), (905, 1, [])]


def lloyd(data, centroids, rounds):
    for i in range(rounds + 1):
        distances = ((data[:, None] - centroids[None]) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if i < rounds:
            centroids = np.array([data[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    return own, distances.min(axis=1), centroids


def test_kmeans_equals_plain_rounds(spark):
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.normal(m, 30, (150, 6)) for m in (-200, 0, 250)]).astype(np.int64)
    data = np.concatenate([data, np.repeat(data[:1], 60, axis=0)])
    # two equal centroids tie, and one is too far away to get any vector
    start = np.concatenate([data[:8], data[:1], np.full((1, 6), 90_000)])
    rows = [(i, v) for i, v in enumerate(data.tolist())] + [(None, [1] * 6), (900, None), (901, [1, 2])]
    df = spark.createDataFrame([(*r, 7) for r in rows], "id long, vector array<long>, cluster int").repartition(5)
    own, distances, centroids = lloyd(data, start, 6)
    found = clustering.kmeans(df, start, 6)
    assert sorted(map(tuple, found.rows.collect())) == [(i, c, d) for i, (c, d) in enumerate(zip(own, distances))]
    assert (found.centroids == centroids).all() and (centroids[-1] == 90_000).all()


def test_kmeans_of_nothing_and_with_one_centroid(spark):
    df = spark.createDataFrame([(1, [3, 4]), (1, [3, 4])], "id long, vector array<long>")
    assert clustering.kmeans(df, np.zeros((1, 2)), 0).rows.collect() == [(1, 0, 25), (1, 0, 25)]
    assert clustering.kmeans(df, np.zeros((0, 2)), 3).rows.count() == 0
    assert clustering.kmeans(df.limit(0), np.zeros((1, 2)), 3).rows.count() == 0


def test_remembered_distances_save_full_scans():
    rng = np.random.default_rng(5)
    data = np.concatenate([rng.normal(m, 3, (500, 4)) for m in (0, 1000)]).astype(np.int64)
    history = [np.array([[0] * 4, [900] * 4])]
    bounds = clustering.assign(data, None, history)
    history.append(np.array([[2] * 4, [1000] * 4]))
    again = clustering.assign(data, bounds, history)
    assert (again["far_round"] == 0).all() and (again["own"] == np.repeat([0, 1], 500)).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 4, 300)
    data = (rng.normal(0, 60, (300, 6)) + 80 * np.eye(6)[labels]).astype(np.int64)
    data[200:230] = data[0]
    rows = [(i, int(k), v) for i, (k, v) in enumerate(zip(labels, data.tolist()))]
    df = spark.createDataFrame([(*r, 1.5) for r in rows + ODD_VECTORS], "id long, label int, vector array<long>, score double").repartition(4)
    want = set()
    for a in range(0, 300, 20):
        scores = data @ data[a]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            want |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit, 1)}
    anchors = df.where("id % 20 = 0 and id < 300")
    got = hard_negatives.hard_negatives(df, anchors.union(anchors)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert hard_negatives.hard_negatives(df.limit(0), anchors).count() == hard_negatives.hard_negatives(df, df.limit(0)).count() == 0


def test_score_bounds_hold_the_scores():
    rng = np.random.default_rng(8)
    vectors = rng.integers(-500, 500, (400, 5))
    vectors[:20] = vectors[20] * np.arange(-10, 10)[:, None]
    norms = np.linalg.norm(vectors, axis=1)
    angles = hard_negatives.angles_to(rng.normal(size=(3, 5)), vectors, norms)
    for i in range(0, 400, 10):
        least, most = hard_negatives.score_bounds(angles, norms, angles[i], norms[i])
        scores = vectors @ vectors[i]
        assert (least <= scores).all() and (scores <= most).all()


TEXTS = ["the cat  sat", "The cat sat", "", None, "a\x0bcat", "été 漢字   x", "the cat sat on the mat " * 40, "zebra"]


def probability(text, training, depth=suffix_tree.DEPTH):
    """log10 probability of a text, from counts of whole strings and one context after another."""
    marked = [suffix_tree.END * depth + suffix_tree.sequences([suffix_tree.words_of(t)], 1)[0].astype(np.uint8).tobytes() for t in training]
    follow = {n: {} for n in range(depth + 1)}
    for t in marked:
        for i in range(depth, len(t)):
            for n in range(depth + 1):
                follow[n].setdefault(t[i - n : i], Counter())[t[i]] += 1

    @cache
    def state(context):
        """The chance of each byte after a context."""
        after, shorter = follow[len(context)].get(context, Counter()), state(context[1:]) if context else lambda byte: 1 / 256
        weight = suffix_tree.SMOOTHING * len(after)

        def own(byte):
            return (after[byte] + weight * shorter(byte)) / (after.total() + weight)

        gain = sum(n * math.log(own(b) / shorter(b)) for b, n in after.items())
        return own if after and (gain > suffix_tree.LEAST_GAIN * len(after) or not context) else shorter

    t = suffix_tree.END * depth + suffix_tree.sequences([suffix_tree.words_of(text)], 1)[0].astype(np.uint8).tobytes()
    return sum(math.log10(state(t[i - depth : i])(t[i])) for i in range(depth, len(t)))


def test_text_scores_equal_a_plain_model(spark):
    rows = [(i, t.encode() if t is not None else None, i != 7) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text binary, train boolean, sequence int").withColumn("text", F.col("text").cast("string"))
    training = [t for _, t, learns in rows if learns]
    counts = Counter(w for t in training for w in suffix_tree.words_of(t))
    total = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    got = {r.doc_id: r for r in suffix_tree.text_scores(df, F.col("train")).collect()}
    assert len(got) == len(TEXTS)
    for i, t, learns in rows:
        words = suffix_tree.words_of(t)
        assert (got[i].learns, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (learns, len(words), sum(w in counts for w in words), counts.total())
        assert math.isclose(got[i].base_score, sum(math.log10(counts[w] + 0.5) - total for w in words))
        assert math.isclose(got[i].score, probability(t, training))


def test_byte_probabilities_add_up(spark):
    texts = [suffix_tree.words_of(t.encode()) for t in ("abab", "abba ab", "ba")]
    codes = np.concatenate([suffix_tree.sequences(texts, 3)[0]])
    counts = Counter(codes.tolist())
    # every byte after a context that occurs, so that all its chances are there
    rows = [(context << 8 | byte, counts[context << 8 | byte]) for context in {c >> 8 for c in counts} for byte in range(256)]
    p = suffix_tree.byte_probabilities(spark.createDataFrame(rows, "sequence long, count long"), 3)
    sums = [r.total for r in p.groupBy(F.shiftright("sequence", 8)).agg(F.sum("p").alias("total")).collect()]
    assert len(sums) == len({c >> 8 for c in counts}) and np.allclose(sums, 1)


def test_text_scores_without_texts_or_training(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    got = suffix_tree.text_scores(df, F.lit(None).cast("boolean")).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3, 3] and {r.n_known for r in got} == {0}
    assert math.isclose(min(r.score for r in got), 4 * math.log10(1 / 256))
    assert suffix_tree.text_scores(df.limit(0), F.lit(True)).count() == 0
