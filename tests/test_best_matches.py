import numpy as np
import pytest

from revlens.operators import best_matches


@pytest.mark.parametrize("per_block", [250_000, 60])
def test_best_unrated_equal_all_pairs(spark, per_block, monkeypatch):
    monkeypatch.setattr(best_matches, "BUSINESSES_PER_BLOCK", per_block)
    monkeypatch.setattr(best_matches, "GROUPS_PER_CORE", 0)  # all users in one group, which is then halved
    rng = np.random.default_rng(8)
    # small whole numbers: many scores tie, many businesses are equal, and one user has no direction
    users, businesses = rng.integers(-2, 4, (150, 3)), rng.integers(-2, 4, (200, 3))
    users[0], businesses[50:90] = 0, businesses[50]
    rated = [rng.choice(200, 195 if u == 7 else rng.integers(1, 30), replace=False).tolist() for u in range(150)]
    asking = spark.createDataFrame([(u, v, r) for u, (v, r) in enumerate(zip(users.tolist(), rated))], "id int, features array<int>, rated array<int>")
    held = spark.createDataFrame(list(enumerate(businesses.tolist())), "id int, features array<int>")
    scores = users @ businesses.T
    want = []
    for u in range(150):
        unrated = sorted(set(range(200)) - set(rated[u]), key=lambda b: (-scores[u, b], b))
        want += [(u, rank, b, float(scores[u, b])) for rank, b in enumerate(unrated[:10], 1)]
    cast = [df.withColumn("features", df.features.cast("array<float>")) for df in (asking, held)]
    assert sorted(map(tuple, best_matches.best_unrated(*cast, 10).collect())) == want


def test_few_pairs_are_scored():
    rng = np.random.default_rng(9)
    users, businesses = rng.normal(size=(4_000, 4)) + 2, rng.normal(size=(3_000, 4))
    users /= np.linalg.norm(users, axis=1, keepdims=True)
    groups = list(best_matches.narrowed(users, np.arange(4_000), businesses, np.arange(3_000), 11))
    assert sorted(np.concatenate([u for u, _ in groups])) == list(range(4_000))
    assert sum(len(u) * len(b) for u, b in groups) < 4_000 * 3_000 / 10
