"""The index behind the approximate search: busy buckets, few candidates, and how its work grows."""

import numpy as np

from revlens.llm import approximate_search as search


def table(spark, vectors, first=0):
    rows = [(first + i, v.tolist()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id long, vector array<double>")


def test_busy_buckets_in_parts_lose_nothing(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([np.tile(rng.normal(size=8), (400, 1)), rng.normal(size=(800, 8))])
    df = table(spark, vectors).repartition(6).cache()
    queries = df.where("id % 40 = 0")
    whole = sorted(map(tuple, search.cosine_neighbours(df, queries, 3).collect()))
    monkeypatch.setattr(search, "PART_ROWS", 50)
    assert sorted(map(tuple, search.cosine_neighbours(df, queries, 3).collect())) == whole
    # copies tie, so the smallest other ids are nearest
    assert [r[2] for r in whole if r[0] == 0] == [1, 2, 3] and [r[2] for r in whole if r[0] == 40] == [0, 1, 2]


def test_queries_without_enough_vectors_under_their_axes_get_all(spark):
    df = table(spark, np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]))
    got = search.cosine_neighbours(df, df, 5).collect()
    assert sorted((r.query_id, r["rank"]) for r in got) == [(q, k) for q in range(4) for k in (1, 2, 3)]


def test_queries_try_fewer_axes_as_the_table_grows(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(20_000, 16))
    queries = table(spark, rng.normal(size=(100, 16)), first=1_000_000)
    few, many = (search.axes_needed(table(spark, vectors[:n]), queries, 5, 4, 0.95) for n in (300, 20_000))
    assert many < few
