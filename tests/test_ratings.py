import math
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from revlens.plans import rating_jobs as rj

RATINGS = {
    "u1": {"a": 3, "b": 2, "c": 1},
    "u2": {"a": 4, "b": 3, "c": 2, "d": 5},
    "u3": {"a": 1, "b": 3, "c": 5, "d": 1},
    "u4": {"a": 2, "b": 2, "d": 4},
    "u5": {"a": 5, "b": 5, "c": 4},
}
REQUESTS = [(1, "u1", "d"), (2, "u5", "d"), (3, "u9", "a"), (4, "u1", "z"), (5, "u1", "d")]


@pytest.fixture()
def train(spark):
    rows = [(u, b, float(r)) for u, m in RATINGS.items() for b, r in m.items()]
    return spark.createDataFrame(rows, "user_id string, business_id string, stars double")


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame(REQUESTS, "request_id long, user_id string, business_id string")


def _by_id(df):
    return {r.request_id: r.stars for r in df.collect()}


def test_pearson_symmetric_and_bounded(spark, sf_mid):
    w = rj.user_pearson_similarity(spark, sf_mid)
    rows = {(r.user_id, r.other_user_id): r.weight for r in w.collect()}
    assert rows and all(-1 - 1e-9 <= v <= 1 + 1e-9 for v in rows.values())
    for (u, v), x in rows.items():
        if (v, u) in rows:
            assert rows[(v, u)] == pytest.approx(x, abs=1e-9)


def test_dense_codes_sort_as_text(spark):
    df = spark.createDataFrame([("9",), ("10",), ("9",), ("a",), (None,)], "user_id string")
    from revlens.operators.ranking import dense_codes

    assert [(r.user_id, r.code) for r in dense_codes(df, "user_id").orderBy("code").collect()] == [
        ("10", 0), ("9", 1), ("a", 2)
    ]


def test_prediction_errors_by_hand(spark):
    rows = [
        ("u1", "a", 4.0, 0), ("u1", "b", 2.0, 0), ("u2", "a", 5.0, 0),
        # held out: u1's mean is 3, and only u1 has a weight above 0 among a's raters; u9 is unknown
        ("u1", "a", 5.0, 100), ("u9", "a", 3.6, 200),
    ]
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars double, t long")
    reviews = df.withColumn("date", F.timestamp_seconds("t")).drop("t")
    split = datetime.fromtimestamp(100, timezone.utc)
    row = rj.prediction_errors(reviews, split).first()
    assert (row.n_train, row.n_held_out, row.n_cold) == (3, 2, 1)
    assert row.rmse_user_mean == pytest.approx(math.sqrt(4 / 2))
    assert row.rmse_user_cf == pytest.approx(math.sqrt((1 + 0.36) / 2))
    assert row.rmse_als >= 0
    nothing_old = rj.prediction_errors(reviews, datetime.fromtimestamp(0, timezone.utc)).first()
    assert (nothing_old.n_train, nothing_old.n_cold) == (0, 5)
    assert rj.prediction_errors(reviews, datetime.fromtimestamp(999, timezone.utc)).first().rmse_als is None


def _block_rows(stars):
    """Users with these stars (nan: not rated), who all ask for the first and the last business."""
    rated = [np.flatnonzero(~np.isnan(row)) for row in stars]
    columns = {
        "user_id": pa.array(range(len(stars))),
        "mean": pa.array(np.nanmean(stars, axis=1)),
        "businesses": pa.array([r.tolist() for r in rated], pa.list_(pa.int32())),
        "stars": pa.array([row[r].tolist() for row, r in zip(stars, rated)], pa.list_(pa.float64())),
        "wanted": pa.array([[0, stars.shape[1] - 1]] * len(stars), pa.list_(pa.int32())),
    }
    return pa.table(columns)
