"""Rating jobs: id dictionaries, rating vectors, Pearson weights and predictions
for the requested (user, business) pairs.

Training rows are reviews with user, business and stars present (repeats and
edits all count); requests are the clean rating requests.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import recommend as rec
from revlens.operators.neighbours import neighbour_weights
from revlens.operators.ranking import dense_codes
from revlens.operators.relational import clean_requests, training_rows
from revlens.session import cut_lineage, new_run_dir
from revlens.sources import sinks, tables

COLD_DEFAULT_MEAN = 3.6  # prediction for unknown ids in the user-mean predictor
COLD_DEFAULT = 3.0  # prediction for unknown ids in the CF and factor-model predictors
RECOMMENDATIONS = 10  # businesses recommended to each user
HELD_OUT_FROM = datetime(2026, 1, 1, tzinfo=timezone.utc)  # ratings from here on test the predictors


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(tables.reviews(spark, data_dir)).select("user_id", "business_id", "stars")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_requests(tables.rating_requests(spark, data_dir)).select("request_id", "user_id", "business_id")


def user_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based codes for the training user ids, in ascending binary order."""
    return dense_codes(_train(spark, data_dir), "user_id")


def business_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based codes for the training business ids, in ascending binary order."""
    return dense_codes(_train(spark, data_dir), "business_id")


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings keyed by dense user and business codes."""
    t = _train(spark, data_dir)
    return rec.encode_ratings(t, dense_codes(t, "user_id"), dense_codes(t, "business_id"))


def rating_vectors_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, a map from business to the greatest stars given."""
    return rec.rating_vectors(_train(spark, data_dir), "user_id", "business_id")


def rating_vectors_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, a map from user to the greatest stars given."""
    return rec.rating_vectors(_train(spark, data_dir), "business_id", "user_id")


def user_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weights between each requesting user and every other rater of the
    requested business (pairs with at least one co-rated business)."""
    t = _train(spark, data_dir)
    known = rec.flag_known(_requests(spark, data_dir), t).where(F.col("user_known") & F.col("business_known"))
    return neighbour_weights(rec.pair_ratings(t), known)


def predict_ratings_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request scored as the user's mean stars, or 3.6 for unknown ids."""
    return rec.predict_user_mean(_train(spark, data_dir), _requests(spark, data_dir), COLD_DEFAULT_MEAN)


def predict_ratings_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request scored by user-based collaborative filtering; 3.0 for unknown ids."""
    return rec.predict_user_cf(_train(spark, data_dir), _requests(spark, data_dir), 0.0, COLD_DEFAULT)


def predict_ratings_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request scored from the user's own ratings of businesses that are rated alike; 3.0 for unknown ids."""
    return rec.predict_item_cf(_train(spark, data_dir), _requests(spark, data_dir), COLD_DEFAULT)


def similar_taste_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users whose ratings of the same businesses rise and fall together (cosine of at least 0.8)."""
    return rec.similar_tastes(rec.pair_ratings(_train(spark, data_dir)), 0.8)


def predict_ratings_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request scored by a rank-4 factor model; 3.0 for unknown ids.

    The fitted model and its id dictionaries stay under the work folder; the scores come from what was saved.
    """
    path = save_factor_model(spark, data_dir)
    return rec.predict_factor_model(rec.FactorModel.load(spark, path), _requests(spark, data_dir), COLD_DEFAULT)


def save_factor_model(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Fit the rank-4 factor model, save it with its id dictionaries and return the folder."""
    path = path or new_run_dir(spark, "factor-model")
    rec.fit_factor_model(_train(spark, data_dir)).save(path)
    return path


def als_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rank-4 factor model, save it with its id dictionaries under the work
    folder, and return the factor vectors of every user and business."""
    return rec.FactorModel.load(spark, save_factor_model(spark, data_dir)).factors()


def recommend_businesses_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user with a rating, the ten unrated businesses that the saved factor model scores highest."""
    model = rec.FactorModel.load(spark, save_factor_model(spark, data_dir))
    return rec.recommend_unrated(model, _train(spark, data_dir), RECOMMENDATIONS)


def predict_ratings_user_cf_cutoff(
    spark: SparkSession, data_dir: str, cutoffs: tuple[float, ...] = (0.5, 2.5)
) -> DataFrame:
    """Each request scored by collaborative filtering once per ``cutoff``, from neighbours whose Pearson
    weight lies above it.  A weight never exceeds 1, so a higher cutoff leaves the user's mean."""
    return rec.predict_user_cf_by_cutoff(_train(spark, data_dir), _requests(spark, data_dir), list(cutoffs), COLD_DEFAULT)


def write_predictions_by_cutoff(predictions: DataFrame, cutoffs: tuple[float, ...], out_path: str) -> None:
    """One folder ``cutoff=<value>`` of predictions for each cutoff."""
    for cutoff in cutoffs:
        write_predictions(predictions.where(F.col("cutoff") == cutoff), f"{out_path}/cutoff={cutoff}")


def prediction_errors(reviews: DataFrame, split: datetime) -> DataFrame:
    """One row with the root mean squared error of the three predictors on the ratings from ``split`` on.

    They learn from the ratings before it only.  Held-out ratings of unknown users or businesses count too,
    with the predictors' defaults.  Errors are null if nothing is held out.
    """
    named = training_rows(reviews).select("user_id", "business_id", "stars", "date")
    # every predictor shuffles the ids many times, so they become short codes first
    users, businesses = (dense_codes(named, c, f"_{c}") for c in ("user_id", "business_id"))
    coded = named.join(users, "user_id").join(businesses, "business_id")
    rated = cut_lineage(
        coded.select(F.col("_user_id").alias("user_id"), F.col("_business_id").alias("business_id"), "stars", "date", F.monotonically_increasing_id().alias("request_id"))
    )
    old = F.col("date") < F.timestamp_seconds(F.lit(int(split.timestamp())))
    train, held_out = rated.where(old).select("user_id", "business_id", "stars"), rated.where(~old)
    requests = held_out.select("request_id", "user_id", "business_id")
    if train.isEmpty():
        by_factors = requests.withColumn("stars", F.lit(COLD_DEFAULT))
    else:
        by_factors = rec.predict_factor_model(rec.fit_factor_model(train), requests, COLD_DEFAULT)
    predictions = {
        "rmse_user_mean": rec.predict_user_mean(train, requests, COLD_DEFAULT_MEAN),
        "rmse_user_cf": rec.predict_user_cf(train, requests, 0.0, COLD_DEFAULT),
        "rmse_als": by_factors,
    }
    scored = reduce(
        DataFrame.union,
        [p.select("request_id", F.lit(name).alias("_name"), F.col("stars").alias("_predicted")) for name, p in predictions.items()],
    )
    squared = (F.col("_predicted") - F.col("stars")) ** 2
    errors = scored.join(held_out.select("request_id", "stars"), "request_id").agg(
        *[F.sqrt(F.avg(F.when(F.col("_name") == name, squared))).alias(name) for name in predictions]
    )
    cold = ~(F.col("user_known") & F.col("business_known"))
    sizes = rec.flag_known(requests, train).agg(F.count("*").alias("n_held_out"), F.count_if(cold).alias("n_cold"))
    n_train = train.agg(F.count("*").alias("n_train"))
    return n_train.crossJoin(sizes).crossJoin(errors)  # one row each


def held_out_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the three predictors on the last year of ratings, learnt from the years before."""
    return prediction_errors(tables.reviews(spark, data_dir), HELD_OUT_FROM)


def write_predictions(predictions: DataFrame, out_path: str) -> None:
    """CSV with header user_id, business_id, stars, in request order."""
    sinks.write_csv(predictions, out_path, order_by=["request_id"], columns=["user_id", "business_id", "stars"])


_TRAIN_SQL = "SELECT user_id, business_id, stars FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL"
_REQ_SQL = (
    "SELECT request_id, user_id, business_id FROM rating_requests WHERE user_id IS NOT NULL AND business_id IS NOT NULL "
    "AND NOT (user_id = 'user_id' AND business_id = 'business_id')"
)

USER_ID_DICTIONARY_SQL = f"""
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT user_id FROM ({_TRAIN_SQL}))
"""
BUSINESS_ID_DICTIONARY_SQL = f"""
SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT business_id FROM ({_TRAIN_SQL}))
"""
ENCODED_RATINGS_SQL = f"""
SELECT u.code AS user_code, b.code AS business_code, t.stars FROM ({_TRAIN_SQL}) t
JOIN ({USER_ID_DICTIONARY_SQL}) u ON u.user_id = t.user_id JOIN ({BUSINESS_ID_DICTIONARY_SQL}) b ON b.business_id = t.business_id
"""
RATING_VECTORS_BY_USER_SQL = f"""
SELECT user_id, map_from_entries(list((business_id, r))) AS ratings, CAST(count(*) AS INTEGER) AS n
FROM (SELECT user_id, business_id, max(stars) AS r FROM ({_TRAIN_SQL}) GROUP BY 1, 2) GROUP BY user_id
"""
RATING_VECTORS_BY_BUSINESS_SQL = f"""
SELECT business_id, map_from_entries(list((user_id, r))) AS ratings, CAST(count(*) AS INTEGER) AS n
FROM (SELECT user_id, business_id, max(stars) AS r FROM ({_TRAIN_SQL}) GROUP BY 1, 2) GROUP BY business_id
"""

_KNOWN_REQ_SQL = f"""
SELECT q.* FROM ({_REQ_SQL}) q
WHERE q.user_id IN (SELECT user_id FROM ({_TRAIN_SQL})) AND q.business_id IN (SELECT business_id FROM ({_TRAIN_SQL}))
"""
_PAIR_R_SQL = f"SELECT user_id, business_id, max(stars) AS r FROM ({_TRAIN_SQL}) GROUP BY 1, 2"


def _pearson_sql(include_self: bool) -> str:
    cond = "" if include_self else "AND p.other <> p.u"
    return f"""
WITH r AS ({_PAIR_R_SQL}),
p AS (SELECT DISTINCT q.user_id AS u, r.user_id AS other FROM ({_KNOWN_REQ_SQL}) q JOIN r ON r.business_id = q.business_id),
m AS (SELECT p.u, p.other, count(*) AS n, sum(a.r) AS sx, sum(b.r) AS sy, sum(a.r * a.r) AS sxx, sum(b.r * b.r) AS syy,
             sum(a.r * b.r) AS sxy
      FROM p JOIN r a ON a.user_id = p.u JOIN r b ON b.user_id = p.other AND b.business_id = a.business_id
      WHERE true {cond} GROUP BY 1, 2)
SELECT u AS user_id, other AS other_user_id, CAST(n AS BIGINT) AS n_common,
       CASE WHEN n * sxy - sx * sy = 0 THEN 0.0
            ELSE (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END AS weight
FROM m
"""


USER_PEARSON_SIMILARITY_SQL = _pearson_sql(include_self=False)

PREDICT_RATINGS_USER_MEAN_SQL = f"""
WITH t AS ({_TRAIN_SQL}), mu AS (SELECT user_id, avg(stars) AS mean FROM t GROUP BY user_id)
SELECT q.request_id, q.user_id, q.business_id,
       CASE WHEN q.user_id IN (SELECT user_id FROM t) AND q.business_id IN (SELECT business_id FROM t)
            THEN least(5.0, greatest(1.0, mu.mean)) ELSE 3.6 END AS stars
FROM ({_REQ_SQL}) q LEFT JOIN mu ON mu.user_id = q.user_id
"""


def _user_cf_sql(cutoff: float) -> str:
    return f"""
WITH t AS ({_TRAIN_SQL}), mu AS (SELECT user_id, avg(stars) AS mean FROM t GROUP BY user_id),
r AS ({_PAIR_R_SQL}), w AS ({_pearson_sql(include_self=True)}),
k AS (SELECT DISTINCT user_id, business_id FROM ({_KNOWN_REQ_SQL})),
nb AS (SELECT k.user_id, k.business_id, sum(w.weight * (r.r - mv.mean)) AS num, sum(w.weight) AS den
       FROM k JOIN r ON r.business_id = k.business_id
       JOIN w ON w.user_id = k.user_id AND w.other_user_id = r.user_id AND w.weight > {cutoff}
       JOIN mu mv ON mv.user_id = r.user_id GROUP BY 1, 2),
s AS (SELECT k.user_id, k.business_id,
             least(5.0, greatest(1.0, CASE WHEN nb.den > 0 THEN mu.mean + nb.num / nb.den ELSE mu.mean END)) AS p
      FROM k JOIN mu ON mu.user_id = k.user_id LEFT JOIN nb ON nb.user_id = k.user_id AND nb.business_id = k.business_id)
SELECT q.request_id, q.user_id, q.business_id, coalesce(s.p, 3.0) AS stars
FROM ({_REQ_SQL}) q LEFT JOIN s ON s.user_id = q.user_id AND s.business_id = q.business_id
"""


PREDICT_RATINGS_USER_CF_SQL = _user_cf_sql(0)
PREDICT_RATINGS_USER_CF_CUTOFF_SQL = " UNION ALL ".join(
    f"SELECT request_id, CAST({c} AS DOUBLE) AS cutoff, user_id, business_id, stars FROM ({_user_cf_sql(c)})" for c in (0.5, 2.5)
)

# the user-based statement with users and businesses in each other's place
_TURNED = PREDICT_RATINGS_USER_CF_SQL.replace("user_id", "@").replace("business_id", "user_id").replace("@", "business_id")
PREDICT_RATINGS_ITEM_CF_SQL = f"SELECT request_id, user_id, business_id, stars FROM ({_TURNED})"

SIMILAR_TASTE_USERS_SQL = """
WITH r AS (SELECT user_id, business_id, max(stars) AS r FROM reviews
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL GROUP BY ALL),
x AS (SELECT user_id, business_id, r - avg(r) OVER (PARTITION BY user_id) AS x FROM r),
n AS (SELECT user_id, sqrt(sum(x * x)) AS size FROM x GROUP BY user_id HAVING sum(x * x) > 1e-9)
SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(*) AS n_common, sum(a.x * b.x) / (m.size * n.size) AS similarity
FROM x a JOIN x b ON a.business_id = b.business_id AND a.user_id < b.user_id JOIN n m ON m.user_id = a.user_id JOIN n ON n.user_id = b.user_id
GROUP BY a.user_id, b.user_id, m.size, n.size HAVING sum(a.x * b.x) / (m.size * n.size) >= 0.8 - 1e-12
"""
