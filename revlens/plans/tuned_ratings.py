"""Choose the most accurate rating predictor, prove it on later ratings, then score the open requests with it."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.offsets import Dampings, OffsetModel, fit_offsets
from revlens.operators.relational import clean_requests, training_rows
from revlens.plans.rating_jobs import HELD_OUT_FROM
from revlens.session import cut_lineage, new_run_dir
from revlens.sources import sinks, tables

#: The candidates: the mean, businesses or users alone, and both with weak to strong damping.
CANDIDATES: Dampings = [(math.inf, math.inf), (5.0, math.inf), (math.inf, 5.0), *((b, u) for b in (1.0, 3.0, 10.0, 30.0) for u in (3.0, 10.0, 30.0))]
TUNING_SPAN = timedelta(days=365)


def _before(moment: datetime) -> Column:
    return F.col("date") < F.timestamp_seconds(F.lit(int(moment.timestamp())))


def compare_dampings(older: DataFrame, newer: DataFrame, candidates: Dampings) -> DataFrame:
    """``business_damping, user_damping, rmse``: the error on ``newer`` of each candidate fitted on ``older``.

    Errors are null if ``newer`` is empty.
    """
    scored = fit_offsets(older, candidates).predict(newer)
    errors = [F.sqrt(F.avg((F.col("predictions")[i] - F.col("stars")) ** 2)) for i in range(len(candidates))]
    rows = [F.struct(F.lit(b).alias("business_damping"), F.lit(u).alias("user_damping"), e.alias("rmse")) for (b, u), e in zip(candidates, errors)]
    return scored.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def tune_and_score(reviews: DataFrame, requests: DataFrame, split: datetime, out_path: str) -> DataFrame:
    """Choose a predictor, test it on the ratings from ``split`` on, and score ``requests``; returns the tested pairs.

    The choice rests on the ratings before ``split`` alone: candidates learn from all but their last year and are compared on
    that year.  Without ratings on either side of it, the most damped candidate is taken.  The winner learns from everything
    before ``split`` for the test, and from all ratings for the requests.

    The new folder ``out_path`` gets ``comparison`` (error of each candidate), ``held_out`` (``user_id, business_id, n, stars,
    prediction`` of each tested pair), ``error`` (the winner's and the plain mean's), ``model`` and ``predictions``
    (``request_id, user_id, business_id, stars``).
    """
    spark = reviews.sparkSession
    rated = cut_lineage(training_rows(reviews).select("user_id", "business_id", "stars", "date"))
    train, tested = rated.where(_before(split)), rated.where(~_before(split))
    early = _before(split - TUNING_SPAN)
    sinks.write_table(compare_dampings(train.where(early), train.where(~early), CANDIDATES), f"{out_path}/comparison", "error")
    comparison = spark.read.parquet(f"{out_path}/comparison")
    best = comparison.orderBy(F.asc_nulls_last("rmse"), F.desc("business_damping"), F.desc("user_damping")).first()
    chosen = (best.business_damping, best.user_damping)

    model = fit_offsets(train, [chosen])
    pairs = tested.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("stars").alias("stars")
    )
    held_out = model.predict(pairs).select("user_id", "business_id", "n", "stars", F.col("predictions")[0].alias("prediction"))
    sinks.write_table(held_out, f"{out_path}/held_out", "error")
    errors = [F.sqrt(F.avg((F.col("stars") - p) ** 2)).alias(name) for name, p in (("rmse", F.col("predictions")[0]), ("rmse_of_mean", F.lit(model.mean)))]
    sinks.write_table(model.predict(tested).agg(F.count(F.lit(1)).alias("n"), *errors), f"{out_path}/error", "error")

    fit_offsets(rated, [chosen]).save(f"{out_path}/model")
    kept = OffsetModel.load(spark, f"{out_path}/model")
    asked = clean_requests(requests).select("request_id", "user_id", "business_id")
    scores = kept.predict(asked).select("request_id", "user_id", "business_id", F.col("predictions")[0].alias("stars"))
    sinks.write_table(scores, f"{out_path}/predictions", "error")
    return spark.read.parquet(f"{out_path}/held_out")


def tuned_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last year's ratings beside what the tuned predictor made of them; its other results stay in the work folder."""
    reviews, requests = tables.reviews(spark, data_dir), tables.rating_requests(spark, data_dir)
    return tune_and_score(reviews, requests, HELD_OUT_FROM, new_run_dir(spark, "tuned-ratings"))
