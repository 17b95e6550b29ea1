"""Approximate aggregates: distinct counts by HyperLogLog++, length quantiles by
Greenwald-Khanna summaries, and heavy-hitter listings.  All of them merge
per-task partial states, so no raw values are gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import char_length
from revlens.operators.relational import listings_by_state
from revlens.sources import tables

DISTINCT_RSD = 0.01  # relative standard deviation of the HyperLogLog++ estimate
QUANTILE_ACCURACY = 10_000  # rank error at most 1 / accuracy of the row count
QUANTILES = [0.5, 0.9, 0.99]
HEAVY_SHARE = 0.01  # a heavy listing holds at least this share of the rows


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-null user ids."""
    r = tables.reviews(spark, data_dir)
    return r.agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("n"))


def approx_distinct_users_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per normalised state."""
    r = tables.reviews(spark, data_dir).select("business_id", "user_id").where(F.col("user_id").isNotNull())
    l = listings_by_state(tables.businesses(spark, data_dir))
    return r.join(l, "business_id").groupBy("state").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("n_users")
    )


def approx_top_businesses(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Businesses holding at least ``share`` of the reviews rows, with their counts.

    Per-business counts are combined map-side, so the shuffle carries one row per
    business per task; the threshold is a single-row total joined to them.
    """
    r = tables.reviews(spark, data_dir).select("business_id").where(F.col("business_id").isNotNull())
    counts = r.groupBy("business_id").agg(F.count(F.lit(1)).cast("long").alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))  # one row
        .where(F.col("n") >= F.col("_total") * share)
        .select("business_id", "n")
    )


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length in code points."""
    r = tables.reviews(spark, data_dir).where(F.col("text").isNotNull())
    qs = r.agg(
        F.percentile_approx(char_length("text"), QUANTILES, QUANTILE_ACCURACY).alias("_v")
    )
    return (
        qs.where(F.col("_v").isNotNull())
        .select(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_v").alias("length")).alias("_z"))
        .select(F.explode("_z").alias("_r"))
        .select(F.col("_r.q").cast("double").alias("q"), F.col("_r.length").cast("long").alias("length"))
    )
