"""Nightly refresh of place scores: merge the feed, combine duplicate listings, rate each real place once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import trim_ws
from revlens.plans.feed_jobs import merge_feed, merged_reviews
from revlens.session import new_run_dir
from revlens.sources import feed as fd
from revlens.sources import sinks, tables

SAME_PLACE = ["name", "address", "city"]


def listing_places(businesses: DataFrame) -> DataFrame:
    """``business_id, place_id``: the place of each distinct listing.

    Listings are one place when name, address and city are all present and equal but for case and outer white
    space.  Any other listing is a place of its own.  A place is named by its smallest ``business_id``.
    """
    complete = F.lit(True)
    for c in SAME_PLACE:
        complete = complete & F.col(c).isNotNull()
    described = businesses.dropDuplicates(["business_id"]).select(
        "business_id", F.when(complete, F.struct(*[F.lower(trim_ws(c)).alias(c) for c in SAME_PLACE])).alias("_place")
    )
    shared = described.where(F.col("_place").isNotNull())
    names = shared.groupBy("_place").agg(F.min("business_id").alias("place_id"))
    alone = described.where(F.col("_place").isNull()).select("business_id", F.col("business_id").alias("place_id"))
    return shared.join(names, "_place").select("business_id", "place_id").union(alone)


def place_scores(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``place_id, n_listings, n_reviews, n_users, stars, last_date``: one row per place, also without reviews.

    Reviews of unknown listings are left out.  Nulls count neither as users nor as stars.  Reviews are first
    summed up per listing and user, so those of the busiest place meet as few rows.
    """
    places = listing_places(businesses)
    by_listing = reviews.groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("sum"), F.count("stars").alias("rated"), F.max("date").alias("last")
    )
    by_user = by_listing.join(places, "business_id").groupBy("place_id", "user_id").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.sum("rated").alias("rated"), F.max("last").alias("last")
    )
    figures = by_user.groupBy("place_id").agg(
        F.sum("n").alias("n_reviews"), F.count("user_id").alias("n_users"), F.try_divide(F.sum("sum"), F.sum("rated")).alias("stars"), F.max("last").alias("last_date")
    )
    listings = places.groupBy("place_id").agg(F.count(F.lit(1)).alias("n_listings"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_reviews", "n_users")]
    return listings.join(figures, "place_id", "left").select("place_id", "n_listings", *counts, "stars", "last_date")


def refresh_places(reviews: DataFrame, feed: DataFrame, businesses: DataFrame, out_path: str, batch_id: int = 0) -> DataFrame:
    """Apply one delivery of the feed and publish new scores; returns them.

    Under ``out_path`` lie ``reviews``, the merged table; ``quarantine``, the delivery's invalid lines with their reasons; and
    ``scores``.  The last two have one folder ``batch_id=N`` per delivery.  Deliveries are numbered from 0, and one that
    is applied again writes the same rows, so a failed run can simply be repeated.
    """
    spark = reviews.sparkSession
    merge_feed(reviews, feed, f"{out_path}/reviews", batch_id)
    sinks.write_table(fd.rejects(fd.classify_feed(feed)), f"{out_path}/quarantine/batch_id={batch_id}")
    scores = f"{out_path}/scores/batch_id={batch_id}"
    sinks.write_table(place_scores(merged_reviews(spark, f"{out_path}/reviews"), businesses), scores)
    return spark.read.parquet(scores)


def merged_place_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of all places after the feed, from a refresh that keeps its tables in a new folder of the work folder."""
    inputs = (table(spark, data_dir) for table in (tables.reviews, tables.review_feed, tables.businesses))
    return refresh_places(*inputs, new_run_dir(spark, "places"))
