"""Declared schemas of the review-site tables and their parquet readers.

Every reader passes an explicit schema so that a job never depends on schema
inference, and so that only the columns a plan selects are read from the files
(Catalyst prunes the declared schema down to the referenced columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
)

BUSINESSES_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField("categories", T.StringType()),
    ]
)

REVIEWERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("member_since", T.TimestampType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("elite", T.ArrayType(T.IntegerType())),
    ]
)

REVIEW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
    ]
)

#: Single events of users on the site; only the columns that jobs read.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
    ]
)

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "reviewers": REVIEWERS_SCHEMA,
    "review_feed": REVIEW_FEED_SCHEMA,
    "rating_requests": RATING_REQUESTS_SCHEMA,
}

REVIEW_COLUMNS = [f.name for f in REVIEWS_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the review-site tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviewers")


def review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_feed")


def rating_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_requests")
