"""Batch jobs over the raw review feed: validation with a quarantine, and the
merge of feed events into the current reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.plans.cleaning import latest_versions
from revlens.session import cut_lineage
from revlens.sources import change_log
from revlens.sources import feed as fd
from revlens.sources import sinks, tables
from revlens.sources.tables import REVIEW_COLUMNS, REVIEWS_SCHEMA


def ingest_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid review events of the feed, typed; one row per valid line (repeats kept)."""
    return fd.review_events(fd.classify_feed(tables.review_feed(spark, data_dir)))


def review_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are neither valid review events nor valid deletes, with a reason."""
    return fd.rejects(fd.classify_feed(tables.review_feed(spark, data_dir)))


def write_feed_ingest(spark: SparkSession, data_dir: str, events_path: str, quarantine_path: str) -> None:
    """Write valid review events to one table and rejects (with reasons) to a quarantine.

    The feed is classified once and checkpointed, so both outputs come from the
    same parse; a bad line never fails the run.
    """
    classified = cut_lineage(fd.classify_feed(tables.review_feed(spark, data_dir)))
    sinks.write_table(fd.review_events(classified), events_path)
    sinks.write_table(fd.rejects(classified), quarantine_path)


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Current rows after the change events, later ``feed_seq`` winning per review_id.

    Base rows rank below every event; per review_id a single grouped ``max`` over
    ``(order, row)`` picks the winner, and ids whose winner is a delete drop out.
    """
    base = current.select(
        F.lit(-1).cast("long").alias("_seq"), F.lit(False).alias("_del"), *REVIEW_COLUMNS
    )
    events = changes.select(F.col("feed_seq").alias("_seq"), F.col("deleted").alias("_del"), *REVIEW_COLUMNS)
    rest = [c for c in REVIEW_COLUMNS if c != "review_id"]
    best = base.unionByName(events).groupBy("review_id").agg(F.max(F.struct("_seq", "_del", *rest)).alias("_w"))
    return best.where(~F.col("_w._del")).select("review_id", *[F.col(f"_w.{c}").alias(c) for c in rest])


def upsert_reviews_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews after applying the valid feed events in feed_seq order."""
    current = latest_versions(tables.reviews(spark, data_dir))
    changes = fd.change_events(fd.classify_feed(tables.review_feed(spark, data_dir)))
    return apply_changes(current, changes)


#: The reviews table as a change log: rows before the feed have version -1.
MERGED_SCHEMA = T.StructType([*REVIEWS_SCHEMA.fields, T.StructField("feed_seq", T.LongType())])


def write_base(reviews: DataFrame, table_path: str) -> None:
    """The rows of the reviews table before any delivery: the latest version of each review."""
    change_log.write(latest_versions(reviews).withColumn("feed_seq", F.lit(-1).cast("long")), table_path, -1)


def merge_feed(reviews: DataFrame, feed: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge one delivery of feed lines into the reviews table at ``table_path``: updates, inserts and deletes.

    Deliveries are numbered from 0, and the first one also writes the table's first rows, made of ``reviews``.  Applying
    a delivery again changes nothing.
    """
    if batch_id == 0:
        write_base(reviews, table_path)
    changes = fd.change_events(fd.classify_feed(feed)).withColumnRenamed("deleted", "removed")
    change_log.write(changes, table_path, batch_id)


def merged_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """The reviews table after all deliveries, later ``feed_seq`` winning."""
    return change_log.newest(spark, table_path, MERGED_SCHEMA, ["review_id"], "feed_seq").select(*REVIEW_COLUMNS)


def merge_feed_into_table(spark: SparkSession, data_dir: str, table_path: str, batch_id: int = 0) -> DataFrame:
    """Merge the feed in ``data_dir`` into the reviews table at ``table_path`` as delivery ``batch_id``; returns the table."""
    merge_feed(tables.reviews(spark, data_dir), tables.review_feed(spark, data_dir), table_path, batch_id)
    return merged_reviews(spark, table_path)
