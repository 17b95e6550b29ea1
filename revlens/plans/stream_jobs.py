"""Streaming versions of the review jobs, run over the tables in ``data_dir``.

Each job streams the files of the table, as many to a batch as their size allows, keeps its
checkpoint and outputs in a fresh folder under the session's checkpoint
directory, runs until every available row is processed, and returns the final
result.  The ``revlens.streaming.jobs.run_*`` functions take explicit folders
for long-running use, where a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import new_run_dir
from revlens.sources import tables
from revlens.streaming import jobs


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream path for one table file (stream sources take folders or globs)."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def review_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed events appended to a table as the feed streams in; rejects quarantined."""
    return jobs.run_feed_ingest(spark, stream_source(data_dir, "review_feed"), new_run_dir(spark, "feed-ingest"), files_per_batch=None)


def review_feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events merged into the current reviews table as the feed streams in."""
    return jobs.run_feed_upsert(
        spark, tables.reviews(spark, data_dir), stream_source(data_dir, "review_feed"), new_run_dir(spark, "feed-upsert"), files_per_batch=None
    )


def review_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-metric review profile kept current while reviews stream in."""
    return jobs.run_review_profile(spark, stream_source(data_dir, "reviews"), new_run_dir(spark, "profile"), files_per_batch=None)


def state_average_stars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """State averages kept current while reviews stream in against the listings."""
    return jobs.run_state_averages(
        spark, stream_source(data_dir, "reviews"), tables.businesses(spark, data_dir), new_run_dir(spark, "states"), files_per_batch=None
    )


def top_businesses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-reviewed businesses kept current while reviews stream in."""
    return jobs.run_top_businesses(spark, stream_source(data_dir, "reviews"), new_run_dir(spark, "top-businesses"), files_per_batch=None)


def user_mean_stars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean stars in a serving table kept current while reviews stream in."""
    return jobs.run_user_means(spark, stream_source(data_dir, "reviews"), new_run_dir(spark, "user-means"), files_per_batch=None)


def daily_review_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per UTC day of writing, late rows included, while reviews stream in."""
    return jobs.run_daily_counts(spark, stream_source(data_dir, "reviews"), new_run_dir(spark, "daily"), files_per_batch=None)


def user_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user, built from single events as they stream in, late ones included."""
    return jobs.run_user_visits(spark, stream_source(data_dir, "events"), new_run_dir(spark, "visits"), files_per_batch=None)


def quickly_removed_reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews removed by the feed within a year of being written, matched while both stream in."""
    return jobs.run_quick_removals(
        spark, stream_source(data_dir, "reviews"), stream_source(data_dir, "review_feed"), new_run_dir(spark, "removals"), files_per_batch=None
    )


def rating_drop_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose ratings of one month fell a full star below all earlier ones, kept current while reviews stream in."""
    return jobs.run_rating_drop_alerts(spark, stream_source(data_dir, "reviews"), new_run_dir(spark, "rating-drops"), files_per_batch=None)


DAILY_REVIEW_COUNTS_STREAM_SQL = """
SELECT CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS n, avg(stars) AS mean_stars FROM reviews GROUP BY 1
"""

USER_VISITS_STREAM_SQL = """
WITH steps AS (SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS new_visit
               FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
visits AS (SELECT *, sum(CASE WHEN new_visit THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM steps)
SELECT user_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS n_events FROM visits GROUP BY user_id, visit
"""

RATING_DROP_ALERTS_STREAM_SQL = """
WITH months AS (SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n, sum(stars) AS total
                FROM reviews WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY ALL)
SELECT a.business_id, a.month, a.n, a.total / a.n AS stars, sum(b.total) / sum(b.n) AS earlier_stars
FROM months a JOIN months b ON a.business_id = b.business_id AND b.month < a.month
WHERE a.n >= 3 GROUP BY a.business_id, a.month, a.n, a.total
HAVING sum(b.n) >= 3 AND sum(b.total) / sum(b.n) - a.total / a.n >= 1 - 1e-9
"""
