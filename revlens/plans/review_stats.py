"""Counts, rankings and per-key summaries over the reviews table.

Every job reads ``reviews`` (and where needed ``reviewers``) from ``data_dir``
and returns a lazy DataFrame.  The ``*_SQL`` constants state the same result in
plain SQL over tables named ``reviews``, ``businesses``, ``reviewers`` ...; the
test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import char_length
from revlens.operators.relational import (
    count_by_key,
    count_distinct_values,
    count_where,
    mean_by_key,
    top_k_by_count,
    training_rows,
)
from revlens.sources import tables

# ---------------------------------------------------------------- scalar counts


def count_useful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that at least one person voted useful (``useful > 0``)."""
    return count_where(tables.reviews(spark, data_dir), F.col("useful") > 0)


COUNT_USEFUL_REVIEWS_SQL = "SELECT CAST(count(*) FILTER (WHERE useful > 0) AS BIGINT) AS n FROM reviews"


def count_five_star_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews rated above four stars, so 4.5 counts as five-star."""
    return count_where(tables.reviews(spark, data_dir), F.col("stars") > 4.0)


COUNT_FIVE_STAR_REVIEWS_SQL = "SELECT CAST(count(*) FILTER (WHERE stars > 4.0) AS BIGINT) AS n FROM reviews"


def distinct_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null user ids, compared exactly."""
    return count_distinct_values(tables.reviews(spark, data_dir), "user_id")


DISTINCT_USER_COUNT_SQL = "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n FROM reviews"


def distinct_business_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null business ids in reviews, listed or not."""
    return count_distinct_values(tables.reviews(spark, data_dir), "business_id")


DISTINCT_BUSINESS_COUNT_SQL = "SELECT CAST(count(DISTINCT business_id) AS BIGINT) AS n FROM reviews"


def longest_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest review text in Unicode code points; 0 when there is no text."""
    r = tables.reviews(spark, data_dir)
    return r.agg(F.coalesce(F.max(char_length("text")), F.lit(0)).cast("long").alias("n_characters"))


LONGEST_REVIEW_LENGTH_SQL = (
    "SELECT CAST(coalesce(max(length(text)), 0) AS BIGINT) AS n_characters FROM reviews"
)

# ---------------------------------------------------------------- per-key counts


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews rows per user (repeats and edits all count)."""
    return count_by_key(tables.reviews(spark, data_dir), "user_id")


REVIEWS_PER_USER_SQL = (
    "SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id"
)


def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews rows per business (repeats and edits all count)."""
    return count_by_key(tables.reviews(spark, data_dir), "business_id")


REVIEWS_PER_BUSINESS_SQL = (
    "SELECT business_id, CAST(count(*) AS BIGINT) AS n FROM reviews "
    "WHERE business_id IS NOT NULL GROUP BY business_id"
)


def top_users_by_reviews(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with most reviews rows; ties settled by user id."""
    return top_k_by_count(tables.reviews(spark, data_dir), "user_id", k)


TOP_USERS_BY_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 20
"""


def top_businesses_by_reviews(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` businesses with most reviews rows; ties settled by business id."""
    return top_k_by_count(tables.reviews(spark, data_dir), "business_id", k)


TOP_BUSINESSES_BY_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, business_id) AS INTEGER) AS rank, business_id, n
FROM (SELECT business_id, CAST(count(*) AS BIGINT) AS n FROM reviews WHERE business_id IS NOT NULL
      GROUP BY business_id)
QUALIFY rank <= 20
"""


def user_mean_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars and rated rows per user; a repeated rating counts each time."""
    m = mean_by_key(tables.reviews(spark, data_dir), "user_id", "stars", "stars", "n")
    return m.select("user_id", "stars", "n")


USER_MEAN_STARS_SQL = """
SELECT user_id, avg(stars) AS stars, CAST(count(*) AS BIGINT) AS n
FROM reviews WHERE user_id IS NOT NULL AND stars IS NOT NULL GROUP BY user_id
"""

# ---------------------------------------------------------------- summaries


def business_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: rows, distinct reviewers, mean stars, useful votes, first/last date."""
    r = tables.reviews(spark, data_dir).where(F.col("business_id").isNotNull())
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        F.count_distinct("user_id").cast("long").alias("n_users"),
        F.avg("stars").alias("stars"),
        F.coalesce(F.sum("useful"), F.lit(0)).cast("long").alias("useful"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


BUSINESS_REVIEW_SUMMARY_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       avg(stars) AS stars, CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful,
       min(date) AS first_date, max(date) AS last_date
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: rows, distinct businesses, mean stars, first/last date, and the
    account's self-reported review count (null for closed accounts)."""
    r = tables.reviews(spark, data_dir).where(F.col("user_id").isNotNull())
    activity = r.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        F.count_distinct("business_id").cast("long").alias("n_businesses"),
        F.avg("stars").alias("stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    declared = tables.reviewers(spark, data_dir).select(
        "user_id", F.col("review_count").alias("declared_count")
    )
    return activity.join(declared, "user_id", "left").select(
        "user_id", "n_reviews", "n_businesses", "stars", "first_date", "last_date", "declared_count"
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT a.user_id, a.n_reviews, a.n_businesses, a.stars, a.first_date, a.last_date,
       r.review_count AS declared_count
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews,
             CAST(count(DISTINCT business_id) AS BIGINT) AS n_businesses, avg(stars) AS stars,
             min(date) AS first_date, max(date) AS last_date
      FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id) a
LEFT JOIN reviewers r ON r.user_id = a.user_id
"""


def repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, business) pairs rated more than once, with the spread of ratings."""
    t = training_rows(tables.reviews(spark, data_dir))
    return (
        t.groupBy("user_id", "business_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
            F.count_distinct("review_id").cast("long").alias("n_review_ids"),
        )
        .where(F.col("n") >= 2)
    )


REPEAT_RATINGS_SQL = """
SELECT user_id, business_id, CAST(count(*) AS BIGINT) AS n, min(stars) AS min_stars, max(stars) AS max_stars,
       CAST(count(DISTINCT review_id) AS BIGINT) AS n_review_ids
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
GROUP BY user_id, business_id HAVING count(*) >= 2
"""


def reviewer_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose self-reported review count differs from their distinct review ids."""
    actual = (
        tables.reviews(spark, data_dir)
        .select("user_id", "review_id")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("review_id").cast("long").alias("actual"))
    )
    accounts = tables.reviewers(spark, data_dir).select("user_id", "review_count")
    joined = accounts.join(actual, "user_id", "left").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0).cast("long"))
    )
    return joined.where(~F.col("review_count").eqNullSafe(F.col("actual"))).select(
        "user_id", "review_count", "actual", (F.col("review_count") - F.col("actual")).alias("diff")
    )


REVIEWER_COUNT_DRIFT_SQL = """
SELECT a.user_id, a.review_count, coalesce(c.actual, 0) AS actual, a.review_count - coalesce(c.actual, 0) AS diff
FROM reviewers a
LEFT JOIN (SELECT user_id, CAST(count(DISTINCT review_id) AS BIGINT) AS actual FROM reviews
           WHERE user_id IS NOT NULL GROUP BY user_id) c ON c.user_id = a.user_id
WHERE a.review_count IS DISTINCT FROM coalesce(c.actual, 0)
"""

# ---------------------------------------------------------------- the profile report


def review_profile(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The seven-metric profile of a reviews DataFrame, as one row.

    Plan shape: one aggregate over ``useful, stars, text`` for the scalar counts,
    and two grouped counts per id column: for its distinct count and for its top-k.
    The counts combine inside each task before they are shuffled.
    Only single-row aggregates are combined at the end.
    """
    scalars = reviews.agg(
        F.count_if(F.col("useful") > 0).cast("long").alias("n_review_useful"),
        F.count_if(F.col("stars") > 4.0).cast("long").alias("n_review_5_star"),
        F.coalesce(F.max(char_length("text")), F.lit(0)).cast("long").alias("n_characters"),
    )

    def id_summary(key: str, n_name: str, list_name: str) -> DataFrame:
        counts = count_by_key(reviews, key, "n")
        n_ids = counts.agg(F.count(F.lit(1)).cast("long").alias(n_name))
        top = top_k_by_count(reviews, key, k, "n")
        top_list = top.agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct("rank", key, "n"))),
                lambda s: F.struct(s[key].alias(key), s["n"].alias("n")),
            ).alias(list_name)
        )
        return n_ids.crossJoin(top_list)  # one row each

    users = id_summary("user_id", "n_user", "top20_user")
    businesses = id_summary("business_id", "n_business", "top20_business")
    return scalars.crossJoin(users).crossJoin(businesses).select(
        "n_review_useful",
        "n_review_5_star",
        "n_characters",
        "n_user",
        "top20_user",
        "n_business",
        "top20_business",
    )


def review_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of all reviews (useful and five-star counts, longest text,
    distinct users and businesses, and the twenty most-reviewed of each)."""
    return review_profile(tables.reviews(spark, data_dir))


REVIEW_PROFILE_REPORT_SQL = """
WITH u AS (SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id),
     b AS (SELECT business_id, CAST(count(*) AS BIGINT) AS n FROM reviews WHERE business_id IS NOT NULL
           GROUP BY business_id),
     tu AS (SELECT * FROM u ORDER BY n DESC, user_id LIMIT 20),
     tb AS (SELECT * FROM b ORDER BY n DESC, business_id LIMIT 20)
SELECT (SELECT CAST(count(*) FILTER (WHERE useful > 0) AS BIGINT) FROM reviews) AS n_review_useful,
       (SELECT CAST(count(*) FILTER (WHERE stars > 4.0) AS BIGINT) FROM reviews) AS n_review_5_star,
       (SELECT CAST(coalesce(max(length(text)), 0) AS BIGINT) FROM reviews) AS n_characters,
       (SELECT CAST(count(*) AS BIGINT) FROM u) AS n_user,
       (SELECT coalesce(list({'user_id': user_id, 'n': n} ORDER BY n DESC, user_id), []) FROM tu) AS top20_user,
       (SELECT CAST(count(*) AS BIGINT) FROM b) AS n_business,
       (SELECT coalesce(list({'business_id': business_id, 'n': n} ORDER BY n DESC, business_id), []) FROM tb)
           AS top20_business
"""
