"""Cleaning and data-quality jobs: de-duplicated tables, defect counts, orphans,
and the rating requests that can be scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import normalize_state, trim_ws
from revlens.operators.relational import (
    clean_requests,
    listings,
    review_edges,
    training_rows,
    with_flag_in,
)
from revlens.sources import sinks, tables
from revlens.sources.tables import REVIEW_COLUMNS

#: So many review ids are broadcast at most, about 50 MB.
BROADCAST_IDS = 1_000_000

# ---------------------------------------------------------------- listings


def clean_listings(businesses: DataFrame) -> DataFrame:
    """One row per listing: state normalised, name trimmed, categories as a sorted
    list of distinct trimmed labels (empty list when missing)."""
    labels = F.filter(F.transform(F.split("categories", ","), lambda x: trim_ws(x)), lambda x: x != "")
    categories = F.when(F.col("categories").isNull(), F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_distinct(labels))
    )
    return listings(businesses).select(
        "business_id",
        trim_ws("name").alias("name"),
        "address",
        "city",
        normalize_state("state").alias("state"),
        "postal_code",
        "latitude",
        "longitude",
        "stars",
        "review_count",
        "is_open",
        categories.alias("categories"),
    )


def clean_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table with repeats removed, state normalised and categories split."""
    return clean_listings(tables.businesses(spark, data_dir))


def write_clean_businesses(spark: SparkSession, data_dir: str, out_path: str) -> None:
    sinks.write_table(clean_businesses(spark, data_dir), out_path)


CLEAN_BUSINESSES_SQL = """
SELECT business_id, trim(any_value(name)) AS name, any_value(address) AS address, any_value(city) AS city,
       nullif(upper(trim(any_value(state))), '') AS state, any_value(postal_code) AS postal_code,
       any_value(latitude) AS latitude, any_value(longitude) AS longitude, any_value(stars) AS stars,
       any_value(review_count) AS review_count, any_value(is_open) AS is_open,
       coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(any_value(categories), ','),
                lambda x: trim(x)), lambda x: x <> ''))), []) AS categories
FROM businesses GROUP BY business_id
"""

# ---------------------------------------------------------------- reviews


def latest_versions(reviews: DataFrame) -> DataFrame:
    """One row per review_id: the version with the latest date; ties go to higher
    stars, then greater useful, then greater text (nulls lowest).

    Most reviews have one version.  A count over the ids alone finds the repeated ones, and only their
    rows are grouped.  While these ids are few enough to broadcast, no other review's text is shuffled.
    """
    repeated = reviews.groupBy(F.col("review_id").alias("_id")).count().where("count > 1").select("_id")
    if repeated.count() <= BROADCAST_IDS:
        repeated = F.broadcast(repeated)
    same = F.col("review_id").eqNullSafe(F.col("_id"))
    once = reviews.join(repeated, same, "left_anti").select(*REVIEW_COLUMNS)
    # A struct's leading fields decide its order, nulls lowest.
    order_fields = ["date", "stars", "useful", "text"]
    rest = [c for c in REVIEW_COLUMNS if c not in order_fields and c != "review_id"]
    best = F.max(F.struct(*order_fields, *rest)).alias("_v")
    latest = reviews.join(repeated, same, "left_semi").groupBy("review_id").agg(best)
    return once.union(latest.select(*["review_id" if c == "review_id" else f"_v.{c}" for c in REVIEW_COLUMNS]))


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest exported version of each review."""
    return latest_versions(tables.reviews(spark, data_dir))


def write_current_reviews(spark: SparkSession, data_dir: str, out_path: str) -> None:
    sinks.write_table(current_reviews(spark, data_dir), out_path)


CURRENT_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST,
    useful DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST,
    funny DESC NULLS LAST, cool DESC NULLS LAST) = 1
"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose business id names no listing (repeats stay repeated)."""
    r = tables.reviews(spark, data_dir).where(F.col("business_id").isNotNull())
    known = tables.businesses(spark, data_dir).select("business_id")
    return r.join(known, "business_id", "left_anti").select(*REVIEW_COLUMNS)


ORPHAN_REVIEWS_SQL = """
SELECT * FROM reviews r
WHERE r.business_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
"""


def distinct_user_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, business) edges of the review graph."""
    return review_edges(tables.reviews(spark, data_dir))


DISTINCT_USER_BUSINESS_PAIRS_SQL = """
SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

QUALITY_CHECKS = [
    "null_user_id",
    "null_business_id",
    "null_stars",
    "bad_stars",
    "null_text",
    "empty_text",
    "repeated_row",
    "repeated_review_id",
    "unknown_business",
    "unknown_user",
]


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of defective reviews rows, one row per check (always ten rows)."""
    reviews = tables.reviews(spark, data_dir)
    # the text turns into two flags and a digest of its row here, and never enters a shuffle
    row = F.struct(F.unix_micros("date").alias("date"), *[c for c in REVIEW_COLUMNS if c != "date"])
    r = reviews.select(
        "review_id", "user_id", "business_id", "stars",
        F.col("text").isNull().alias("_no_text"),
        (trim_ws("text") == "").alias("_empty_text"),
    )
    flagged = with_flag_in(r, "business_id", tables.businesses(spark, data_dir), "business_id", "_biz_known")
    flagged = with_flag_in(flagged, "user_id", tables.reviewers(spark, data_dir), "user_id", "_user_known")
    stars = F.col("stars")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("business_id").isNull()).alias("null_business_id"),
        F.count_if(stars.isNull()).alias("null_stars"),
        F.count_if((stars < 1) | (stars > 5) | (stars * 2 != F.floor(stars * 2))).alias("bad_stars"),
        F.count_if("_no_text").alias("null_text"),
        F.count_if("_empty_text").alias("empty_text"),
        F.count_distinct("review_id").alias("_ids"),
        F.count_if(F.col("business_id").isNotNull() & ~F.col("_biz_known")).alias("unknown_business"),
        F.count_if(F.col("user_id").isNotNull() & ~F.col("_user_known")).alias("unknown_user"),
    )
    distinct_rows = reviews.agg(F.count_distinct(F.sha2(F.to_json(row), 256)).alias("_distinct_rows"))
    both = counts.crossJoin(distinct_rows)  # two single-row aggregates
    values = {
        **{c: F.col(c) for c in QUALITY_CHECKS if c not in ("repeated_row", "repeated_review_id")},
        "repeated_row": F.col("_rows") - F.col("_distinct_rows"),
        "repeated_review_id": F.col("_rows") - F.col("_ids"),
    }
    report = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), values[c].cast("long").alias("rows")) for c in QUALITY_CHECKS])
    )
    return both.select(report.alias("_r")).select("_r.check", "_r.rows")


REVIEW_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         count(*) FILTER (WHERE business_id IS NULL) AS null_business_id,
         count(*) FILTER (WHERE stars IS NULL) AS null_stars,
         count(*) FILTER (WHERE stars < 1 OR stars > 5 OR stars * 2 <> floor(stars * 2)) AS bad_stars,
         count(*) FILTER (WHERE text IS NULL) AS null_text,
         count(*) FILTER (WHERE regexp_matches(text, '^\\s*$')) AS empty_text,
         count(DISTINCT review_id) AS ids,
         count(*) FILTER (WHERE business_id IS NOT NULL
                          AND business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL))
           AS unknown_business,
         count(*) FILTER (WHERE user_id IS NOT NULL
                          AND user_id NOT IN (SELECT user_id FROM reviewers WHERE user_id IS NOT NULL))
           AS unknown_user
  FROM reviews),
 d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM reviews))
SELECT check_name AS "check", CAST(n AS BIGINT) AS rows FROM (
  SELECT 'null_user_id' AS check_name, null_user_id AS n FROM c UNION ALL
  SELECT 'null_business_id', null_business_id FROM c UNION ALL
  SELECT 'null_stars', null_stars FROM c UNION ALL
  SELECT 'bad_stars', bad_stars FROM c UNION ALL
  SELECT 'null_text', null_text FROM c UNION ALL
  SELECT 'empty_text', empty_text FROM c UNION ALL
  SELECT 'repeated_row', total - distinct_rows FROM c, d UNION ALL
  SELECT 'repeated_review_id', total - ids FROM c UNION ALL
  SELECT 'unknown_business', unknown_business FROM c UNION ALL
  SELECT 'unknown_user', unknown_user FROM c)
"""

# ---------------------------------------------------------------- rating requests


def clean_rating_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with both ids present, stray header lines removed; ids kept as stored."""
    return clean_requests(tables.rating_requests(spark, data_dir)).select("request_id", "user_id", "business_id")


CLEAN_RATING_REQUESTS_SQL = """
SELECT request_id, user_id, business_id FROM rating_requests
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND NOT (user_id = 'user_id' AND business_id = 'business_id')
"""


def request_known_flags(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clean requests with ``user_known`` / ``business_known``: whether the id has a
    training rating (exact comparison)."""
    train = training_rows(reviews).select("user_id", "business_id")
    flagged = with_flag_in(clean_requests(requests), "user_id", train, "user_id", "user_known")
    return with_flag_in(flagged, "business_id", train, "business_id", "business_known")


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clean request: whether its user and business have training ratings."""
    flags = request_known_flags(tables.rating_requests(spark, data_dir), tables.reviews(spark, data_dir))
    return flags.select(
        "request_id", "user_known", "business_known", (~(F.col("user_known") & F.col("business_known"))).alias("cold")
    )


_REQUEST_FLAGS_SQL = """
SELECT q.request_id,
       q.user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
                     AND stars IS NOT NULL) AS user_known,
       q.business_id IN (SELECT business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
                         AND stars IS NOT NULL) AS business_known
FROM rating_requests q
WHERE q.user_id IS NOT NULL AND q.business_id IS NOT NULL AND NOT (q.user_id = 'user_id' AND q.business_id = 'business_id')
"""

COLD_START_REQUESTS_SQL = f"""
SELECT request_id, user_known, business_known, NOT (user_known AND business_known) AS cold FROM ({_REQUEST_FLAGS_SQL})
"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean requests counted by whether user and business have training ratings;
    always the four combinations."""
    flags = request_known_flags(tables.rating_requests(spark, data_dir), tables.reviews(spark, data_dir))
    u, b = F.col("user_known"), F.col("business_known")
    combos = [(True, True), (True, False), (False, True), (False, False)]
    counts = flags.agg(
        *[
            F.count_if((u == F.lit(uk)) & (b == F.lit(bk))).alias(f"c{i}")
            for i, (uk, bk) in enumerate(combos)
        ]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(uk).alias("user_known"), F.lit(bk).alias("business_known"), F.col(f"c{i}").cast("long").alias("n")
                )
                for i, (uk, bk) in enumerate(combos)
            ]
        )
    )
    return counts.select(rows.alias("_r")).select("_r.user_known", "_r.business_known", "_r.n")


REQUEST_COVERAGE_SQL = f"""
WITH f AS ({_REQUEST_FLAGS_SQL}),
     g AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS t(uk, bk))
SELECT g.uk AS user_known, g.bk AS business_known,
       CAST((SELECT count(*) FROM f WHERE f.user_known = g.uk AND f.business_known = g.bk) AS BIGINT) AS n
FROM g
"""
