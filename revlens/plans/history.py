"""Reviews along time: versions in force, bursts, streaks, yearly figures and what a feed changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import normalize_state, trim_ws
from revlens.operators.relational import listings
from revlens.operators.timelines import as_of, close_in_time, with_runs
from revlens.plans.cleaning import latest_versions
from revlens.plans.feed_jobs import apply_changes
from revlens.sources import feed as fd
from revlens.sources import tables
from revlens.sources.tables import REVIEW_COLUMNS


def events_with_old_version(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Each feed event with the date and stars of the exported version that was in force when it arrived."""
    events = changes.select("feed_seq", "review_id", F.when(F.col("deleted"), "delete").otherwise("review").alias("kind"), F.col("stars").alias("new_stars"), "received_at")
    joined = as_of(events, reviews, "review_id", "received_at", [F.col("date"), F.col("stars")], {"date": "old_date", "stars": "old_stars"})
    return joined.drop("received_at")


def feed_events_with_old_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feed event changes: the exported review version in force at its arrival, if any."""
    changes = fd.change_events(fd.classify_feed(tables.review_feed(spark, data_dir)), "received_at")
    return events_with_old_version(tables.reviews(spark, data_dir), changes)


def bursts(reviews: DataFrame) -> DataFrame:
    """Reviews of one listing that different users wrote within an hour of each other.

    ``reviews`` has one row per review.  A result row tells how many reviews are close to it, and by how many users.
    """
    written = reviews.where("user_id is not null and business_id is not null").select("review_id", "business_id", "user_id", "date")
    return close_in_time(written, "business_id", "user_id", "date").withColumnRenamed("n_actors", "n_users")


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts among the current reviews, as a sign of campaigns."""
    return bursts(latest_versions(tables.reviews(spark, data_dir)))


REVIEW_BURSTS_SQL = """
WITH current_reviews AS (
    SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST,
        useful DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) = 1)
SELECT a.review_id, a.business_id, a.user_id, a.date, count(*) AS n_close, count(DISTINCT b.user_id) AS n_users
FROM current_reviews a JOIN current_reviews b ON a.business_id = b.business_id AND a.user_id <> b.user_id
    AND b.date BETWEEN a.date - INTERVAL 1 HOUR AND a.date + INTERVAL 1 HOUR
GROUP BY ALL
"""

MONDAY = "1969-12-29"  # weeks are counted from the Monday before 1970


def longest_streaks(reviews: DataFrame) -> DataFrame:
    """For each user, the longest run of weeks (from Monday, in UTC) with a review in each; of equal ones the earliest."""
    day = F.floor(F.unix_micros("date") / F.lit(86_400_000_000)).cast("int")
    weeks = reviews.where("user_id is not null and date is not null").select("user_id", F.floor((day + 3) / 7).cast("int").alias("week")).distinct()
    runs = with_runs(weeks, ["user_id"], "week", "week", F.col("week") > F.col("_reached") + 1, "run")
    streaks = runs.groupBy("user_id", "run").agg(F.count(F.lit(1)).cast("int").alias("weeks"), F.min("week").alias("first"))
    best = streaks.groupBy("user_id").agg(F.max(F.struct("weeks", (-F.col("first")).alias("back"))).alias("best"))
    first = F.date_add(F.lit(MONDAY).cast("date"), -7 * F.col("best.back"))
    return best.select("user_id", "best.weeks", first.alias("first_week"), F.date_add(first, 7 * (F.col("best.weeks") - 1)).alias("last_week"))


def longest_review_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest run of consecutive weeks with at least one review."""
    return longest_streaks(tables.reviews(spark, data_dir))


LONGEST_REVIEW_STREAKS_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM reviews WHERE user_id IS NOT NULL),
runs AS (SELECT *, week - CAST(7 * row_number() OVER (PARTITION BY user_id ORDER BY week) AS INTEGER) AS run FROM weeks),
streaks AS (SELECT user_id, CAST(count(*) AS INTEGER) AS weeks, min(week) AS first_week, max(week) AS last_week FROM runs GROUP BY user_id, run)
SELECT * FROM streaks QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY weeks DESC, first_week) = 1
"""


def yearly_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews, distinct users and mean stars by state, city and year, with subtotals; null stands for all.

    Rows are first summed for each user, so that a total counts a user once without handling single reviews again.
    """
    city = F.nullif(trim_ws("city"), F.lit(""))
    places = listings(businesses).select("business_id", normalize_state("state").alias("state"), city.alias("city")).dropna()
    day = F.date_from_unix_date(F.floor(F.unix_micros("date") / F.lit(86_400_000_000)).cast("int"))
    per_user = (
        reviews.select("business_id", "user_id", F.year(day).alias("year"), "stars")
        .join(places, "business_id")
        .groupBy("state", "city", "year", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"), F.count("stars").alias("rated"))
    )
    levels = [["state", "city", "year"], ["state", "city"], ["state", "year"], ["state"], ["year"], []]
    sets = [[F.col(c) for c in [*level, "user_id"]] for level in levels]
    sums = [F.sum(c).alias(c) for c in ("n", "total", "rated")]
    # the grouping's number tells a subtotal from a group whose own value is null
    users = per_user.groupingSets(sets, "state", "city", "year", "user_id").agg(F.grouping_id().alias("level"), *sums)
    stars = F.when(F.sum("rated") > 0, F.sum("total") / F.sum("rated"))
    grouped = users.groupBy("level", "state", "city", "year").agg(F.sum("n").alias("n_reviews"), F.count("user_id").alias("n_users"), stars.alias("stars"))
    return grouped.drop("level")


def stars_by_place_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review figures by state, city and year, with all subtotals and the grand total."""
    return yearly_stars(tables.reviews(spark, data_dir), tables.businesses(spark, data_dir))


STARS_BY_PLACE_AND_YEAR_SQL = """
WITH places AS (SELECT DISTINCT business_id, upper(trim(state)) AS state, trim(city) AS city FROM businesses WHERE trim(state) <> '' AND trim(city) <> ''),
placed AS (SELECT state, city, CAST(year(date) AS INTEGER) AS year, user_id, stars FROM reviews JOIN places USING (business_id))
SELECT state, city, year, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(stars) AS stars FROM placed
GROUP BY GROUPING SETS ((state, city, year), (state, city), (state, year), (state), (year), ()) HAVING count(*) > 0
"""


def compare_snapshots(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key``, ``change`` and ``changed_columns`` of every row that two snapshots do not share.

    Both have one row per ``key``.  Two nulls are equal.
    """
    old, new = (df.select(key, F.struct(*columns).alias(name)) for df, name in ((before, "old"), (after, "new")))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changed = F.when(F.col("change") == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    compared = old.join(new, key, "full").withColumn("change", change).withColumn("changed_columns", changed)
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).select(key, "change", "changed_columns")


def feed_effects(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Reviews that the feed added, removed or changed, with the number of rows exported for each.

    Only reviews that the feed names can change, so no others are compared.
    """
    named = changes.select("review_id").distinct()
    exported = reviews.join(named, "review_id", "left_semi")
    before = latest_versions(exported)
    found = compare_snapshots(before, apply_changes(before, changes), "review_id", [c for c in REVIEW_COLUMNS if c != "review_id"])
    counts = exported.groupBy("review_id").agg(F.count(F.lit(1)).alias("n_exported"))
    return found.join(counts, "review_id", "left").na.fill(0, ["n_exported"])


def reviews_changed_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the feed changes in the current reviews, and in which columns."""
    return feed_effects(tables.reviews(spark, data_dir), fd.change_events(fd.classify_feed(tables.review_feed(spark, data_dir))))
