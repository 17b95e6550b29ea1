"""Review metrics by the state of the reviewed listing.

Reviews are joined to listings on ``business_id``.  The listing side is first
reduced to one row per ``business_id`` (repeated listing rows are copies), so a
matched review yields exactly one joined row.  The listing table is small next to
reviews; Catalyst broadcasts it when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides on
``business_id``, where adaptive execution splits the busiest listing's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.relational import count_by_key, listings, listings_by_state, top_k, top_k_per_group
from revlens.sources import sinks, tables

_NORM_STATE_SQL = "nullif(upper(regexp_replace(state, '^[\\s]+|[\\s]+$', '', 'g')), '')"
LISTINGS_NORMALIZED_SQL = f"""
SELECT business_id, any_value({_NORM_STATE_SQL}) AS state FROM businesses GROUP BY business_id
"""


def reviews_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review joined to the state of its listing, state exactly as stored."""
    r = tables.reviews(spark, data_dir).select("review_id", "user_id", "business_id", "stars")
    l = listings(tables.businesses(spark, data_dir).select("business_id", "state"))
    return r.join(l, "business_id", "inner").select("review_id", "user_id", "business_id", "stars", "state")


REVIEWS_WITH_STATE_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, l.state
FROM reviews r JOIN (SELECT business_id, any_value(state) AS state FROM businesses GROUP BY business_id) l
  ON r.business_id = l.business_id
"""


def state_averages(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean review stars per state as stored, every review weighing the same,
    with its rank (stars descending, then state)."""
    r = reviews.select("business_id", "stars").where(F.col("stars").isNotNull())
    l = listings_by_state(businesses, normalized=False)
    per_state = r.join(l, "business_id").groupBy("state").agg(F.avg("stars").alias("stars"))
    # One row per state: the ranking window runs over a handful of aggregated rows.
    rank = F.row_number().over(Window.orderBy(F.desc("stars"), F.asc("state")))
    return per_state.select("state", "stars", rank.cast("int").alias("rank"))


def state_average_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review stars per state, ranked from best to worst."""
    return state_averages(tables.reviews(spark, data_dir), tables.businesses(spark, data_dir))


def write_state_averages(averages: DataFrame, path: str) -> None:
    """CSV with header state, stars, from the best state to the worst."""
    sinks.write_csv(averages, path, order_by=["rank"], columns=["state", "stars"], single_file=True)  # one row per state


STATE_AVERAGE_STARS_SQL = """
SELECT state, stars, CAST(row_number() OVER (ORDER BY stars DESC, state) AS INTEGER) AS rank
FROM (SELECT l.state, avg(r.stars) AS stars
      FROM reviews r JOIN (SELECT business_id, any_value(state) AS state FROM businesses GROUP BY business_id) l
        ON r.business_id = l.business_id
      WHERE r.stars IS NOT NULL AND l.state IS NOT NULL GROUP BY l.state)
"""


def first_states_by_average(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` states of the state-average ranking."""
    r = tables.reviews(spark, data_dir).select("business_id", "stars").where(F.col("stars").isNotNull())
    l = listings_by_state(tables.businesses(spark, data_dir), normalized=False)
    per_state = r.join(l, "business_id").groupBy("state").agg(F.avg("stars").alias("stars"))
    head = top_k(per_state, [F.desc("stars"), F.asc("state")], n)
    return head.select(F.col("rank").cast("int"), "state", "stars")


FIRST_STATES_BY_AVERAGE_SQL = f"""
SELECT rank, state, stars FROM ({STATE_AVERAGE_STARS_SQL}) WHERE rank <= 5
"""


def state_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised state: listings, matched reviews, distinct reviewers, mean stars."""
    l = listings_by_state(tables.businesses(spark, data_dir))
    r = tables.reviews(spark, data_dir).select("business_id", "user_id", "stars")
    per_state_reviews = (
        r.join(l, "business_id")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_reviews"),
            F.count_distinct("user_id").cast("long").alias("n_users"),
            F.avg("stars").alias("stars"),
        )
    )
    per_state_listings = l.groupBy("state").agg(F.count(F.lit(1)).cast("long").alias("n_businesses"))
    return per_state_listings.join(per_state_reviews, "state", "left").select(
        "state",
        "n_businesses",
        F.coalesce("n_reviews", F.lit(0).cast("long")).alias("n_reviews"),
        F.coalesce("n_users", F.lit(0).cast("long")).alias("n_users"),
        "stars",
    )


STATE_REVIEW_SUMMARY_SQL = f"""
WITH l AS (SELECT * FROM ({LISTINGS_NORMALIZED_SQL}) WHERE state IS NOT NULL)
SELECT l.state, CAST(count(DISTINCT l.business_id) AS BIGINT) AS n_businesses,
       CAST(count(r.business_id) AS BIGINT) AS n_reviews, CAST(count(DISTINCT r.user_id) AS BIGINT) AS n_users,
       avg(r.stars) AS stars
FROM l LEFT JOIN reviews r ON r.business_id = l.business_id
GROUP BY l.state
"""


def top_businesses_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most-reviewed listings in each normalised state."""
    counts = count_by_key(tables.reviews(spark, data_dir).select("business_id"), "business_id", "n")
    l = listings_by_state(tables.businesses(spark, data_dir))
    ranked = top_k_per_group(counts.join(l, "business_id"), "state", [F.desc("n"), F.asc("business_id")], k)
    return ranked.select("state", F.col("rank").cast("int"), "business_id", "n")


TOP_BUSINESSES_PER_STATE_SQL = f"""
WITH l AS (SELECT * FROM ({LISTINGS_NORMALIZED_SQL}) WHERE state IS NOT NULL),
     c AS (SELECT business_id, CAST(count(*) AS BIGINT) AS n FROM reviews WHERE business_id IS NOT NULL
           GROUP BY business_id)
SELECT l.state, CAST(row_number() OVER (PARTITION BY l.state ORDER BY c.n DESC, c.business_id) AS INTEGER) AS rank,
       c.business_id, c.n
FROM c JOIN l ON c.business_id = l.business_id
QUALIFY rank <= 5
"""


def star_histogram_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per star value per normalised state."""
    r = tables.reviews(spark, data_dir).select("business_id", "stars").where(F.col("stars").isNotNull())
    l = listings_by_state(tables.businesses(spark, data_dir))
    return r.join(l, "business_id").groupBy("state", "stars").agg(F.count(F.lit(1)).cast("long").alias("n"))


STAR_HISTOGRAM_BY_STATE_SQL = f"""
WITH l AS (SELECT * FROM ({LISTINGS_NORMALIZED_SQL}) WHERE state IS NOT NULL)
SELECT l.state, r.stars, CAST(count(*) AS BIGINT) AS n
FROM reviews r JOIN l ON r.business_id = l.business_id WHERE r.stars IS NOT NULL
GROUP BY l.state, r.stars
"""
