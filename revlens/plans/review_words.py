"""What reviewers talk about: the words that set the reviews of a category apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.relational import top_k_per_group
from revlens.plans.cleaning import CURRENT_REVIEWS_SQL, clean_listings, latest_versions
from revlens.session import cut_lineage
from revlens.sources import tables

WORD = r"[\p{L}\p{Nd}]+"
WORDS_PER_CATEGORY = 10
LEAST_REVIEWS = 10  # and at least one in a hundred of the category's reviews


def distinctive_words(reviews: DataFrame, listings: DataFrame, k: int = WORDS_PER_CATEGORY) -> DataFrame:
    """``category, rank, word, n, lift``: the ``k`` words of each category with the highest lift.

    ``listings`` has ``business_id`` and ``categories``.  Lift is the share of the category's reviews that hold the word,
    divided by its share of all reviews.  A word counts once per review, without regard to case.  Equal lifts are in order
    of the word.  Reviews without text or of listings without category are left out.

    Words are counted per listing first.  That is all that is shuffled of the texts, and a busy listing's counts are
    summed within each task.
    """
    labelled = listings.where(F.size("categories") > 0).select("business_id", "categories")
    told = reviews.where(F.col("text").isNotNull()).join(labelled.select("business_id"), "business_id", "left_semi")
    # no word is empty, so the empty one stands for the review itself
    words = F.array_append(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))), F.lit(""))
    by_listing = told.select("business_id", F.explode(words).alias("word")).groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("n"))
    by_listing = cut_lineage(by_listing)

    overall = by_listing.groupBy("word").agg(F.sum("n").alias("m"))
    by_category = (
        by_listing.join(labelled, "business_id")
        .select(F.explode("categories").alias("category"), "word", "n")
        .groupBy("category", "word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_REVIEWS)
    )
    sizes = by_listing.where("word = ''").join(labelled, "business_id").select(F.explode("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n_c"))
    total = by_listing.where("word = ''").agg(F.sum("n").alias("total"))
    common = by_category.where("word <> ''").join(sizes, "category").where(F.col("n") * 100 >= F.col("n_c"))
    rated = common.join(overall, "word").crossJoin(total)  # one row
    # within a category the order is that of n / m; 25 decimal places tell all fractions of counts below 10^12 apart
    share = F.col("n").cast("decimal(24,12)") / F.col("m").cast("decimal(12,0)")
    lift = (F.col("n") / F.col("n_c")) / (F.col("m") / F.col("total"))
    best = top_k_per_group(rated.withColumn("_share", share), "category", [F.desc("_share"), F.asc("word")], k)
    return best.select("category", "rank", "word", "n", lift.alias("lift"))


def distinctive_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most distinctive words in the current reviews of each business category."""
    reviews = latest_versions(tables.reviews(spark, data_dir)).select("business_id", "text")
    return distinctive_words(reviews, clean_listings(tables.businesses(spark, data_dir)))


DISTINCTIVE_WORDS_SQL = rf"""
WITH latest AS ({CURRENT_REVIEWS_SQL}),
l AS (SELECT DISTINCT business_id, unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)),
             lambda x: x <> ''))) AS category FROM businesses),
r AS (SELECT review_id, business_id, text FROM latest WHERE text IS NOT NULL AND business_id IN (SELECT business_id FROM l)),
w AS (SELECT review_id, business_id, unnest(list_distinct(regexp_extract_all(lower(text), '{WORD}'))) AS word FROM r),
m AS (SELECT word, count(*) AS m FROM w GROUP BY word),
c AS (SELECT category, count(*) AS n_c FROM r JOIN l USING (business_id) GROUP BY category),
n AS (SELECT category, word, count(*) AS n FROM w JOIN l USING (business_id) GROUP BY ALL)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY n / m DESC, word) AS rank, word, n,
       (n / n_c) / (m / (SELECT count(*) FROM r)) AS lift
FROM n JOIN c USING (category) JOIN m USING (word) WHERE n >= 10 AND n * 100 >= n_c QUALIFY rank <= 10
"""
