"""Similar-listing jobs: each business stands for the set of distinct users who
reviewed it, and pairs are scored by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import trim_ws
from revlens.operators import similarity as sim
from revlens.operators.components import connected_components
from revlens.operators.ranking import global_positions
from revlens.operators.relational import listings, review_edges
from revlens.sources import sinks, tables

N_HASHES = 150  # min-hash functions per signature
BANDS = 50  # bands of ...
ROWS = 3  # ... three consecutive signature values each
SEED = 42
REPORT_HEADER = "business_id_1, business_id_2, similarity"
THRESHOLD = 0.5  # Jaccard similarity kept, inclusive


def business_edges(reviews: DataFrame) -> DataFrame:
    """Distinct (business_id, user_id) edges."""
    return review_edges(reviews, "business_id", "user_id")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, 150 min-hash values over its reviewers."""
    return sim.minhash_signatures(business_edges(tables.reviews(spark, data_dir)), "business_id", "user_id", N_HASHES, SEED)


def lsh_band_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business and each of 50 bands, the bucket of 3 consecutive min-hash values."""
    return sim.lsh_bands(minhash_signatures(spark, data_dir), "business_id", BANDS, ROWS)


def lsh_candidates(edges: DataFrame) -> DataFrame:
    sig = sim.minhash_signatures(edges, "business_id", "user_id", N_HASHES, SEED)
    banded = sim.lsh_bands(sig, "business_id", BANDS, ROWS)
    return sim.lsh_candidate_pairs(banded, "business_id", "business_id_1", "business_id_2")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs agreeing in at least one band: the candidates before exact checks."""
    return lsh_candidates(business_edges(tables.reviews(spark, data_dir)))


def similar_pairs_lsh(edges: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Candidate pairs verified by exact Jaccard; no false positives, may miss pairs."""
    cands = lsh_candidates(edges)
    scored = sim.jaccard_for_pairs(cands, edges, "business_id", "user_id", "business_id_1", "business_id_2")
    return scored.where(F.col("similarity") >= threshold).select("business_id_1", "business_id_2", "similarity")


def similar_businesses_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs with Jaccard >= 0.5 found by min-hash banding."""
    return similar_pairs_lsh(business_edges(tables.reviews(spark, data_dir)))


def write_similar_businesses(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """The report as text files: one header, then the pairs in id order, over the files in the order of their names."""
    sinks.write_lines(similar_businesses_report_lines(spark, data_dir), out_path, ["line_no"], text_col="line")


def exact_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All business pairs with Jaccard >= 0.5, found exactly."""
    edges = business_edges(tables.reviews(spark, data_dir))
    return sim.exact_similar_pairs(edges, "business_id", "user_id", THRESHOLD, "business_id_1", "business_id_2")


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings tied together by chains of similar listings, with the smallest id and the size of
    their group: the likely duplicates to merge."""
    links = exact_similar_businesses(spark, data_dir).select(F.col("business_id_1").alias("a"), F.col("business_id_2").alias("b"))
    members = connected_components(links).select(F.col("node").alias("business_id"), F.col("root").alias("group_id"))
    return members.join(members.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(
        "business_id", "group_id", "group_size"
    )


def report_lines(pairs: DataFrame) -> DataFrame:
    """``line_no, line``: a header, then each similar pair in id order."""
    ranked = global_positions(pairs, ["business_id_1", "business_id_2"], "line_no", base=2)
    head = pairs.sparkSession.range(1, 2).select(F.col("id").alias("line_no"), F.lit(REPORT_HEADER).alias("line"))
    return head.union(ranked.select("line_no", F.concat_ws(",", "business_id_1", "business_id_2", F.col("similarity").cast("string"))))


def similar_businesses_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered text lines of the similar-businesses report."""
    return report_lines(similar_businesses_lsh(spark, data_dir))


def listing_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer overlap of listings sharing a (trimmed, lower-cased) name and city."""
    l = listings(tables.businesses(spark, data_dir).select("business_id", "name", "city")).where(
        F.col("name").isNotNull() & F.col("city").isNotNull()
    )
    keyed = l.select("business_id", F.lower(trim_ws("name")).alias("name"), trim_ws("city").alias("city"))
    a = keyed.select(F.col("business_id").alias("business_id_1"), "name", "city")
    b = keyed.select(F.col("business_id").alias("business_id_2"), "name", "city")
    pairs = a.join(b, ["name", "city"]).where(F.col("business_id_1") < F.col("business_id_2"))
    edges = business_edges(tables.reviews(spark, data_dir))
    scored = sim.jaccard_for_pairs(
        pairs.select("business_id_1", "business_id_2"), edges, "business_id", "user_id", "business_id_1", "business_id_2"
    )
    return pairs.join(scored, ["business_id_1", "business_id_2"]).select(
        "business_id_1", "business_id_2", "name", "city", "common", "similarity"
    )


_EDGES_SQL = (
    "SELECT DISTINCT business_id AS s, user_id AS m FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL"
)

# Every pair of businesses that share a reviewer.
PAIR_OVERLAP_SQL = f"""
WITH e AS ({_EDGES_SQL}), n AS (SELECT s, count(*) AS n FROM e GROUP BY s),
c AS (SELECT a.s AS s1, b.s AS s2, count(*) AS common FROM e a JOIN e b ON a.m = b.m AND a.s < b.s GROUP BY 1, 2)
SELECT c.s1 AS business_id_1, c.s2 AS business_id_2, c.common / (n1.n + n2.n - c.common) AS similarity
FROM c JOIN n n1 ON n1.s = c.s1 JOIN n n2 ON n2.s = c.s2
"""

EXACT_SIMILAR_BUSINESSES_SQL = f"SELECT * FROM ({PAIR_OVERLAP_SQL}) WHERE similarity >= 0.5"

LISTING_PAIR_JACCARD_SQL = f"""
WITH e AS ({_EDGES_SQL}), n AS (SELECT s, count(*) AS n FROM e GROUP BY s),
l AS (SELECT business_id, lower(trim(any_value(name))) AS name, trim(any_value(city)) AS city FROM businesses
      WHERE name IS NOT NULL AND city IS NOT NULL GROUP BY business_id),
p AS (SELECT a.business_id AS b1, b.business_id AS b2, a.name, a.city FROM l a JOIN l b
      ON a.name = b.name AND a.city = b.city AND a.business_id < b.business_id),
c AS (SELECT p.b1, p.b2, count(e2.m) AS common FROM p JOIN e e1 ON e1.s = p.b1
      LEFT JOIN e e2 ON e2.s = p.b2 AND e2.m = e1.m GROUP BY 1, 2)
SELECT p.b1 AS business_id_1, p.b2 AS business_id_2, p.name, p.city,
       CAST(coalesce(c.common, 0) AS BIGINT) AS common,
       CASE WHEN coalesce(n1.n, 0) + coalesce(n2.n, 0) = 0 THEN NULL
            ELSE coalesce(c.common, 0) / (coalesce(n1.n, 0) + coalesce(n2.n, 0) - coalesce(c.common, 0)) END
         AS similarity
FROM p LEFT JOIN c ON c.b1 = p.b1 AND c.b2 = p.b2 LEFT JOIN n n1 ON n1.s = p.b1 LEFT JOIN n n2 ON n2.s = p.b2
"""

SIMILAR_BUSINESS_GROUPS_SQL = f"""
WITH RECURSIVE p AS ({EXACT_SIMILAR_BUSINESSES_SQL}),
l AS (SELECT business_id_1 AS a, business_id_2 AS b FROM p UNION SELECT business_id_2, business_id_1 FROM p),
r(a, b) AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b)
SELECT a AS business_id, min(b) AS group_id, count(*) AS group_size FROM r GROUP BY a
"""
