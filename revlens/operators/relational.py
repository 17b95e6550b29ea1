"""Relational building blocks over the review tables.

All of these are lazy DataFrame transformations.  Aggregations rely on Spark's
partial (map-side) aggregation, so a key that holds a large share of the rows
(the busiest listing, the most active reviewers) is pre-combined inside every
task before the shuffle and never lands as raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import col_of, is_header_request, normalize_state


def training_rows(reviews: DataFrame) -> DataFrame:
    """Reviews usable as ratings: user, business and stars all present; repeats kept."""
    return reviews.where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("stars").isNotNull()
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """Rating requests with both ids present and without stray header lines."""
    return requests.where(
        F.col("user_id").isNotNull()
        & F.col("business_id").isNotNull()
        & ~is_header_request("user_id", "business_id")
    )


def listings(businesses: DataFrame) -> DataFrame:
    """One row per business_id (repeated listing rows are identical copies)."""
    return businesses.dropDuplicates(["business_id"])


def listings_by_state(businesses: DataFrame, normalized: bool = True) -> DataFrame:
    """``(business_id, state)`` per listing, dropping listings without a state.

    With ``normalized`` the state is trimmed and upper-cased (``'az '`` and ``'AZ'``
    are one state); otherwise it is used exactly as stored.
    """
    state = normalize_state("state") if normalized else F.col("state")
    return (
        listings(businesses.select("business_id", "state"))
        .select("business_id", state.alias("state"))
        .where(F.col("state").isNotNull())
    )


def review_edges(reviews: DataFrame, left: str = "user_id", right: str = "business_id") -> DataFrame:
    """Distinct (left, right) pairs where both ids are present: the review graph."""
    return (
        reviews.select(left, right)
        .where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .distinct()
    )


def count_where(df: DataFrame, predicate: Column | None = None, name: str = "n") -> DataFrame:
    """One row: the number of rows (matching ``predicate`` when given)."""
    agg = F.count(F.lit(1)) if predicate is None else F.count_if(predicate)
    return df.agg(agg.cast("long").alias(name))


def count_distinct_values(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """One row: the exact number of distinct non-null values of ``column``.

    Expressed as a count of distinct rows so that Spark de-duplicates in parallel
    (partial aggregation per task, then one shuffle on the value); only the
    final count of groups is combined in one place.
    """
    keys = df.select(column).where(F.col(column).isNotNull()).distinct()
    return keys.agg(F.count(F.lit(1)).cast("long").alias(name))


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps only
    its own best ``k`` rows, so only ``k * tasks`` rows are merged.  The rank window
    runs over those at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_by_count(df: DataFrame, key: str, k: int = 20, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent non-null keys: ``rank, key, n``; ties by key ascending."""
    counts = count_by_key(df, key, count_col)
    ranked = top_k(counts, [F.desc(count_col), F.asc(key)], k)
    return ranked.select(F.col("rank").cast("int"), key, count_col)


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group.

    A ``row_number() <= k`` filter lets Spark insert a per-task group limit before
    the shuffle, so a group holding a large share of the rows sends at most ``k``
    rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def mean_by_key(df: DataFrame, key: str, value: str, mean_col: str = "mean", count_col: str = "n") -> DataFrame:
    """Mean of non-null ``value`` and the number of those rows, per non-null key."""
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias(mean_col), F.count(F.lit(1)).cast("long").alias(count_col))
    )


def with_flag_in(df: DataFrame, column: str, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[column]`` occurs among ``keys[key_col]``.

    ``keys`` is reduced to distinct values first so the left join never multiplies
    rows.
    """
    distinct_keys = keys.select(F.col(key_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    joined = df.join(distinct_keys.withColumn("_hit", F.lit(True)), col_of(column) == F.col("_k"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_hit")
