"""Positions of rows in a global order, without funnelling data into one task.

A ``row_number()`` over an unpartitioned window moves every row to a single
task.  Instead the data is range-partitioned on the order keys (a hot key range
is split across partitions by the sampler), sorted inside each partition and
written once through ``checkpoint()`` so that the partition boundaries are
fixed.  Each row's position is then its index inside its partition plus the
number of rows in all earlier partitions; the per-partition counts are a list
of at most ``n_partitions`` integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import cut_lineage, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id() keeps the row index in its low 33 bits


def global_positions(
    df: DataFrame,
    order: list[Column | str],
    out_col: str,
    base: int = 0,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the row's position (``base``, ``base + 1``, ...) in ``order``.

    ``order`` must be a total order (no two rows equal on it) for the positions to
    be deterministic.  Positions are ``long``.
    """
    spark = df.sparkSession
    n = n_partitions or shuffle_partitions(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = cut_lineage(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = dict(tagged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    else:
        offset = F.lit(0).cast("long")
    return tagged.withColumn(out_col, offset + local + F.lit(base).cast("long")).drop("_pid", "_mid")


def dense_codes(values: DataFrame, column: str, code_col: str = "code") -> DataFrame:
    """Dense 0-based integer codes for the distinct non-null values of ``column``,
    in ascending (binary) order: ``column, code``."""
    distinct_values = values.select(column).where(F.col(column).isNotNull()).distinct()
    coded = global_positions(distinct_values, [column], code_col, base=0)
    return coded.select(column, F.col(code_col).cast("int").alias(code_col))
