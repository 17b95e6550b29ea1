"""Joins and runs along time: versions in force, rows close in time, unbroken runs.

None of these pairs rows with each other.  They order rows by time and carry values or sums along, so their work
grows with the number of rows, however many of them share a moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, order: list[Column], values: dict[str, str]) -> DataFrame:
    """Every row of ``events`` with the version of its ``key`` in force at ``event_time``.

    The version in force is the last one in ``order`` (whose first column is the time since which a version holds)
    among those that hold at that time or before.  ``values`` names the columns taken from it and what they are called in the result;
    they are null if there is no such version.  A null key has none.
    """
    version = F.struct(*[F.col(c).alias(name) for c, name in values.items()])
    since = versions.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.struct(*order).alias("_order"), version.alias("_version"))
    # an event comes after every version of its moment
    asked = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.struct(*events.columns).alias("_event"))
    first = since.schema["_order"].dataType.names[0]
    both = since.withColumn("_time", F.col(f"_order.{first}")).unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy("_key").orderBy("_time", F.col("_event").isNotNull(), "_order").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("_version", F.last("_version", ignorenulls=True).over(before)).where(F.col("_event").isNotNull())
    return carried.select("_event.*", *[F.col(f"_version.{name}").alias(name) for name in values.values()])


def with_runs(df: DataFrame, key: list[str], start: str, end: str, breaks: Column, out_col: str) -> DataFrame:
    """Numbers the unbroken runs of each ``key`` from 0, in order of ``start``.

    ``breaks`` is true where a row begins a new run; it may use ``_reached``, the latest ``end`` of all rows before.
    """
    order = Window.partitionBy(*key).orderBy(start, end)
    reached = df.withColumn("_reached", F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    begins = reached.withColumn("_begins", F.coalesce(breaks, F.lit(False)).cast("long"))
    return begins.withColumn(out_col, F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_reached", "_begins")


def running_totals(df: DataFrame, key: str, time: str, order: list[str], values: list[str], chunk: int = HOUR) -> DataFrame:
    """Replaces each of ``values`` by its sum over this row and all rows of the same ``key`` before it in ``time, *order``.

    ``time`` is a long.  Sums are carried from one stretch of ``chunk`` to the next, so that no task needs to
    hold all rows of one key, even if most rows have it.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(time) / F.lit(chunk)))
    sums = chunked.groupBy(key, "_chunk").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(key, "_chunk", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy(key, "_chunk").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {v: F.sum(v).over(within) for v in values}
    summed = chunked.select(*[totals.get(c, F.col(c)).alias(c) for c in chunked.columns])
    return summed.join(carried, [key, "_chunk"]).select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in values else c for c in df.columns])


def close_in_time(rows: DataFrame, place: str, actor: str, time: str, within: int = HOUR) -> DataFrame:
    """Adds ``n_close``, the rows of the same ``place`` by other actors at most ``within`` microseconds away, and ``n_actors``, who made them.

    Every row opens an interval of ``within`` before it and closes it as long after.  The intervals open at a moment are
    the rows close to it.  Overlapping intervals of one actor are joined first to count actors, so
    each counts once.  Rows without any close row are left out.
    """
    at = rows.withColumn("_at", F.unix_micros(time))
    mine = Window.partitionBy(place, actor).orderBy("_at").rangeBetween(-within, within)
    # an actor's rows in one place are few
    own = with_runs(at.withColumn("_own", F.count(F.lit(1)).over(mine)), [place, actor], "_at", "_at", F.col("_at") > F.col("_reached") + 2 * within, "_run")
    spans = own.groupBy(place, actor, "_run").agg(F.min("_at").alias("_from"), F.max("_at").alias("_to"))

    def edges(df: DataFrame, first: str, last: str, rows_count: int, actors_count: int) -> DataFrame:
        opens = F.struct((F.col(first) - within).alias("_at"), F.lit(0).alias("_kind"), F.lit(rows_count).cast("long").alias("n_close"), F.lit(actors_count).cast("long").alias("n_actors"))
        closes = F.struct((F.col(last) + within).alias("_at"), F.lit(2).alias("_kind"), F.lit(-rows_count).cast("long").alias("n_close"), F.lit(-actors_count).cast("long").alias("n_actors"))
        return df.select(place, F.explode(F.array(opens, closes)).alias("_e")).select(place, "_e.*")

    none = F.lit(0).cast("long")
    points = own.select(place, "_at", F.lit(1).alias("_kind"), none.alias("n_close"), none.alias("n_actors"), "_own", F.struct(*rows.columns).alias("_row"))
    moments = points.unionByName(edges(own, "_at", "_at", 1, 0), allowMissingColumns=True).unionByName(edges(spans, "_from", "_to", 0, 1), allowMissingColumns=True)
    counted = running_totals(moments, place, "_at", ["_kind"], ["n_close", "n_actors"], within)
    found = counted.where(F.col("_row").isNotNull() & (F.col("n_actors") > 1))
    return found.select("_row.*", (F.col("n_close") - F.col("_own")).alias("n_close"), (F.col("n_actors") - 1).alias("n_actors"))
