"""Structured Streaming jobs over reviews and the review feed.

Every job reads a file source in batches of ``files_per_batch`` files, or of about
``BATCH_BYTES`` if that is None, keeps its progress in a checkpoint folder and writes
through ``foreachBatch`` into outputs that tolerate a replayed batch:

* appends go to a per-batch folder that a replay overwrites;
* running aggregates are Spark's own streaming state (update mode); each batch
  adds its updated groups to a change log, whose newest rows are the table;
* the feed merge logs events by review_id with ``feed_seq`` as the
  version, so a replay or an out-of-order batch changes nothing.

No watermark is set: late rows (years older than their neighbours) are always
counted in their own group.  State therefore grows with the number of groups
(users, businesses, days, states), not with the number of rows.

Each ``run_*`` function takes the stream source, any fixed tables, and a root
folder for its checkpoint and outputs.  Calling it again with the same root
resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.columns import char_length
from revlens.operators.relational import listings_by_state, top_k
from revlens.operators.timelines import with_runs
from revlens.plans.feed_jobs import MERGED_SCHEMA, merge_feed, merged_reviews, write_base
from revlens.session import cut_lineage
from revlens.sources import change_log
from revlens.sources import feed as fd
from revlens.sources.tables import EVENTS_SCHEMA, REVIEW_FEED_SCHEMA, REVIEWS_SCHEMA

PROFILE_TOP_K = 20
#: Every batch commits its state and publishes whole tables, whatever its size, so a backlog of many files is read in few batches.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A parquet file stream (``source`` is a folder or a glob of files).

    Without ``files_per_batch``, a batch takes waiting files up to ``BATCH_BYTES``, and one at least.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _aggregate_into_table(
    spark: SparkSession, aggregated: DataFrame, key: list[str], path: str, checkpoint: str, publish: Callable[[DataFrame, int], None] | None = None
) -> DataFrame:
    """Run a streaming aggregation in update mode, logging changed groups; returns the table of all groups."""
    schema = aggregated.schema
    change_log.start(spark, path, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        change_log.write(batch, path, batch_id)
        if publish is not None:
            publish(change_log.newest(batch.sparkSession, path, schema, key), batch_id)

    _run(aggregated.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return change_log.newest(spark, path, schema, key)


def _publisher(builder: Callable[[DataFrame], DataFrame], folder: str) -> Callable[[DataFrame, int], None]:
    def publish(table: DataFrame, batch_id: int) -> None:
        builder(table).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return publish


# ---------------------------------------------------------------- feed


def run_feed_ingest(spark: SparkSession, feed_source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Append valid review events to ``root/events`` and rejects (with reason) to
    ``root/quarantine``; returns the events table."""
    stream = read_stream(spark, feed_source, REVIEW_FEED_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = fd.classify_feed(batch).persist()
        fd.review_events(classified).write.mode("overwrite").parquet(f"{root}/events/batch_id={batch_id}")
        fd.rejects(classified).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        classified.unpersist()

    _run(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/events", fd.EVENT_COLUMNS)


def read_batches(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(folder).select(*columns)


def run_feed_upsert(spark: SparkSession, reviews: DataFrame, feed_source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Merge feed events into the reviews table at ``root/reviews``, which
    starts as the latest version of each review; returns the table."""
    path = f"{root}/reviews"
    change_log.start(spark, path, MERGED_SCHEMA)
    stream = read_stream(spark, feed_source, REVIEW_FEED_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_feed(reviews, batch, path, batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    if merged_reviews(spark, path).isEmpty():  # no feed line has ever arrived
        write_base(reviews, path)
    return merged_reviews(spark, path)


# ---------------------------------------------------------------- review aggregates


def profile_from_counts(counts: DataFrame, k: int = PROFILE_TOP_K) -> DataFrame:
    """The seven-metric profile from per-(kind, key) running counts."""
    totals = counts.where(F.col("kind") == "all").agg(
        F.coalesce(F.sum("useful"), F.lit(0)).cast("long").alias("n_review_useful"),
        F.coalesce(F.sum("five_star"), F.lit(0)).cast("long").alias("n_review_5_star"),
        F.coalesce(F.max("longest"), F.lit(0)).cast("long").alias("n_characters"),
    )

    def ids(kind: str, id_col: str, n_name: str, list_name: str) -> DataFrame:
        per_id = counts.where(F.col("kind") == kind).select(F.col("key").alias(id_col), "n")
        n_ids = per_id.agg(F.count(F.lit(1)).cast("long").alias(n_name))
        top = top_k(per_id, [F.desc("n"), F.asc(id_col)], k)
        listed = top.agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct("rank", id_col, "n"))),
                lambda s: F.struct(s[id_col].alias(id_col), s["n"].alias("n")),
            ).alias(list_name)
        )
        return n_ids.crossJoin(listed)  # single-row aggregates

    return (
        totals.crossJoin(ids("user", "user_id", "n_user", "top20_user"))
        .crossJoin(ids("business", "business_id", "n_business", "top20_business"))
        .select(
            "n_review_useful", "n_review_5_star", "n_characters", "n_user", "top20_user", "n_business", "top20_business"
        )
    )


def run_review_profile(spark: SparkSession, reviews_source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Keep the review profile current; each batch publishes it under ``root/profile``."""
    stream = read_stream(spark, reviews_source, REVIEWS_SCHEMA, files_per_batch)
    tags = F.array(
        F.struct(F.lit("all").alias("kind"), F.lit("").alias("key")),
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("key")),
        F.struct(F.lit("business").alias("kind"), F.col("business_id").alias("key")),
    )
    tagged = stream.select(
        F.explode(tags).alias("_t"),
        (F.col("useful") > 0).alias("_useful"),
        (F.col("stars") > 4.0).alias("_five"),
        char_length("text").alias("_len"),
    ).where(F.col("_t.key").isNotNull())
    counts = tagged.groupBy(F.col("_t.kind").alias("kind"), F.col("_t.key").alias("key")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if("_useful").cast("long").alias("useful"),
        F.count_if("_five").cast("long").alias("five_star"),
        F.max("_len").cast("long").alias("longest"),
    )
    publish = _publisher(profile_from_counts, f"{root}/profile")
    return profile_from_counts(_aggregate_into_table(spark, counts, ["kind", "key"], f"{root}/counts", f"{root}/_checkpoint", publish))


def ranked_state_averages(sums: DataFrame) -> DataFrame:
    averaged = sums.select("state", (F.col("total") / F.col("n")).alias("stars"))
    rank = F.row_number().over(Window.orderBy(F.desc("stars"), F.asc("state")))  # one row per state
    return averaged.select("state", "stars", rank.cast("int").alias("rank"))


def run_state_averages(
    spark: SparkSession, reviews_source: str, businesses: DataFrame, root: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Mean stars per state (as stored) against a fixed listing table."""
    stream = read_stream(spark, reviews_source, REVIEWS_SCHEMA, files_per_batch)
    l = listings_by_state(businesses, normalized=False)
    sums = (
        stream.select("business_id", "stars")
        .where(F.col("stars").isNotNull())
        .join(l, "business_id")
        .groupBy("state")
        .agg(F.sum("stars").alias("total"), F.count(F.lit(1)).cast("long").alias("n"))
    )
    publish = _publisher(ranked_state_averages, f"{root}/ranking")
    return ranked_state_averages(_aggregate_into_table(spark, sums, ["state"], f"{root}/states", f"{root}/_checkpoint", publish))


def top_businesses_from_counts(counts: DataFrame, k: int = 20) -> DataFrame:
    return top_k(counts, [F.desc("n"), F.asc("business_id")], k).select(F.col("rank").cast("int"), "business_id", "n")


def run_top_businesses(spark: SparkSession, reviews_source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Row counts per business kept current; each batch publishes the top 20."""
    stream = read_stream(spark, reviews_source, REVIEWS_SCHEMA, files_per_batch)
    counts = (
        stream.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    publish = _publisher(top_businesses_from_counts, f"{root}/ranking")
    table = _aggregate_into_table(spark, counts, ["business_id"], f"{root}/business_counts", f"{root}/_checkpoint", publish)
    return top_businesses_from_counts(table)


def run_user_means(spark: SparkSession, reviews_source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Per-user running sums upserted into a serving table; returns user means."""
    stream = read_stream(spark, reviews_source, REVIEWS_SCHEMA, files_per_batch)
    sums = (
        stream.where(F.col("user_id").isNotNull() & F.col("stars").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("stars").alias("total"), F.count(F.lit(1)).cast("long").alias("n"))
    )
    table = _aggregate_into_table(spark, sums, ["user_id"], f"{root}/user_means", f"{root}/_checkpoint")
    return table.select("user_id", (F.col("total") / F.col("n")).alias("stars"), "n")


def utc_day(ts: Column) -> Column:
    """Calendar day in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def run_daily_counts(spark: SparkSession, reviews_source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Reviews per UTC day of writing; late rows update their own day."""
    stream = read_stream(spark, reviews_source, REVIEWS_SCHEMA, files_per_batch)
    per_day = stream.groupBy(utc_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum("stars").alias("total"),
        F.count("stars").cast("long").alias("rated"),
    )
    table = _aggregate_into_table(spark, per_day, ["day"], f"{root}/daily", f"{root}/_checkpoint")
    mean = F.when(F.col("rated") > 0, F.col("total") / F.col("rated"))
    return table.select("day", "n", mean.alias("mean_stars"))


# ---------------------------------------------------------------- visits

VISIT_GAP = timedelta(minutes=30)
VISITS_SCHEMA = "user_id long, start_time timestamp_ntz, end_time timestamp_ntz, n_events long"


def half_hour(ts: str) -> Column:
    """Number of the half hour that a time lies in.  Events of one user in the same half hour belong to one visit."""
    return F.datediff(F.col(ts).cast("date"), F.lit("1970-01-01").cast("date")) * 48 + F.hour(ts) * 2 + F.floor(F.minute(ts) / 30)


def merged_visits(earlier: DataFrame, events: DataFrame, seen: Column) -> DataFrame:
    """Pieces of visits, old ones and the events of a batch, with the number ``visit`` that pieces of one visit share.

    ``published`` tells whether part of that visit was over before the batch, ``seen`` being the latest time known then.
    """
    pieces = events.groupBy("user_id", half_hour("ts").alias("half_hour")).agg(
        F.min("ts").alias("start_time"), F.max("ts").alias("end_time"), F.count(F.lit(1)).alias("n_events")
    )
    both = earlier.withColumn("over", F.coalesce(F.col("end_time") + F.lit(VISIT_GAP) < seen, F.lit(False))).unionByName(pieces, allowMissingColumns=True)
    numbered = with_runs(both, ["user_id"], "start_time", "end_time", F.col("start_time") > F.col("_reached") + F.lit(VISIT_GAP), "visit")
    return numbered.withColumn("published", F.max(F.coalesce("over", F.lit(False))).over(Window.partitionBy("user_id", "visit")))


def run_user_visits(spark: SparkSession, events_source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Visits per user: runs of events at most half an hour apart, however late an event arrives.

    Each batch merges its events with the visits of the same users and logs the visits that changed under
    ``root/visits``.  ``root/published`` gets visits once they are over, that is, when an event half an hour younger has been seen,
    and again whenever late events change them; visits absorbed by others are marked ``removed``.  Events that
    arrive after their visit was published are also kept in ``root/late_events``.  Returns all visits.
    """
    visits, schema = f"{root}/visits", spark.createDataFrame([], VISITS_SCHEMA).schema
    change_log.start(spark, visits, schema)
    stream = read_stream(spark, events_source, EVENTS_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.where("user_id is not null and ts is not null")
        known = change_log.newest(spark, visits, schema, ["user_id", "start_time"], before=batch_id)
        seen = known.agg(F.max("end_time")).first()[0]
        same_users = known.join(events.select("user_id").distinct(), "user_id", "left_semi")
        pieces = cut_lineage(merged_visits(same_users, events, F.lit(seen).cast("timestamp_ntz")))

        starts = F.collect_list(F.when(F.col("half_hour").isNull(), F.col("start_time")))
        merged = pieces.groupBy("user_id", "visit").agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("n_events").alias("n_events"),
            starts.alias("starts"), F.count("half_hour").alias("new"),
        ).where("new > 0")
        absorbed = merged.select("user_id", F.explode("starts").alias("old_start"), "start_time", "end_time", "n_events").where("old_start <> start_time")
        gone = absorbed.select("user_id", F.col("old_start").alias("start_time"), "end_time", "n_events", F.lit(True).alias("removed"))
        change_log.write(merged.select(*schema.names, F.lit(False).alias("removed")).union(gone), visits, batch_id)

        late = pieces.where("published and half_hour is not null").select("user_id", "half_hour")
        arrived = events.withColumn("half_hour", half_hour("ts")).join(late, ["user_id", "half_hour"], "left_semi").drop("half_hour")
        arrived.write.mode("overwrite").parquet(f"{root}/late_events/batch_id={batch_id}")

        changed = spark.read.parquet(f"{visits}/batch_id={batch_id}")
        now = changed.where("not removed").agg(F.max("end_time")).first()[0]
        latest = max((t for t in (seen, now) if t is not None), default=None)
        ended = known.join(changed.select("user_id", "start_time"), ["user_id", "start_time"], "left_anti").where(F.col("end_time") + F.lit(VISIT_GAP) >= F.lit(seen).cast("timestamp_ntz"))
        over = ended.withColumn("removed", F.lit(False)).unionByName(changed).where(F.col("removed") | (F.col("end_time") + F.lit(VISIT_GAP) < F.lit(latest).cast("timestamp_ntz")))
        change_log.write(over, f"{root}/published", batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    return change_log.newest(spark, visits, schema, ["user_id", "start_time"])


# ---------------------------------------------------------------- removed reviews


def run_quick_removals(spark: SparkSession, reviews_source: str, feed_source: str, root: str, within_days: int = 365, files_per_batch: int | None = 1) -> DataFrame:
    """Delete events of the feed with the reviews they remove, if written within ``within_days`` before the event arrived.

    Both tables are streams, and either side of a match may come first: Spark keeps both until the other
    arrives.  Reviews may be years late, so nothing is given up and the state grows with both streams.  A review
    that the feed itself brought counts if it came before the delete event.  Each match is published once, under ``root/matches``.
    """
    columns = ["review_id", "date", "user_id", "business_id", "stars"]

    def feed() -> DataFrame:
        return fd.change_events(fd.classify_feed(read_stream(spark, feed_source, REVIEW_FEED_SCHEMA, files_per_batch)), "received_at")

    exported = read_stream(spark, reviews_source, REVIEWS_SCHEMA, files_per_batch).select(*columns, F.lit(-1).cast("long").alias("written_seq"))
    written = exported.union(feed().where("not deleted").select(*columns, F.col("feed_seq").alias("written_seq")))
    deletes = feed().where("deleted").select("feed_seq", F.col("review_id").alias("deleted_id"), "received_at")
    age = F.unix_micros("received_at") - F.unix_micros("date")
    met = (F.col("deleted_id") == F.col("review_id")) & (F.col("written_seq") < F.col("feed_seq")) & age.between(0, within_days * 86_400_000_000)
    matches = deletes.join(written, met).select("feed_seq", *columns).dropDuplicates()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/matches/batch_id={batch_id}")

    spark.createDataFrame([], matches.schema).write.mode("ignore").parquet(f"{root}/matches/batch_id=-1")
    _run(matches.writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    return spark.read.schema(matches.schema).parquet(f"{root}/matches").select("feed_seq", *columns)


# ---------------------------------------------------------------- falling ratings


def rating_drops(months: DataFrame, least_rows: int = 3, least_drop: float = 1.0) -> DataFrame:
    """Months in which a listing's mean stars are ``least_drop`` or more below those of all its earlier months together.

    ``months`` has ``business_id``, ``month``, ``n`` and ``total``; both the month and the time before it need ``least_rows`` ratings.
    """
    earlier = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    compared = months.select(
        "business_id", "month", "n", (F.col("total") / F.col("n")).alias("stars"),
        F.sum("n").over(earlier).alias("_n"), F.try_divide(F.sum("total").over(earlier), F.sum("n").over(earlier)).alias("earlier_stars"),
    )
    fell = F.col("earlier_stars") - F.col("stars") >= least_drop - 1e-9
    return compared.where((F.col("n") >= least_rows) & (F.col("_n") >= least_rows) & fell).drop("_n")


def run_rating_drop_alerts(spark: SparkSession, reviews_source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Alerts for listings whose ratings of one month fall a full star below all earlier ones.

    After each batch, ``root/alerts`` gets the alerts of the listings it touched that are new or changed, and those
    that late reviews refute, marked ``removed``.  Returns the alerts that stand.
    """
    stream = read_stream(spark, reviews_source, REVIEWS_SCHEMA, files_per_batch).where("business_id is not null and stars is not null")
    month = F.trunc(utc_day(F.col("date")), "month")
    sums = stream.groupBy("business_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    months, alerts, key = f"{root}/months", f"{root}/alerts", ["business_id", "month"]
    schema = rating_drops(spark.createDataFrame([], sums.schema)).schema
    change_log.start(spark, months, sums.schema)
    change_log.start(spark, alerts, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        change_log.write(batch, months, batch_id)
        touched = spark.read.parquet(f"{months}/batch_id={batch_id}").select("business_id").distinct()
        now = rating_drops(change_log.newest(spark, months, sums.schema, key).join(touched, "business_id", "left_semi"))
        before = change_log.newest(spark, alerts, schema, key, before=batch_id).join(touched, "business_id", "left_semi")
        new = now.join(before, schema.names, "left_anti").withColumn("removed", F.lit(False))
        refuted = before.join(now, key, "left_anti").select(*schema.names).withColumn("removed", F.lit(True))
        change_log.write(new.select(*schema.names, "removed").union(refuted), alerts, batch_id)

    _run(sums.writeStream.outputMode("update").foreachBatch(apply), f"{root}/_checkpoint")
    return change_log.newest(spark, alerts, schema, key)
