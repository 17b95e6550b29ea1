import datetime as dt
import json
import os
import random
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from revlens.plans import feed_jobs as fj
from revlens.plans import review_stats as rs
from revlens.plans import states as st
from revlens.plans import stream_jobs as sj
from revlens.session import work_dir
from revlens.sources import change_log, tables
from revlens.streaming import jobs
from sqlcheck import assert_same, normalised_rows

CASES = [
    (sj.review_profile_stream, rs.REVIEW_PROFILE_REPORT_SQL),
    (sj.state_average_stars_stream, st.STATE_AVERAGE_STARS_SQL),
    (sj.top_businesses_stream, rs.TOP_BUSINESSES_BY_REVIEWS_SQL),
    (sj.user_mean_stars_stream, rs.USER_MEAN_STARS_SQL),
    (sj.daily_review_counts_stream, sj.DAILY_REVIEW_COUNTS_STREAM_SQL),
    (sj.user_visits_stream, sj.USER_VISITS_STREAM_SQL),
    (sj.rating_drop_alerts_stream, sj.RATING_DROP_ALERTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_equals_batch(spark, sf_odd, job, sql):
    assert_same(job(spark, sf_odd), sf_odd, sql)


BACKLOGS = [
    (sj.quickly_removed_reviews_stream, "removals"),
    (sj.rating_drop_alerts_stream, "rating-drops"),
    (sj.review_profile_stream, "profile"),
    (sj.top_businesses_stream, "top-businesses"),
    (sj.user_mean_stars_stream, "user-means"),
    (sj.daily_review_counts_stream, "daily"),
    (sj.state_average_stars_stream, "states"),
]


@pytest.mark.parametrize("job,run", BACKLOGS, ids=[c[0].__name__ for c in BACKLOGS])
def test_small_files_share_a_batch(spark, sf_mid, scratch_dir, job, run):
    for name in ("reviews", "review_feed", "businesses"):
        tables.read_table(spark, sf_mid, name).repartition(4).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    folder = urlparse(work_dir(spark)).path
    earlier = set(os.listdir(folder))
    assert normalised_rows(job(spark, scratch_dir).collect()) == normalised_rows(job(spark, sf_mid).collect())
    runs = [r for r in os.listdir(folder) if r not in earlier and r.startswith(f"{run}-")]
    assert len(runs) == 2
    for r in runs:
        assert [c for c in os.listdir(os.path.join(folder, r, "_checkpoint", "commits")) if c.isdigit()] == ["0"]


def test_feed_streams_equal_batch(spark, sf_mid):
    ingest = sj.review_feed_stream_ingest(spark, sf_mid)
    assert normalised_rows(ingest.collect()) == normalised_rows(fj.ingest_review_feed(spark, sf_mid).collect())
    upsert = sj.review_feed_stream_upsert(spark, sf_mid)
    assert normalised_rows(upsert.collect()) == normalised_rows(fj.upsert_reviews_from_feed(spark, sf_mid).collect())


def test_restart_resumes_without_double_counting(spark, sf_mid, scratch_dir):
    reviews = tables.reviews(spark, sf_mid)
    first = reviews.where(F.col("review_id") < "M")
    second = reviews.where(~(F.col("review_id") < "M"))
    source = os.path.join(scratch_dir, "source")
    root = os.path.join(scratch_dir, "job")
    first.repartition(3).write.parquet(source)

    def expected(df):
        return normalised_rows(
            df.where(F.col("user_id").isNotNull() & F.col("stars").isNotNull())
            .groupBy("user_id").agg(F.avg("stars").alias("stars"), F.count(F.lit(1)).alias("n")).collect()
        )

    got = jobs.run_user_means(spark, source, root)
    assert normalised_rows(got.collect()) == expected(first)
    # A restart with no new files changes nothing.
    assert normalised_rows(jobs.run_user_means(spark, source, root).collect()) == expected(first)
    # New files arrive; the restarted job processes only those.
    second.repartition(2).write.mode("append").parquet(source)
    assert normalised_rows(jobs.run_user_means(spark, source, root).collect()) == expected(reviews)


def fail_at(monkeypatch, batch_id):
    """Makes a job die when it has written part of a batch's changes and the batch is not done."""
    write = change_log.write

    def dying(changes, path, batch, **options):
        if batch == batch_id:
            write(changes.sample(0.5, 1), path, batch, **options)
            raise RuntimeError("lost in the middle of a write")
        write(changes, path, batch, **options)

    monkeypatch.setattr(change_log, "write", dying)


def test_feed_merge_survives_a_failed_write(spark, sf_mid, scratch_dir, monkeypatch):
    source, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "job")
    tables.review_feed(spark, sf_mid).repartitionByRange(3, "feed_seq").write.parquet(source)
    with monkeypatch.context() as patched:
        fail_at(patched, 1)
        with pytest.raises(Exception, match="lost in the middle"):
            jobs.run_feed_upsert(spark, tables.reviews(spark, sf_mid), source, root)
    got = jobs.run_feed_upsert(spark, tables.reviews(spark, sf_mid), source, root)
    assert normalised_rows(got.collect()) == normalised_rows(fj.upsert_reviews_from_feed(spark, sf_mid).collect())


def test_running_means_survive_a_failed_write(spark, sf_mid, scratch_dir, monkeypatch):
    source, root = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "job")
    tables.reviews(spark, sf_mid).repartition(3).write.parquet(source)
    with monkeypatch.context() as patched:
        fail_at(patched, 1)
        with pytest.raises(Exception, match="lost in the middle"):
            jobs.run_user_means(spark, source, root)
    jobs.run_user_means(spark, source, root)
    assert_same(jobs.run_user_means(spark, source, root), sf_mid, rs.USER_MEAN_STARS_SQL)


def as_written(spark, rows, schema, folder, files):
    """A stream source of ``files`` files that hold ``rows`` in this order."""
    size = -(-len(rows) // files)
    for i in range(files):
        spark.createDataFrame(rows[i * size : (i + 1) * size], schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_visits_of_late_events_and_lost_batches(spark, scratch_dir, monkeypatch):
    day = dt.datetime(2026, 1, 5)
    rng = random.Random(4)
    rows = [(i, day + dt.timedelta(minutes=rng.randrange(6000)), rng.choice([1, 1, 1, 2, 3, None]), "view") for i in range(400)]
    rows += [(401, None, 1, "view"), *rows[:20]]
    source = as_written(spark, rows, tables.EVENTS_SCHEMA, os.path.join(scratch_dir, "events"), 5)
    root = os.path.join(scratch_dir, "job")
    with monkeypatch.context() as patched:
        fail_at(patched, 3)
        with pytest.raises(Exception, match="lost in the middle"):
            jobs.run_user_visits(spark, source, root)
    got = jobs.run_user_visits(spark, source, root)

    want, last = [], {}
    for user, ts in sorted((u, t) for _, t, u, _ in rows if u and t):
        if user in last and ts - last[user][2] <= dt.timedelta(minutes=30):
            last[user][2:] = ts, last[user][3] + 1
        else:
            last[user] = [user, ts, ts, 1]
            want.append(last[user])
    assert sorted(map(list, got.collect())) == sorted(want)

    # what was published and not taken back are the visits that are over
    published = change_log.newest(spark, os.path.join(root, "published"), got.schema, ["user_id", "start_time"])
    latest = max(v[2] for v in want)
    assert sorted(map(list, published.collect())) == sorted(v for v in want if v[2] + dt.timedelta(minutes=30) < latest)
    late = spark.read.parquet(os.path.join(root, "late_events"))
    assert 0 < late.count() < len(rows) and late.where("user_id is null or ts is null").isEmpty()


def test_rating_drops_are_raised_and_withdrawn(spark, scratch_dir):
    def rated(month, *stars):
        return [(f"{month}-{i}", "u", "b", float(s), 0, 0, 0, "", dt.datetime(2025, month, 1 + i)) for i, s in enumerate(stars)]

    source, root = os.path.join(scratch_dir, "reviews"), os.path.join(scratch_dir, "job")
    as_written(spark, rated(3, 5, 5, 5) + rated(5, 4, 4, 4), tables.REVIEWS_SCHEMA, source, 2)
    alert = (("b", dt.date(2025, 5, 1), 3, 4.0, 5.0),)
    assert tuple(map(tuple, jobs.run_rating_drop_alerts(spark, source, root).collect())) == alert
    # a late bad month makes the drop smaller than a star
    as_written(spark, rated(4, 3, 3), tables.REVIEWS_SCHEMA, source, 1)
    assert jobs.run_rating_drop_alerts(spark, source, root).collect() == []
    assert spark.read.parquet(os.path.join(root, "alerts")).where("removed").count() == 1


@pytest.mark.parametrize("reviews_first", [True, False])
def test_quick_removals_match_in_any_order(spark, scratch_dir, reviews_first):
    received = dt.datetime(2026, 6, 1)

    def review(key, days, stars=4.0):
        return (key, "u", "b", stars, 0, 0, 0, "", received - dt.timedelta(days=days))

    def line(seq, **event):
        return (seq, received, json.dumps(event))

    # events made up for the test
    new = {"review_id": "n", "user_id": "v", "business_id": "c", "stars": 2, "date": "2026-05-30 00:00:00"}
    reviews = [review("a", 365), review("a", 365), review("a", 2, 1.0), review("old", 366), review("late", -1), review("kept", 3)]
    feed = [line(1, review_id="n", deleted=True), line(2, **new), line(3, review_id="n", deleted=True), *[line(4 + i, review_id=k, deleted=True) for i, k in enumerate(["a", "old", "late", "none"])]]
    sources = [os.path.join(scratch_dir, n) for n in ("reviews", "feed")]
    tasks = [(reviews, tables.REVIEWS_SCHEMA, sources[0], 3), (feed, tables.REVIEW_FEED_SCHEMA, sources[1], 2)]
    first, second = tasks if reviews_first else tasks[::-1]
    root = os.path.join(scratch_dir, "job")
    as_written(spark, *first)
    os.makedirs(second[2])
    assert jobs.run_quick_removals(spark, *sources, root).count() == (0 if reviews_first else 1)
    as_written(spark, *second)
    got = jobs.run_quick_removals(spark, *sources, root).collect()
    assert sorted((r.feed_seq, r.review_id, r.stars) for r in got) == [(3, "n", 2.0), (4, "a", 1.0), (4, "a", 4.0)]
