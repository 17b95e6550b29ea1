"""Jobs along time against DuckDB, plain Python and rows worked out by hand."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from revlens.operators.timelines import as_of, close_in_time, running_totals
from revlens.plans import feed_jobs as fj
from revlens.plans import history as h
from revlens.plans.cleaning import current_reviews
from revlens.sources import feed as fd
from revlens.sources import tables
from sqlcheck import assert_same, normalised_rows

CASES = [
    (h.review_bursts, h.REVIEW_BURSTS_SQL),
    (h.longest_review_streaks, h.LONGEST_REVIEW_STREAKS_SQL),
    (h.stars_by_place_and_year, h.STARS_BY_PLACE_AND_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_close_rows_equal_all_pairs(spark):
    rng, start = random.Random(3), dt.datetime(2026, 3, 1)
    # most rows are in one place and several share a moment; gaps of exactly an hour and two hours are common
    rows = [(i, rng.choice("aaaab"), rng.choice("uvwxyz"), start + dt.timedelta(minutes=30 * rng.randrange(400))) for i in range(500)]
    want = {}
    for i, place, actor, at in rows:
        near = [r[2] for r in rows if r[1] == place and r[2] != actor and abs(r[3] - at) <= dt.timedelta(hours=1)]
        if near:
            want[i] = (len(near), len(set(near)))
    df = spark.createDataFrame(rows, "id long, place string, actor string, at timestamp")
    assert {r.id: (r.n_close, r.n_actors) for r in close_in_time(df, "place", "actor", "at").collect()} == want
    assert close_in_time(df.limit(0), "place", "actor", "at").count() == 0


def test_running_totals_carry_over_chunks(spark):
    rows = [("k", t, 1) for t in range(0, 100, 7)] + [("l", 5, 10)]
    got = running_totals(spark.createDataFrame(rows, "key string, at long, n long"), "key", "at", [], ["n"], chunk=10).collect()
    assert sorted(tuple(r) for r in got) == [("k", 7 * i, i + 1) for i in range(15)] + [("l", 5, 10)]


def test_version_in_force(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    versions = spark.createDataFrame([("a", day(2), 1.0), ("a", day(2), 3.0), ("a", day(2), None), ("a", day(5), None), (None, day(1), 2.0)], "key string, since timestamp, stars double")
    events = spark.createDataFrame([(1, "a", day(1)), (2, "a", day(2)), (3, "a", day(4)), (4, "a", day(6)), (5, "b", day(6)), (6, None, day(6)), (3, "a", day(4))], "id long, key string, at timestamp")
    got = as_of(events, versions, "key", "at", [F.col("since"), F.col("stars")], {"since": "old", "stars": "old_stars"}).collect()
    want = [(1, None, None), (2, day(2), 3.0), (3, day(2), 3.0), (3, day(2), 3.0), (4, day(5), None), (5, None, None), (6, None, None)]
    assert sorted((r.id, r.old, r.old_stars) for r in got) == want


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_feed_events_and_old_versions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    versions = {}
    for r in tables.reviews(spark, data_dir).collect():
        versions.setdefault(r.review_id, []).append(((r.date, -1.0 if r.stars is None else r.stars), r.stars))
    want = []
    for e in fd.classify_feed(tables.review_feed(spark, data_dir)).where("kind <> 'reject'").collect():
        held = [v for v in versions.get(e.review_id, []) if v[0][0] <= e.received_at]
        date, stars = (max(held, key=lambda v: v[0])[0][0], max(held, key=lambda v: v[0])[1]) if held else (None, None)
        want.append((e.feed_seq, e.review_id, e.kind, e.stars, date, stars))
    got = h.feed_events_with_old_version(spark, data_dir).collect()
    assert any(r.old_date for r in got) and normalised_rows(got) == normalised_rows(want)


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_changes_by_feed_equal_a_full_comparison(spark, request, which):
    data_dir = request.getfixturevalue(which)
    before, after = ({r.review_id: r for r in job(spark, data_dir).collect()} for job in (current_reviews, fj.upsert_reviews_from_feed))
    exported = {r.review_id: r["count"] for r in tables.reviews(spark, data_dir).groupBy("review_id").count().collect()}
    want = []
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        columns = sorted(c for c in old.asDict() if old[c] != new[c]) if old and new else []
        if columns or not (old and new):
            want.append((key, "changed" if columns else "removed" if old else "added", columns, exported.get(key, 0)))
    assert normalised_rows(h.reviews_changed_by_feed(spark, data_dir).collect()) == normalised_rows(want)


def test_merging_a_delivery_again_changes_nothing(spark, sf_odd, scratch_dir):
    path = os.path.join(scratch_dir, "reviews")
    first = normalised_rows(fj.merge_feed_into_table(spark, sf_odd, path).collect())
    assert first == normalised_rows(fj.upsert_reviews_from_feed(spark, sf_odd).collect())
    assert normalised_rows(fj.merge_feed_into_table(spark, sf_odd, path).collect()) == first
    assert normalised_rows(fj.merge_feed_into_table(spark, sf_odd, path, 1).collect()) == first


def test_streaks_cross_years_and_prefer_the_earliest(spark):
    days = [("u", d) for d in ("2025-12-28", "2025-12-29", "2026-01-05", "2026-01-11", "2026-02-02", "2026-02-09", "2026-02-16")]
    rows = [(u, dt.datetime.fromisoformat(d)) for u, d in [*days, ("v", "1969-12-31"), (None, "2026-01-01")]]
    got = h.longest_streaks(spark.createDataFrame(rows, "user_id string, date timestamp")).collect()
    assert sorted(map(tuple, got)) == [("u", 3, dt.date(2025, 12, 22), dt.date(2026, 1, 5)), ("v", 1, dt.date(1969, 12, 29), dt.date(1969, 12, 29))]
