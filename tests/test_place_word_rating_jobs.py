"""Place scores, distinctive words and tuned predictions: against DuckDB, plain Python and rows worked out by hand."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from revlens.operators.offsets import fit_offsets
from revlens.plans import places as pl
from revlens.plans import review_words as rw
from revlens.plans import tuned_ratings as tr
from revlens.plans.cleaning import clean_rating_requests
from revlens.plans.feed_jobs import review_feed_rejects, upsert_reviews_from_feed
from revlens.sources import tables
from sqlcheck import assert_same, normalised_rows


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_distinctive_words_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(rw.distinctive_words_by_category(spark, data_dir), data_dir, rw.DISTINCTIVE_WORDS_SQL)


def test_words_count_once_a_review_and_ties_go_by_word(spark):
    listings = spark.createDataFrame([("a", ["Food", "Bars"]), ("b", ["Food"]), ("c", [])], "business_id string, categories array<string>")
    texts = [("a", "Été été beer-2 x")] * 10 + [("b", "soup x")] * 30 + [("b", None), ("c", "soup"), (None, "soup"), ("b", "")]
    got = rw.distinctive_words(spark.createDataFrame(texts, "business_id string, text string"), listings, 3).collect()
    assert sorted((r.category, r["rank"], r.word, r.n, round(r.lift, 6)) for r in got) == [
        ("Bars", 1, "2", 10, 4.1), ("Bars", 2, "beer", 10, 4.1), ("Bars", 3, "été", 10, 4.1),
        ("Food", 1, "2", 10, 1.0), ("Food", 2, "beer", 10, 1.0), ("Food", 3, "soup", 30, 1.0),
    ]


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_scorecard_equals_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    groups, of_listing = defaultdict(set), {}
    for b in tables.businesses(spark, data_dir).collect():
        told = (b.name, b.address, b.city)
        of_listing[b.business_id] = (b.business_id,) if None in told else tuple(x.strip().lower() for x in told)
        groups[of_listing[b.business_id]].add(b.business_id)
    held = defaultdict(list)
    for r in upsert_reviews_from_feed(spark, data_dir).collect():
        if r.business_id in of_listing:
            held[of_listing[r.business_id]].append(r)
    want = []
    for place, ids in groups.items():
        rows = held[place]
        stars = [r.stars for r in rows if r.stars is not None]
        users = {r.user_id for r in rows} - {None}
        want.append((min(ids), len(ids), len(rows), len(users), sum(stars) / len(stars) if stars else None, max((r.date for r in rows), default=None)))
    got = pl.merged_place_scorecard(spark, data_dir).collect()
    assert any(r.n_listings > 1 for r in got) and normalised_rows(got) == normalised_rows(want)


def test_refreshing_places_again_changes_nothing(spark, sf_odd, scratch_dir):
    inputs = [table(spark, sf_odd) for table in (tables.reviews, tables.review_feed, tables.businesses)]
    first = normalised_rows(pl.refresh_places(*inputs, scratch_dir).collect())
    assert normalised_rows(pl.refresh_places(*inputs, scratch_dir).collect()) == first
    assert normalised_rows(pl.refresh_places(*inputs, scratch_dir, 1).collect()) == first
    rejects = spark.read.parquet(os.path.join(scratch_dir, "quarantine", "batch_id=0"))
    assert normalised_rows(rejects.collect()) == normalised_rows(review_feed_rejects(spark, sf_odd).collect())


def test_places_without_full_description_stand_alone(spark):
    rows = [("b", " Café ", "1 Rd", "X"), ("a", "CAFÉ", "1 rd", "x "), ("c", "Café", None, "X"), ("d", "Café", None, "X"), ("b", " Café ", "1 Rd", "X")]
    listings = spark.createDataFrame(rows, "business_id string, name string, address string, city string")
    assert sorted(map(tuple, pl.listing_places(listings).collect())) == [("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")]


def test_offsets_by_hand(spark):
    ratings = spark.createDataFrame([("u", "a", 5.0), ("v", "a", 3.0), ("v", "b", 1.0)], "user_id string, business_id string, stars double")
    model = fit_offsets(ratings, [(float("inf"), float("inf")), (0.0, 1.0)])
    asked = spark.createDataFrame([("u", "a"), ("v", "b"), ("w", "a"), (None, None)], "user_id string, business_id string")
    got = {(r.user_id, r.business_id): [round(x, 6) for x in r.predictions] for r in model.predict(asked).collect()}
    # the mean is 3; a is 1 above and b 2 below; u is then 1 above, v once 1 below and once as expected
    assert got == {("u", "a"): [3.0, 4.5], ("v", "b"): [3.0, 1.0], ("w", "a"): [3.0, 4.0], (None, None): [3.0, 3.0]}


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_tuned_predictions(spark, request, which, scratch_dir):
    data_dir, out = request.getfixturevalue(which), os.path.join(scratch_dir, "tuned")
    reviews = tables.reviews(spark, data_dir)
    rows = tr.tune_and_score(reviews, tables.rating_requests(spark, data_dir), tr.HELD_OUT_FROM, out).collect()
    assert len({(r.user_id, r.business_id) for r in rows}) == len(rows) and all(1 <= r.prediction <= 5 for r in rows)
    error = spark.read.parquet(f"{out}/error").first()
    assert error.n == sum(r.n for r in rows) and error.rmse <= 0.9 * error.rmse_of_mean
    asked = normalised_rows(clean_rating_requests(spark, data_dir).select("request_id", "user_id", "business_id").collect())
    scores = spark.read.parquet(f"{out}/predictions")
    assert normalised_rows(scores.drop("stars").collect()) == asked and scores.where("stars between 1 and 5").count() == len(asked)


def test_held_out_stars_change_no_prediction(spark, scratch_dir):
    day = lambda year: dt.datetime(year, 6, 1)
    old = [(f"u{i % 7}", f"b{i % 3}", float(1 + i % 5), day(2024 + i % 2)) for i in range(60)]
    columns = "user_id string, business_id string, stars double, date timestamp"
    requests = spark.createDataFrame([(1, "u1", "b1"), (2, "x", "y")], "request_id long, user_id string, business_id string")
    found = []
    for i, stars in enumerate((1.0, 5.0)):
        reviews = spark.createDataFrame([*old, ("u1", "b1", stars, day(2026)), ("new", "b2", stars, day(2026))], columns)
        found.append({r.user_id: r.prediction for r in tr.tune_and_score(reviews, requests, tr.HELD_OUT_FROM, f"{scratch_dir}/{i}").collect()})
    assert found[0] == found[1] and len(found[0]) == 2
    assert tr.tune_and_score(reviews.limit(0), requests, tr.HELD_OUT_FROM, f"{scratch_dir}/empty").count() == 0
