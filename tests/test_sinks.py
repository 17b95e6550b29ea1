import json
import os

from pyspark.sql import functions as F

from revlens.plans import rating_jobs, states
from revlens.plans import review_stats as rs
from revlens.sources import sinks


def _read_text(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in parts)


def test_profile_report_is_one_json_object(spark, sf_mid, scratch_dir):
    out = os.path.join(scratch_dir, "profile")
    profile = rs.review_profile_report(spark, sf_mid)
    sinks.write_profile_json(profile, out)
    text = _read_text(out).strip()
    obj = json.loads(text)
    assert list(obj) == [
        "n_review_useful", "n_review_5_star", "n_characters", "n_user",
        "top20_user", "n_business", "top20_business",
    ]
    row = profile.collect()[0]
    assert obj["n_user"] == row.n_user
    assert obj["top20_user"] == [[s.user_id, s.n] for s in row.top20_user]
    assert obj["top20_business"] == [[s.business_id, s.n] for s in row.top20_business]


def test_empty_reviews_profile_has_zeros(spark, sf_mid):
    empty = spark.read.parquet(os.path.join(sf_mid, "reviews.parquet")).where(F.lit(False))
    row = rs.review_profile(empty).collect()[0]
    assert (row.n_review_useful, row.n_review_5_star, row.n_characters, row.n_user, row.n_business) == (0, 0, 0, 0, 0)
    assert row.top20_user == [] and row.top20_business == []


def test_csv_sorted_with_header(spark, scratch_dir):
    out = os.path.join(scratch_dir, "csv")
    df = spark.createDataFrame([("b", 2.0), ("a", 1.5), ("c", 3.0)], "state string, stars double")
    sinks.write_csv(df, out, order_by=[F.desc("stars")])
    assert _read_text(out).splitlines() == ["state,stars", "c,3.0", "b,2.0", "a,1.5"]


def _csv_lines(folder):
    """Lines of all files in order, with the header once."""
    lines = _read_text(folder).splitlines()
    return lines[:1] + [x for x in lines[1:] if x != lines[0]]


def test_predictions_are_written_in_request_order_without_the_request(spark, scratch_dir):
    out = os.path.join(scratch_dir, "predictions")
    rows = spark.createDataFrame([(3, "c", "x", 2.5), (1, "a", "y", 4.0), (2, "b", "z", 1.0)], "request_id long, user_id string, business_id string, stars double")
    rating_jobs.write_predictions(rows, out)
    assert _csv_lines(out) == ["user_id,business_id,stars", "a,y,4.0", "b,z,1.0", "c,x,2.5"]


def test_state_averages_are_written_by_rank(spark, scratch_dir):
    reviews = spark.createDataFrame([("x", 2.0), ("x", 3.0), ("y", 5.0), ("z", None), ("w", 1.0)], "business_id string, stars double")
    listings = spark.createDataFrame([("x", "NV"), ("x", "NV"), ("y", "AZ"), ("z", "OH")], "business_id string, state string")
    out = os.path.join(scratch_dir, "states")
    states.write_state_averages(states.state_averages(reviews, listings), out)
    assert _csv_lines(out) == ["state,stars", "AZ,5.0", "NV,2.5"]
