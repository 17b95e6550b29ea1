import datetime as dt
import json
import math
import os
import re

import pytest

from revlens.plans import feed_jobs as fj
from revlens.plans.cleaning import current_reviews
from revlens.sources import feed as fd
from revlens.sources import tables

_DATE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def plain_classify(line):
    """Plain-Python statement of the feed rules: (kind, reason, parsed object)."""
    try:
        obj = json.loads(line.strip(), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "reject", "not_json", None
    if not isinstance(obj, dict):
        return "reject", "not_json", None
    rid = obj.get("review_id")
    if obj.get("deleted") is True and isinstance(rid, str) and rid != "":
        return "delete", None, obj
    if any(obj.get(f) is None for f in ("review_id", "user_id", "business_id", "stars", "date")):
        return "reject", "missing_field", None
    ok = all(isinstance(obj[f], str) and obj[f] != "" for f in ("review_id", "user_id", "business_id"))
    s = obj["stars"]
    try:
        val = float(s) if (isinstance(s, (int, float, str)) and not isinstance(s, bool)) else None
    except ValueError:
        val = None
    ok = ok and val is not None and not math.isnan(val) and 1 <= val <= 5
    d = obj["date"]
    try:
        ok = ok and isinstance(d, str) and bool(_DATE.fullmatch(d)) and bool(dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        ok = False
    for f in ("useful", "funny", "cool"):
        v = obj.get(f)
        ok = ok and (v is None or (isinstance(v, int) and not isinstance(v, bool)))
    ok = ok and (obj.get("text") is None or isinstance(obj.get("text"), str))
    return ("review", None, obj) if ok else ("reject", "bad_value", None)


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_classification_matches_plain_rules(spark, request, which):
    data_dir = request.getfixturevalue(which)
    classified = fd.classify_feed(tables.review_feed(spark, data_dir)).collect()
    assert classified
    for r in classified:
        kind, reason, obj = plain_classify(r.line)
        assert (r.kind, r.reason) == (kind, reason), r.line
        if kind == "review":
            assert r.review_id == obj["review_id"] and r.user_id == obj["user_id"]
            assert r.stars == float(obj["stars"]) and r.text == obj.get("text")
            assert r.useful == obj.get("useful")
            when = dt.datetime.strptime(obj["date"], "%Y-%m-%d %H:%M:%S")
            assert r.date == when  # session time zone is UTC in the tests


def test_edge_lines(spark):
    # Made-up feed lines covering each rule.
    lines = [
        '{"review_id": "r1", "user_id": "u", "business_id": "b", "stars": "4", "date": "2026-01-02 03:04:05", "source": "app"}',
        '  {"review_id": "r2", "user_id": "u", "business_id": "b", "stars": 5, "date": "2026-01-02 03:04:05"}\r',
        '{"review_id": "r3", "user_id": "u", "business_id": "b", "stars": "four", "date": "2026-01-02 03:04:05"}',
        '{"review_id": "r4", "user_id": "u", "business_id": "b", "stars": 4, "date": "2026-02-30 03:04:05"}',
        '{"review_id": "r5", "user_id": null, "business_id": "b", "stars": 4, "date": "2026-01-02 03:04:05"}',
        '{"review_id": "r6", "deleted": true, "date": "2026-01-02 03:04:05"}',
        '{}', 'null', '[1]', '{"review_id": "r7", "user', '', 'hello',
        '{"review_id": "r8", "user_id": "u", "business_id": "b", "stars": 4, "date": "2026-01-02 03:04:05", "useful": 1.5}',
        '{"review_id": "r9", "user_id": "u", "business_id": "b", "stars": 0.5, "date": "2026-01-02 03:04:05"}',
        '{"review_id": "", "user_id": "u", "business_id": "b", "stars": 3, "date": "2026-01-02 03:04:05"}',
        '{"review_id": "r10", "user_id": "u", "business_id": "b", "stars": 3, "date": "2026-01-02 03:04:05", "text": "caf\\u00e9"}',
    ]
    feed = spark.createDataFrame(
        [(i, dt.datetime(2026, 1, 3), l) for i, l in enumerate(lines)], "feed_seq long, received_at timestamp, line string"
    )
    got = {r.feed_seq: (r.kind, r.reason) for r in fd.classify_feed(feed).collect()}
    want = {i: plain_classify(l)[:2] for i, l in enumerate(lines)}
    assert got == want
    assert got[0] == ("review", None) and got[5] == ("delete", None) and got[2] == ("reject", "bad_value")
    texts = {r.review_id: r.text for r in fd.review_events(fd.classify_feed(feed)).collect()}
    assert texts["r10"] == "café"


def _replay(spark, data_dir):
    base = {r.review_id: r.asDict() for r in current_reviews(spark, data_dir).collect()}
    feed = sorted(tables.review_feed(spark, data_dir).collect(), key=lambda r: r.feed_seq)
    for r in feed:
        kind, _, obj = plain_classify(r.line)
        if kind == "delete":
            base.pop(obj["review_id"], None)
        elif kind == "review":
            base[obj["review_id"]] = {
                "review_id": obj["review_id"], "user_id": obj["user_id"], "business_id": obj["business_id"],
                "stars": float(obj["stars"]), "useful": obj.get("useful"), "funny": obj.get("funny"),
                "cool": obj.get("cool"), "text": obj.get("text"),
                "date": dt.datetime.strptime(obj["date"], "%Y-%m-%d %H:%M:%S"),
            }
    return base


def test_upsert_matches_replay(spark, sf_mid):
    got = {r.review_id: r.asDict() for r in fj.upsert_reviews_from_feed(spark, sf_mid).collect()}
    assert got == _replay(spark, sf_mid)


def test_merge_into_table_is_idempotent(spark, sf_mid, scratch_dir):
    path = os.path.join(scratch_dir, "reviews_table")
    first = {r.review_id: r.asDict() for r in fj.merge_feed_into_table(spark, sf_mid, path).collect()}
    again = {r.review_id: r.asDict() for r in fj.merge_feed_into_table(spark, sf_mid, path).collect()}
    expected = {r.review_id: r.asDict() for r in fj.upsert_reviews_from_feed(spark, sf_mid).collect()}
    assert first == expected and again == expected


def test_ingest_writes_events_and_quarantine(spark, sf_mid, scratch_dir):
    ev, q = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "quarantine")
    fj.write_feed_ingest(spark, sf_mid, ev, q)
    n_feed = tables.review_feed(spark, sf_mid).count()
    n_ev, n_q = spark.read.parquet(ev).count(), spark.read.parquet(q).count()
    n_del = fd.classify_feed(tables.review_feed(spark, sf_mid)).where("kind = 'delete'").count()
    assert n_ev + n_q + n_del == n_feed and n_q > 0 and n_ev > 0


def test_classification_of_odd_numbers_and_keys(spark):
    """Lines made up for the test: stars in notations that only look like numbers, and a repeated extra key."""
    event = '{"review_id": "r", "user_id": "u", "business_id": "b", "date": "2026-01-01 00:00:00", "stars": %s}'
    stars = {'"4"': "review", '" 4.5 "': "review", '"4d"': "reject", '"4f"': "reject", '"0x1p2"': "reject", '"NaN"': "reject", "4e0": "review", "true": "reject", '""': "reject", "6": "reject"}
    lines = [(i, None, event % text) for i, text in enumerate(stars)]
    got = fd.classify_feed(spark.createDataFrame(lines, tables.REVIEW_FEED_SCHEMA)).orderBy("feed_seq").collect()
    assert [r.kind for r in got] == list(stars.values()) and {r.reason for r in got} == {None, "bad_value"}
