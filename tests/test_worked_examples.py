"""Jobs over a few made-up reviews, with results worked out by hand."""

from datetime import datetime

import pytest

from revlens.plans import cleaning, review_stats, similarity_jobs, states
from revlens.sources import tables

# r3 was edited, r4 exported twice, r5 names no known listing or user, r6 has no user
REVIEWS = [
    ("r1", "u1", "b1", 5.0, 1, "good", 1),
    ("r2", "u2", "b1", 3.0, 0, "fine", 2),
    ("r3", "u1", "b2", 4.0, 0, "", 3),
    ("r3", "u1", "b2", 2.0, 2, "changed", 4),
    ("r4", "u2", "b2", 5.0, None, None, 5),
    ("r4", "u2", "b2", 5.0, None, None, 5),
    ("r5", "u3", "b9", 1.0, 0, "lost", 6),
    ("r6", None, "b3", 4.5, 0, "who", 7),
]
STATES = {"b1": "NV", "b2": "nv ", "b3": "AZ", "b4": None}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    reviews = [(r, u, b, s, useful, 0, 0, text, datetime(2020, 1, day)) for r, u, b, s, useful, text, day in REVIEWS]
    businesses = [(b, b, None, None, s, None, None, None, None, None, None, None) for b, s in STATES.items()]
    reviewers = [(u, u, None, 1, None, 0, 0, []) for u in ("u1", "u2")]
    for name, rows in [("reviews", reviews), ("businesses", businesses), ("reviewers", reviewers)]:
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(tables.table_path(path, name))
    return path


CASES = [
    (review_stats.count_useful_reviews, None, {(2,)}),
    (review_stats.distinct_user_count, None, {(3,)}),
    (review_stats.distinct_business_count, None, {(4,)}),
    (review_stats.longest_review_length, None, {(7,)}),
    (review_stats.reviews_per_user, None, {("u1", 3), ("u2", 3), ("u3", 1)}),
    (review_stats.reviews_per_business, None, {("b1", 2), ("b2", 4), ("b3", 1), ("b9", 1)}),
    (
        review_stats.business_review_summary,
        ["business_id", "n_reviews", "n_users", "stars", "useful"],
        {("b1", 2, 2, 4.0, 1), ("b2", 4, 2, 4.0, 2), ("b3", 1, 0, 4.5, 0), ("b9", 1, 1, 1.0, 0)},
    ),
    (states.state_average_stars, None, {("AZ", 4.5, 1), ("NV", 4.0, 2), ("nv ", 4.0, 3)}),
    (states.state_review_summary, None, {("NV", 2, 6, 2, 4.0), ("AZ", 1, 1, 0, 4.5)}),
    (
        cleaning.current_reviews,
        ["review_id", "stars", "text"],
        {("r1", 5.0, "good"), ("r2", 3.0, "fine"), ("r3", 2.0, "changed"), ("r4", 5.0, None), ("r5", 1.0, "lost"), ("r6", 4.5, "who")},
    ),
    (cleaning.orphan_reviews, ["review_id"], {("r5",)}),
    (cleaning.distinct_user_business_pairs, ["user_id", "business_id"], {("u1", "b1"), ("u1", "b2"), ("u2", "b1"), ("u2", "b2"), ("u3", "b9")}),
    (cleaning.clean_businesses, ["business_id", "state"], {("b1", "NV"), ("b2", "NV"), ("b3", "AZ"), ("b4", None)}),
    (
        cleaning.review_quality_report,
        ["check", "rows"],
        {
            ("null_user_id", 1), ("null_business_id", 0), ("null_stars", 0), ("bad_stars", 0), ("null_text", 2), ("empty_text", 1),
            ("repeated_row", 1), ("repeated_review_id", 2), ("unknown_business", 1), ("unknown_user", 1),
        },
    ),
    (similarity_jobs.exact_similar_businesses, None, {("b1", "b2", 1.0)}),
    (similarity_jobs.similar_businesses_lsh, None, {("b1", "b2", 1.0)}),
    (similarity_jobs.similar_business_groups, None, {("b1", "b1", 2), ("b2", "b1", 2)}),
]


@pytest.mark.parametrize("job,columns,want", CASES, ids=[c[0].__name__ for c in CASES])
def test_worked_example(spark, data_dir, job, columns, want):
    found = job(spark, data_dir)
    rows = [tuple(r) for r in found.select(*(columns or found.columns)).collect()]
    assert len(rows) == len(want)
    assert set(rows) == want
