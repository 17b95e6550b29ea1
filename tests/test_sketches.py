import math

import pytest

from revlens.plans import sketches as sk
from sqlcheck import sql_rows


def _close(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_distinct_users_within_tolerance(spark, request, which):
    d = request.getfixturevalue(which)
    exact = sql_rows(d, "SELECT count(DISTINCT user_id) FROM reviews")[1][0][0]
    assert _close(sk.approx_distinct_users(spark, d).first().n, exact)


def test_distinct_users_by_state(spark, sf_mid):
    _, rows = sql_rows(
        sf_mid,
        """WITH l AS (SELECT business_id, any_value(nullif(upper(trim(state)), '')) AS state FROM businesses GROUP BY 1)
           SELECT l.state, count(DISTINCT r.user_id) FROM reviews r JOIN l ON l.business_id = r.business_id
           WHERE l.state IS NOT NULL AND r.user_id IS NOT NULL GROUP BY 1""",
    )
    exact = dict(rows)
    got = {r.state: r.n_users for r in sk.approx_distinct_users_by_state(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[s], exact[s]) for s in exact)


def test_top_businesses_rules(spark, sf_mid):
    _, rows = sql_rows(sf_mid, "SELECT business_id, count(*) FROM reviews WHERE business_id IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.business_id: r.n for r in sk.approx_top_businesses(spark, sf_mid).collect()}
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[b] >= 0.009 * n and abs(got[b] - exact[b]) <= 0.001 * n for b in got)


def test_length_quantiles_rank_error(spark, sf_mid):
    _, rows = sql_rows(sf_mid, "SELECT length(text) FROM reviews WHERE text IS NOT NULL ORDER BY 1")
    lengths = [r[0] for r in rows]
    m = len(lengths)
    got = {r.q: r.length for r in sk.approx_review_length_quantiles(spark, sf_mid).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        target = math.ceil(q * m)
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m
