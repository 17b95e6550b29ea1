import pytest
import xxhash

from revlens.operators import similarity as sim
from revlens.plans import similarity_jobs as jobs
from sqlcheck import sql_rows

# Small made-up edge table: repeated edges, null ids, a one-member set and
# non-ASCII member ids.
EDGES = [
    ("b1", "u1"), ("b1", "u2"), ("b1", "u2"), ("b1", "u3"),
    ("b2", "u2"), ("b2", "u3"),
    ("b3", "ü-ser"), ("b3", "用户"),
    ("b4", "u9"),
    ("b5", None), (None, "u1"),
]


def _hash(member, seed, k):
    """Spark's xxhash64 starts from seed 42 and hashes each value with the hash before it as the seed."""
    base = xxhash.xxh64_intdigest(member.encode("utf-8"), xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42))
    value = xxhash.xxh64_intdigest(k.to_bytes(4, "little"), xxhash.xxh64_intdigest(base.to_bytes(8, "little"), 42))
    return value - 2**64 if value >= 2**63 else value


def _brute_signatures(n_hashes, seed):
    sets = {}
    for s, m in EDGES:
        if s is not None and m is not None:
            sets.setdefault(s, set()).add(m)
    return {s: [min(_hash(m, seed, k) for m in ms) for k in range(n_hashes)] for s, ms in sets.items()}


@pytest.mark.parametrize("n_hashes", [1, 12, 75, 151])
def test_signatures_equal_brute_force(spark, n_hashes):
    edges = spark.createDataFrame(EDGES, "business_id string, user_id string")
    got = {r.business_id: list(r.signature) for r in sim.minhash_signatures(edges, "business_id", "user_id", n_hashes, 7).collect()}
    assert got == _brute_signatures(n_hashes, 7)


def test_bands_cut_consecutive_values(spark):
    edges = spark.createDataFrame(EDGES, "business_id string, user_id string")
    sig = sim.minhash_signatures(edges, "business_id", "user_id", 12, 7)
    got = {(r.business_id, r.band): list(r.bucket) for r in sim.lsh_bands(sig, "business_id", 4, 3).collect()}
    want = {
        (s, b): values[b * 3:(b + 1) * 3]
        for s, values in _brute_signatures(12, 7).items()
        for b in range(4)
    }
    assert got == want


def test_candidate_pairs_share_a_bucket(spark):
    edges = spark.createDataFrame(EDGES, "business_id string, user_id string")
    sig = sim.minhash_signatures(edges, "business_id", "user_id", 12, 7)
    banded = sim.lsh_bands(sig, "business_id", 4, 3)
    got = {(r.id_1, r.id_2) for r in sim.lsh_candidate_pairs(banded, "business_id").collect()}
    brute = _brute_signatures(12, 7)
    ids = sorted(brute)
    want = {
        (x, y)
        for i, x in enumerate(ids)
        for y in ids[i + 1:]
        if any(brute[x][b * 3:(b + 1) * 3] == brute[y][b * 3:(b + 1) * 3] for b in range(4))
    }
    assert got == want


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_banding_finds_similar_businesses(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = sql_rows(data_dir, jobs.EXACT_SIMILAR_BUSINESSES_SQL)
    want = {(a, b): round(similarity, 12) for a, b, similarity in rows}
    found = jobs.similar_businesses_lsh(spark, data_dir).collect()
    got = {(r.business_id_1, r.business_id_2): round(r.similarity, 12) for r in found}
    assert len(got) == len(found)
    assert got.items() <= want.items()
    assert len(got) >= 0.99 * len(want)


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_candidates_are_few_and_hold_the_similar(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = sql_rows(data_dir, jobs.PAIR_OVERLAP_SQL)
    overlap = {(a, b): similarity for a, b, similarity in rows}
    found = [tuple(r) for r in jobs.lsh_candidate_pairs(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and all(a < b for a, b in found)
    similar = {p for p, s in overlap.items() if s >= 0.5}
    faint = {p for p, s in overlap.items() if s <= 0.1}
    assert len(similar - set(found)) <= 0.01 * len(similar)
    assert len(faint & set(found)) <= max(3, 0.1 * len(faint))
    assert all(p in overlap for p in found)


def test_report_lines_follow_id_order(spark, sf_mid):
    pairs = sorted(tuple(r) for r in jobs.similar_businesses_lsh(spark, sf_mid).collect())
    lines = {r.line_no: r.line for r in jobs.similar_businesses_report_lines(spark, sf_mid).collect()}
    assert lines == dict(enumerate(["business_id_1, business_id_2, similarity", *(f"{a},{b},{s}" for a, b, s in pairs)], 1))
