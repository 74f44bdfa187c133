"""Vector search against brute force, with vectors that take no part."""

import numpy as np
import pytest

from lendscope.llm.impact_index import impact_index, top_inner_products
from lendscope.llm.shards import finite_vectors, nearest
from lendscope.llm.vp_tree import nearest_vectors, tree_index

SCHEMA = "vec_id long, embedding array<float>, score int"
EVERY_TENTH = "vec_id % 10 = 0"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(12, size=600)] + 0.4 * rng.normal(size=(600, 16))).astype(np.float32) / 6
    x[200:260] = x[200]
    return x


def table(spark, vectors):
    odd = [(1000, None, 1), (1010, [float("nan")] * 16, 1), (1020, [None] * 16, 1), (1030, [], 1),
           (None, [1.0] * 16, 1), (1040, [float("inf")] + [0.0] * 15, 1), (1050, [1.0, 2.0], 1)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + odd + rows[:5], SCHEMA)


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def brute(scores, k, q):
    order = [i for i in np.lexsort((np.arange(len(scores)), scores)) if i != q]
    return [(i, scores[i]) for i in order[:k]]


def test_factor_one_is_exact_and_the_default_finds_most(spark, vectors):
    x = vectors.astype(float)
    want = {q: brute(np.sqrt(((x - x[q]) ** 2).sum(1)), 10, q) for q in range(0, 600, 10)}
    exact = found(nearest_vectors(table(spark, vectors), EVERY_TENTH, relax=1.0, shard_rows=200))
    assert exact == {q: [(i, pytest.approx(s, abs=1e-12)) for i, s in v] for q, v in want.items()}
    near = found(nearest_vectors(table(spark, vectors), EVERY_TENTH, shard_rows=200))
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in near[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)


def test_top_inner_products_are_exact(spark, vectors):
    x = np.floor(vectors.astype(float) * 256).astype(int)
    got = found(top_inner_products(table(spark, vectors), EVERY_TENTH, shard_rows=200))
    assert got == {q: [(i, -s) for i, s in brute(-(x @ x[q]), 5, q)] for q in range(0, 600, 10)}


def test_proof_stops_early_on_vectors_with_few_large_components():
    rng = np.random.default_rng(1)
    x = (rng.integers(-2, 3, (500, 20)) * 1.0)
    x[np.arange(500), rng.integers(20, size=500)] = rng.integers(800, 1000, 500)
    at, best = impact_index()(np.arange(500), x)(np.arange(0, 500, 25), x[::25], 3)
    for row, q in enumerate(range(0, 500, 25)):
        assert list(zip(at[row], -best[row])) == brute(-(x @ x[q]), 3, q)


def test_products_that_doubles_would_round_keep_their_order():
    rng = np.random.default_rng(2)
    x = 2.0**28 + rng.integers(-2, 3, (400, 4))
    x[:, 3] = rng.integers(-2, 3, 400)
    at, best = impact_index()(np.arange(400), x)(np.arange(0, 400, 40), x[::40], 5)
    whole = x.astype(np.int64)
    for row, q in enumerate(range(0, 400, 40)):
        assert list(zip(at[row], -best[row])) == brute(-(whole @ whole[q]), 5, q)


def test_impacts_without_segments_change_nothing():
    x = np.zeros((30, 3))
    x[:20, 0] = np.arange(20) // 2 * 10  # every value twice, and ten zero vectors
    at, best = impact_index(levels=40)(np.arange(30), x)(np.array([19, 25]), x[[19, 25]], 3)
    assert at.tolist() == [[18, 16, 17], [0, 1, 2]] and best.tolist() == [[8100, 7200, 7200], [0, 0, 0]]


def test_few_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1)], SCHEMA)
    two = spark.createDataFrame([(0, [1.0, 2.0], 1), (3, [1.0, 1.0], 1)], SCHEMA)
    for search in (nearest_vectors, top_inner_products):
        assert search(one.limit(0), EVERY_TENTH).count() == 0
        assert search(one, EVERY_TENTH).count() == 0
        assert [r.vec_id for r in search(two, EVERY_TENTH).collect()] == [3]


def test_blocks_and_batches_change_nothing(spark, vectors):
    """Shards and queries that are spread over several Arrow batches and blocks give the same rows."""
    rows = finite_vectors(table(spark, vectors))
    whole = found(nearest(rows, EVERY_TENTH, 4, tree_index(1.0), False))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        cut = found(nearest(rows, EVERY_TENTH, 4, tree_index(1.0), False, shard_rows=90, query_block=3))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(whole) == 60 and cut == {q: [(i, pytest.approx(s, abs=1e-12)) for i, s in v] for q, v in whole.items()}
