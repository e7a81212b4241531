"""Vector operations against brute force, with unusable, repeated and equal vectors."""

import numpy as np
import pytest

from rulestream.llm import vector_dedup
from rulestream.llm.ann import nearest
from rulestream.llm.vector_dedup import linked_vectors
from rulestream.llm.vectors import codes


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((600, 16)).astype(np.float32)
    x[100:160] = x[7] + 0.12 * rng.standard_normal((60, 16))
    x[200:230] = x[8]
    rows = [(i, [float(v) for v in r], i) for i, r in enumerate(x)]
    odd = [(900, None, 0), (920, [0.0] * 16, 0), (940, [float("nan")] * 16, 0), (960, [None] * 16, 0), (None, rows[1][1], 0), rows[3]]
    return x.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n_links int")


def test_nearest(vectors):
    x, df = vectors
    got = {}
    for r in nearest(df, "vec_id % 20 = 0", 20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 600, 20)) and {len(v) for v in got.values()} == {20}
    found = 0
    for q, best in got.items():
        score = x @ x[q]
        assert best == sorted(best, key=lambda p: (-p[1], p[0]))
        assert np.allclose([s for _, s in best], score[[i for i, _ in best]])
        score[q] = -np.inf
        found += len({i for i, _ in best} & set(np.lexsort((np.arange(600), -score))[:20]))
    assert found >= 0.9 * 20 * len(got)
    assert nearest(df.limit(0), "vec_id % 20 = 0").count() == 0


@pytest.mark.parametrize("n, size", [(1, 8), (2, 8), (21, 8), (90, 8), (3000, 384)])
def test_nearest_in_small_tables_and_many_dimensions(spark, n, size):
    x = np.random.default_rng(n).standard_normal((n, size))
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>")
    asked = range(0, n, 20 if n > 90 else 1)
    got = {}
    for r in nearest(df, f"vec_id % {asked.step} = 0").collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert all(len(got.get(q, ())) == min(20, n - 1) for q in asked)
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    found = sum(len(got.get(q, set()) & set(np.argsort(-score[q])[: min(20, n - 1)])) for q in asked)
    assert found >= 0.9 * min(20, n - 1) * len(asked)


def test_linked_vectors(vectors):
    x, df = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    rows = linked_vectors(df).collect()
    got = {r["vec_id"]: r for r in rows}
    assert len(rows) == 606
    assert [got[i]["n_links"] for i in range(600)] == linked.sum(axis=1).tolist()
    assert all(got[i]["component_id"] == got[j]["component_id"] for i, j in zip(*np.nonzero(linked)))
    assert all(got[i]["kept"] and got[i]["n_links"] == 0 for i in (900, 920, 940, 960, None))
    assert linked_vectors(df.limit(0)).count() == 0


def turned(x, cosine, rng):
    """Vectors of length one at the given cosine to those of ``x``."""
    aside = rng.standard_normal(x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    return cosine * x + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)


@pytest.mark.parametrize("block", [1024, 16])
def test_links_between_tight_groups(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(6)
    one = turned(np.eye(1, 64), 1, rng)
    x = np.concatenate([turned(np.repeat(c, 40, axis=0), 0.998, rng) for c in (one, turned(one, 0.965, rng))])
    near = x @ x.T
    assert near[:40, :40].min() > near[:40, 40:].max() and (near[:40, 40:] >= 0.95).sum() > 1000
    rows = linked_vectors(spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["n_links"] for r in rows} == dict(enumerate(((near >= 0.95).sum(axis=1) - 1).tolist()))
    assert {r["component_id"] for r in rows} == {0}


@pytest.mark.parametrize("planes", [5, 10, 15])
def test_isolated_pairs_meet_in_tables_of_any_size(planes):
    rng = np.random.default_rng(planes)
    x = rng.standard_normal((1000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = turned(x, 0.95, rng)
    met = np.zeros(len(x), bool)
    for tree in range(vector_dedup.trees_needed(0.95, planes)):
        met |= codes(x, tree, planes) == codes(y, tree, planes)
    assert met.sum() >= 998
