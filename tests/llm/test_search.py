"""Exact top-k search and the permutation index against brute force over small made-up vectors."""

import numpy as np
import pytest

from leadlake.llm.neighbours import nearest_neighbours
from leadlake.llm.top_k import exact_top_k

SPARSE = "id bigint, terms array<int>, weights array<bigint>, rank string"


def test_exact_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    dense = rng.integers(-3, 4, (90, 40)) * (rng.random((90, 40)) < 0.3)
    dense[:, 0] = 1  # a term of every row
    dense[40:60] = dense[40]  # ties
    rows = [(i, np.flatnonzero(v).tolist(), v[v != 0].tolist(), "extra") for i, v in enumerate(dense)]
    odd = [(None, [1], [1], "x"), (900, None, [1], "x"), (901, [], [], None)]
    items = spark.createDataFrame(rows + odd, SPARSE)
    found = exact_top_k(items, items.where("id % 7 = 0").union(items.where("id = 7")), 5).collect()
    vectors = {i: v for i, v in enumerate(dense)} | {901: np.zeros(40, int)}
    expected = set()
    for q in (i for i in vectors if i % 7 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_searches_of_empty_tables_are_empty(spark):
    assert exact_top_k(*[spark.createDataFrame([], SPARSE)] * 2).count() == 0
    assert nearest_neighbours(*[spark.createDataFrame([], "id bigint, vector array<float>")] * 2).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.25, 1.0])
def test_permutation_index_finds_most_neighbours(spark, spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= np.exp(spread * rng.normal(size=(3000, 1)))  # lengths
    vectors[100:150] = vectors[100]
    odd = [(5000, [0.0] * 16), (5001, None), (5002, [float("nan")] * 16), (None, [1.0] * 16)]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "id bigint, vector array<double>")
    found = nearest_neighbours(items, items.where("id % 50 = 0").union(items.where("id = 100")), 10).toPandas()
    assert found.groupby("query_id").size().eq(10).all() and len(found) == 600
    expected = set()
    for q in range(0, 3000, 50):
        scores = vectors @ vectors[q]
        expected |= {(q, i) for i in np.lexsort((np.arange(3000), -scores)) if i != q and scores[i] >= np.sort(scores[np.arange(3000) != q])[-10] - 1e-12}
    hits = sum((q, i) in expected for q, i in zip(found["query_id"], found["id"]))
    assert hits >= 0.9 * len(found)
    assert found["score"].to_numpy() == pytest.approx([vectors[q] @ vectors[i] for q, i in zip(found["query_id"], found["id"])])
