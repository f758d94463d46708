"""Top-k search against all inner products."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigaudit.llm import vector_search


def brute_force(rows, top):
    wanted = set()
    for query_id, query in rows:
        if query_id % 20 == 0:
            scores = sorted((-int(np.dot(query, vector)), vec_id) for vec_id, vector in rows if vec_id != query_id)
            wanted |= {(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:top], 1)}
    return wanted


@pytest.mark.parametrize("count", [15, 900])
def test_matches_all_products(spark, monkeypatch, count):
    for name, value in (("TREE_VECTORS", 300), ("LEAF_VECTORS", 10), ("QUERY_BLOCK", 20)):
        monkeypatch.setattr(vector_search, name, value)
    random.seed(8)
    rows = [(i, [random.randint(-9, 9) for _ in range(6)] if i % 3 else [3, 1, 4, 1, 5, 9]) for i in range(count)]
    data = spark.createDataFrame([*rows, (5_000, None)], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(data, F.col("vec_id") % 20 == 0)
    assert {tuple(row) for row in found.collect()} == brute_force(rows, 20)


def test_tree_search_is_exact():
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, size=(40, 8))
    points = centres[rng.integers(40, size=8_000)] + rng.integers(-5, 5, size=(8_000, 8))
    ids = np.arange(8_000) * 3
    tree = vector_search.build_page(np.arange(8_000), points.astype(float), points.mean(axis=0))
    best, found = vector_search.search(tree, points, ids, points[:50], np.full(50, -1), 20)
    for query, scores, places in zip(points[:50], best, found, strict=True):
        order = np.lexsort((ids, -(points @ query)))[:20]
        assert places.tolist() == order.tolist()
        assert scores.tolist() == (points @ query)[order].tolist()


@pytest.mark.parametrize("size", [6_400_000, 2 ** 30, 2 ** 40])
def test_scores_of_large_components_are_exact(spark, size):
    """Components of 1e5 in steps of 1/64, and products that pass 2^53 and 2^63."""
    random.seed(3)
    rows = [(i, [random.randint(-size, size) for _ in range(5)]) for i in range(700)]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0)
    wanted, end = set(), 2 ** 63 - 1
    for query_id, query in rows[::20]:
        scores = sorted((-max(-end, min(end, sum(a * b for a, b in zip(query, vector, strict=True)))), vec_id)
                        for vec_id, vector in rows if vec_id != query_id)
        wanted |= {(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:20], 1)}
    assert {tuple(row) for row in found.collect()} == wanted


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3]), (1, [3]), (2, [1, 1, 9]), (3, []), (4, [1, None]), (None, [5, 5])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(data, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 3), (0, 4, 3, 0)]


def test_quantised_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = data.select(vector_search.quantised(F.col("embedding"))).collect()
    assert [row[0] for row in found] == [[32, -1], None, None, None, None]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_inner_products(none, F.col("vec_id") % 20 == 0).collect() == []
