"""Exact search for the highest inner products against products with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from tidesync.llm import product_search

VECTOR = "vec_id long, embedding array<float>, length string"  # length clashes with a column of the search


def highest(rows: dict[int, np.ndarray], asked: list[int], k: int) -> list[tuple[int, int, int, int]]:
    found = []
    for q in asked:
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(rows[q], x, strict=True)), i) for i, x in rows.items() if i != q and len(x) == len(rows[q]))
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_search_equals_brute_force(spark, spread):
    """Groups of alike vectors, of equal or very different lengths, with copies and ties."""
    draw = np.random.default_rng(5)
    centre = draw.normal(size=(8, 12))
    rows = [((centre[i % 8] + 0.2 * draw.normal(size=12)) * np.exp(spread * draw.normal())).astype(np.float32).tolist() for i in range(300)]
    rows += [rows[0]] * 15 + [[0.0] * 12, [1.0] * 5, [2.0] * 5]
    table = [(i, x, "x") for i, x in enumerate(rows)]
    table += [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] * 12, "x"), (903, [float("inf")] * 12, "x"), (None, rows[1], "x")]
    vectors = product_search.whole_numbers(spark.createDataFrame(table, VECTOR), 1024)
    asked = [*range(0, 300, 20), 315, 316]
    found = product_search.highest_products(vectors.where(vectors["vec_id"].isin(asked)), vectors, 10, bucket=40, block=5).collect()
    whole = {i: np.floor(np.array(x, float) * 1024) for i, x in enumerate(rows)}
    assert sorted(map(tuple, found)) == highest(whole, asked, 10)


def test_large_numbers_stay_exact(spark):
    rows = {i: [2**40 + i, 2**22 + i, -i] for i in range(30)}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, numbers array<long>")
    scores = {i: min(sum(a * b for a, b in zip(rows[0], x, strict=True)), 2**63 - 1) for i, x in rows.items() if i}
    best = sorted(scores, key=lambda i: (-scores[i], i))[:3]
    found = product_search.highest_products(table.where("vec_id = 0"), table, 3, bucket=10).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(i, scores[i]) for i in best]


def test_no_vectors_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, numbers array<long>")
    some = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (2, [3, 4]), (2, [3, 4])], empty.schema)
    assert product_search.highest_products(empty, some).count() == product_search.highest_products(some, empty).count() == 0
    found = product_search.highest_products(some.where("vec_id = 1"), some).collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [(1, 2, 11)] * 2
