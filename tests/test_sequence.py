"""Bucketed per-group helpers agree with a brute-force computation.

Rows are generated here with one hot group holding most of them, so the
carries between buckets are exercised.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidesync.operators.sequence import prefix_max_before, prefix_sums, previous_row, top_k_per_group


def make_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    orders = rnd.sample(range(1, 10 * n), n)
    out = []
    for o in orders:
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([None, rnd.randint(-50, 50)])
        out.append((g, o, v))
    return out


def brute_prev(data):
    by = {}
    for g, o, v in sorted(data, key=lambda r: r[1]):
        by.setdefault(g, []).append((o, v))
    prev, sums, maxes = {}, {}, {}
    for g, items in by.items():
        total, best = 0, None
        for i, (o, v) in enumerate(items):
            prev[o] = items[i - 1][1] if i else "none"
            maxes[o] = best
            total += v or 0
            sums[o] = (total, i + 1)
            if v is not None:
                best = v if best is None else max(best, v)
    return prev, sums, maxes


@pytest.mark.parametrize("seed,buckets", [(1, 3), (2, 7), (3, 256)])
def test_helpers_match_brute_force(spark, seed, buckets):
    data = make_rows(seed)
    df = spark.createDataFrame(data, "g string, o bigint, v bigint")
    prev, sums, maxes = brute_prev(data)

    got_prev = previous_row(df, ["g"], "o", ["v"], buckets=buckets).collect()
    for r in got_prev:
        expected = prev[r["o"]]
        if expected == "none":
            assert not r["prev_exists"]
        else:
            assert r["prev_exists"] and r["prev_v"] == expected

    got_sums = prefix_sums(df, ["g"], "o", {"s": F.coalesce(F.col("v"), F.lit(0))}, buckets=buckets).collect()
    for r in got_sums:
        assert (r["s"], r["rn"]) == sums[r["o"]]
        assert r["s_before"] == r["s"] - (r["v"] or 0)

    got_max = prefix_max_before(df, ["g"], "o", "v", buckets=buckets).collect()
    for r in got_max:
        assert r["max_before"] == maxes[r["o"]]
    assert len(got_prev) == len(got_sums) == len(got_max) == len(data)


def test_top_k_per_group(spark):
    data = make_rows(9)
    df = spark.createDataFrame(data, "g string, o bigint, v bigint")
    got = top_k_per_group(df, ["g"], [F.col("o").desc()], 5, F.col("o"), salts=4).collect()
    by = {}
    for g, o, _ in data:
        by.setdefault(g, []).append(o)
    expected = {(g, o, i + 1) for g, os in by.items() for i, o in enumerate(sorted(os, reverse=True)[:5])}
    assert {(r["g"], r["o"], r["rank"]) for r in got} == expected
