"""Run detection against a search of all distances, on invented texts that loop."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tidesync.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs, by comparing words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b, p) for (a, b), p in found.items() if b - a >= 12)


def binary(draw: random.Random) -> list[int]:
    return [draw.randrange(2) for _ in range(draw.randint(0, 250))]


def looping(draw: random.Random) -> list[int]:
    period = [draw.randrange(3) for _ in range(draw.randint(1, 60))]
    return [draw.randrange(3) for _ in range(9)] + (period * 6)[: draw.randint(1, 6 * len(period))] + [draw.randrange(3) for _ in range(9)]


def touching(draw: random.Random) -> list[int]:
    """Pieces of one short loop next to each other, between which longer periods hide."""
    period = [draw.randrange(3) for _ in range(draw.randint(1, 4))]
    return [x for _ in range(draw.randint(2, 6)) for x in (period * 30)[draw.randint(0, 3) :][: draw.randint(1, 80)]]


@pytest.mark.parametrize("made", [binary, looping, touching])
def test_runs_of_random_texts(made):
    draw = random.Random(3)
    texts = [made(draw) for _ in range(300)]
    found = periodic_runs.runs_of_texts([np.array(x, np.int64) for x in texts])
    assert [[tuple(r) for r in runs.tolist()] for runs in found] == [all_runs(x) for x in texts]


def test_runs_of_fibonacci_words():
    a, b = [0], [0, 1]
    while len(b) < 600:
        a, b = b, b + a
    assert [tuple(r) for r in periodic_runs.find_runs(np.array(b)).tolist()] == all_runs(b)


def test_documents_with_odd_rows(spark):
    loop = "all work and no play " * 5
    rows = [(1, f"Start {loop}end", 7), (2, None, 7), (3, "", 7), (None, "x\n" * 30, 7), (5, "no loop here", 7), (5, "no loop here", 7), (2**60 + 1, "y " * 200_000, 7)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, period int")).collect()
    of = {r["doc_id"]: r for r in found}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert len(found) == len(rows) and set(of) == {x for x, _, _ in rows}
    assert tuple(of[1])[1:] == (1, 1, 25, 5, 5000, sha("1,25,5\n"), sha("Start all work and no play end"))
    assert tuple(of[2])[1:] == tuple(of[3])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert tuple(of[None])[1:5] == (1, 0, 30, 1) and of[None]["collapsed_sha256"] == sha("x")
    assert of[5]["collapsed_sha256"] == sha("no loop here") and of[2**60 + 1]["length"] == 200_000


def test_no_documents(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
