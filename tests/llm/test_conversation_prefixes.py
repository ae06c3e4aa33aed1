"""The tree of shared beginnings against lists of all beginnings, on invented chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tidesync.llm import conversation_prefixes

TURN = "conv_id long, turn long, role string, text string, depth string"  # depth clashes with a result column


def tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:depth])].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node: tuple) -> list[tuple]:
        return [node, *(x for child in children[node] for x in below(child))]

    rows = []
    for node, ids in members.items():
        inside = below(node)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in inside if x)
        parent = members[node[:-1]][0] if node else None
        rows.append((ids[0], len(node), parent, len(ids), len(children[node]), sum(not children[x] for x in inside), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(9)
    made = {}
    for i in range(0, 600, 3):
        made[i] = [(("user", "assistant")[k % 2], draw.choice(["", "hi", "héllo 😀", f"topic {draw.randrange(9)}"])) for k in range(draw.randint(0, 5))]
    made[2**60 + 1] = [("user", "hi")] * 40
    return made


def test_tree_equals_brute_force(spark, conversations):
    rows = [(i, k or None, role, text or None, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], TURN)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = sorted(map(tuple, conversation_prefixes.prefix_tree(turns, ids).collect()), key=repr)
    assert found == tree(conversations)


def test_shards_add_up(conversations):
    """The same conversations cut into shards of any size name the same nodes."""
    ids = sorted(conversations)
    turns = [[(f"{role}:{text}".encode(), len(text)) for role, text in conversations[i]] for i in ids]
    count = lambda size: sum((shard_counts(ids[k : k + size], turns[k : k + size]) for k in range(0, len(ids), size)), start=Counted())
    assert count(7) == count(50) == count(len(ids))


class Counted(dict):
    """Conversations per node; adding two adds them up."""

    def __add__(self, other: "Counted") -> "Counted":
        return Counted({k: self.get(k, 0) + other.get(k, 0) for k in {*self, *other}})


def shard_counts(ids: list[int], turns: list) -> Counted:
    return Counted({row[2]: row[4] for row in conversation_prefixes.shard_nodes(ids, turns)})


def test_no_conversations_and_repeated_turns(spark):
    empty = spark.createDataFrame([], TURN)
    assert conversation_prefixes.prefix_tree(empty).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "hi", "x")] * 2, TURN)
    assert sorted((r["depth"], r["n_children"]) for r in conversation_prefixes.prefix_tree(twice).collect()) == [(0, 1), (1, 1), (2, 0)]
