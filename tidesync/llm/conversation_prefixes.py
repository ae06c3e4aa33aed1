"""Build the tree of all beginnings that conversations share.

Every distinct sequence of first turns is a node. The tree shows how many
conversations go through each beginning, where they end or part, and how much
text is stored or computed more than once.

Conversations are cut into shards by id. A shard is indexed by column: for each
position and turn, a bitset of the conversations that have this turn there. The
conversations of a node are a bitset too. Intersected with the turns at the
next position it yields the node's children, depth first, without comparing any
two conversations. Counting its bits gives the number of conversations.

A node is named by a hash of its turns, so shards agree on it. What they found
is added up per node, a few rows for each shard, however many conversations
share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.llm.storage import stored

SHARD_CONVERSATIONS = 4096
#: A shard also ends once it holds this many turns.
SHARD_TURNS = 1 << 16

LOCAL = "shard long, place int, node binary, depth int, members int, first long, ended int, ends string, chars long"
SHARE = "node binary, shard long, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of one shard, parents before their children, as rows of ``LOCAL``.

    ``ids`` are ascending; ``turns`` holds the digest and size of each turn.
    """
    having: dict[tuple[int, bytes], int] = {}
    going_on: dict[int, int] = {}
    for number, row in enumerate(turns):
        for position, (turn, _) in enumerate(row):
            having[position, turn] = having.get((position, turn), 0) | 1 << number
            going_on[position] = going_on.get(position, 0) | 1 << number
    place, waiting = 0, [(hashlib.blake2b(digest_size=16).digest(), 0, (1 << len(ids)) - 1, 0)]
    while waiting:
        node, depth, members, chars = waiting.pop()
        going = members & going_on.get(depth, 0)
        ending, ended = members ^ going, []
        while ending:
            ended.append(ids[(ending & -ending).bit_length() - 1])
            ending &= ending - 1
        yield ids[0], place, node, depth, members.bit_count(), ids[(members & -members).bit_length() - 1], len(ended), ",".join(map(str, ended)), chars
        place += 1
        while going:
            turn, size = turns[(going & -going).bit_length() - 1][depth]
            child = members & having[depth, turn]
            waiting.append((hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1, child, size))
            going ^= child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into shards of whole conversations and list the nodes of each."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv_id, turn, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars")), strict=True):
            if not ids or ids[-1] != conv_id:
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield _batch(list(shard_nodes(ids, turns)), LOCAL)
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, chars))
                held += 1
    if ids:
        yield _batch(list(shard_nodes(ids, turns)), LOCAL)


def _share(rows: pa.Table) -> pa.Table:
    """What one shard adds to each of its nodes.

    A node's own text and its place among the leaves and children are counted
    by one shard only, that of its smallest conversation.
    """
    nodes = rows.sort_by("place").to_pylist()
    path: list[int] = []  # conv_id of the nodes above, by depth
    parents: list[int | None] = []
    for r in nodes:
        del path[r["depth"] :]
        parents.append(path[-1] if path else None)
        path.append(r["conv_id"])
    below: dict[int, list[int]] = {}  # children, leaves and saved text found below, by depth of the parent
    found = []
    for r, parent in zip(reversed(nodes), reversed(parents), strict=True):
        own, depth = r["conv_id"] == r["first"], r["depth"]
        children, leaves, saved = below.pop(depth, (0, 0, 0))
        leaves += own and r["n_convs"] == r["n_ended"]
        saved += own * (r["n_convs"] - 1) * r["chars"]
        above = below.setdefault(depth - 1, [0, 0, 0])
        above[0] += own
        above[1] += leaves
        above[2] += saved
        found.append((r["node"], r["shard"], r["conv_id"], depth, parent, r["n_convs"], children, leaves, saved, r["ends"]))
    return pa.Table.from_batches([_batch(found, SHARE)])


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sorted rows of each node; ids of conversations that end there go into one digest, shard by shard."""

    def result(row: dict, sums: list[int], ends) -> tuple:
        return row["conv_id"], row["depth"], row["parent_conv_id"], row["n_convs"], *sums, ends.hexdigest()

    last, sums, ends, any_end = None, [0, 0, 0], hashlib.sha256(), False
    for batch in batches:
        done = []
        for _, rows in groupby(batch.to_pylist(), key=lambda r: r["node"]):
            for row in rows:
                if last is None or last["node"] != row["node"]:
                    if last is not None:
                        done.append(result(last, sums, ends))
                    last, sums, ends, any_end = row, [0, 0, 0], hashlib.sha256(), False
                sums = [a + row[c] for a, c in zip(sums, ("n_children", "n_leaves", "saved_tokens"), strict=True)]
                if row["ends"]:
                    ends.update(("," * any_end + row["ends"]).encode())
                    any_end = True
        yield _batch(done, NODE)
    if last is not None:
        yield _batch([result(last, sums, ends)], NODE)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are
    ordered by turn, null first; turns that share a number are put in a fixed
    order. Two turns are equal if role and text are; null counts as empty.
    ``conversations`` may name more ids (conv_id) that take part even if they
    have no turn. Rows without an id are left out, repeated turns count as
    further turns, and no conversations give no rows. Other columns are ignored.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``, its number of turns. ``parent_conv_id`` names its parent
    (null for the root), ``n_convs`` counts the conversations that start with it,
    ``n_children`` its children, and ``n_leaves`` the nodes without children from
    it on. ``saved_tokens`` is the text, in characters, that its subtree need not
    repeat if each node is stored once. ``ends_sha256`` is the digest of the ids
    of the conversations that end there, ascending, joined by commas.

    The turns of one conversation are held in one task, as digests.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.lit(1).alias("kind"), "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        ids = conversations.select("conv_id", F.lit(0), F.lit(None), F.lit(None), F.lit(None)).distinct()
        rows = rows.union(ids)
    order = ["conv_id", "kind", F.asc_nulls_first("turn"), "digest"]
    ordered = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions(*order)
    local = stored(ordered.select("conv_id", "digest", "chars").mapInArrow(_shards, LOCAL), "conversation-shards")

    whole = local.groupBy("node").agg(F.min("first").alias("conv_id"), F.sum("members").alias("n_convs"), F.sum("ended").alias("n_ended"))
    shares = local.join(whole, "node").groupBy("shard").applyInArrow(_share, SHARE)
    return shares.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_added_up, NODE)
