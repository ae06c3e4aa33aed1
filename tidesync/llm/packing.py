"""Pack tokenised documents into windows of a fixed length with little padding.

Every document becomes the ids of its text and an end mark. Documents longer
than a window are first cut into full windows. What is left is packed by
best-fit decreasing: pieces from long to short, each into the fullest open
window that still has room for it. The open windows are kept by the room they
have left, and a segment tree over that room finds the tightest fit in a few
steps.

Pieces are dealt to packing groups of bounded size by a hash. A group of some
ten thousand pieces fills its windows as well as one over the whole corpus
would, and groups are packed side by side.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.llm.storage import stored

WINDOW = 2048
END_ID = 1
GROUP_PIECES = 20_000
#: How the vocabulary splits a text whose white space never neighbours other white space.
SPLIT = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"


class ByteBpe:
    """Token ids of texts, as little-endian 32-bit numbers, for a byte-level BPE vocabulary file.

    ``tokenizers`` defines the ids. Where a text has no two neighbouring white
    space characters and no special token, the split rule needs no look-ahead,
    and ``tiktoken`` gives the same ids from the same vocabulary several times
    faster. All other texts go through ``tokenizers``.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.needs_care = re.compile("|".join([r"\s\s", *map(re.escape, special)]))
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, x)): i for x, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if x not in special}
        self.fast = Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> array:
        if self.needs_care.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
        return array("I", self.fast.encode_ordinary(text))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such a vocabulary: itself if it prints, else the next from code point 256."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in prints]
    return {chr(x): x for x in prints} | {chr(256 + i): x for i, x in enumerate(others)}


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Cut every document's ids, with the end mark, into full windows and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = ByteBpe(tokenizer_path)
        for batch in batches:
            rows: list[tuple[int, ...]] = []
            for number, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "")
                ids.append(END_ID)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((number, start, len(piece), zlib.crc32(piece), len(ids)))
            number, *columns = (pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else [()] * 5))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(number), *columns], [x.split()[0] for x in PIECES.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class OpenWindows:
    """Open windows by the room left in them, under a segment tree.

    Leaf ``r`` counts the windows with room for exactly ``r`` more ids, an
    inner node the windows below it.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def put(self, number: int, room: int) -> None:
        self.windows[room].append(number)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room that holds ``length``, and its room."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right starts above
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (self.count[2 * node] == 0)
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """(window number, offset) for every length, in the order given."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    open_windows, opened = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        number, room = open_windows.take(lengths[i]) or (opened, window)
        opened += number == opened
        placed[i] = number, window - room
        if room > lengths[i]:
            open_windows.put(number, room - lengths[i])
    return placed


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece with its window (sequence_id) and its offset there.

    ``documents`` needs doc_id and text; further columns are ignored. A null
    or empty text is one piece that holds only the end mark. Repeated rows are
    packed as often as they occur. No documents give no pieces.
    ``tokenizer_path`` names a vocabulary file that every executor can read.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer_path, window), "pieces")
    groups = pieces.count() // group_pieces + 1

    def pack(rows: pa.Table) -> pa.Table:
        group = rows["packing_group"][0].as_py()
        rows = rows.drop_columns("packing_group").sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        placed = best_fit_decreasing(rows["length"].to_pylist(), window)
        rows = rows.append_column("sequence_id", pa.array([number * groups + group for number, _ in placed], pa.int64()))
        return rows.append_column("offset", pa.array([offset for _, offset in placed], pa.int64()))

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(pack, f"{PIECES}, sequence_id long, offset long")
