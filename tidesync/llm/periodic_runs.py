"""Find stretches of text that repeat with a fixed period, and collapse them.

A run is a stretch of consecutive words that repeats itself at least twice with
its smallest period and cannot grow on either side. Texts that loop, such as
stuck output, page templates or tables of one value, are full of them.

Short periods are found by comparing all words at each small distance. Longer
ones take one round per doubling of scale. In each round a hash selects
positions: one is selected if the smallest hash among the next windows of that
scale is that of the first or the last of them. The choice depends on nearby
words alone, so equal passages have their positions at equal places. Two
selected positions with equal words after them propose their distance as a
period, and the stretch around them is then measured exactly.

Windows inside a stretch of a much smaller period are never selected, as there
would be too many equal ones. Where two such stretches of one period touch, a
longer period can hide between them. Those periods follow from the places of
the two stretches and are proposed too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidesync.llm.word_hashes import mix

LEAST_WORDS = 12
#: Periods up to this number of words are found by direct comparison.
SHORT_PERIOD = 11
#: Texts are searched together in groups of about this many words, so that the arrays stay in the processor's cache.
GROUP_WORDS = 1 << 16

RESULT = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Passages:
    """Hashes of all passages of 1, 2, 4, ... words, to compare passages of any length in a few steps."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.n = len(codes)
        self.levels = [mix(codes.view(np.uint64) + np.uint64(1))]
        while 1 << len(self.levels) <= min(longest, self.n):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mix(last[:-half] * _STEP + last[half:]))

    def alike_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; a < b."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            fits = np.flatnonzero(b + n + (1 << k) <= self.n)
            same = self.levels[k][(a + n)[fits]] == self.levels[k][(b + n)[fits]]
            n[fits[same]] += 1 << k
        return n

    def alike_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``; a < b."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            fits = np.flatnonzero(a - n >= 1 << k)
            same = self.levels[k][(a - n)[fits] - (1 << k)] == self.levels[k][(b - n)[fits] - (1 << k)]
            n[fits[same]] += 1 << k
        return n


def _short_runs(codes: np.ndarray) -> np.ndarray:
    """Stretches (start, end, period) of at least two short periods."""
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORT_PERIOD, len(codes) // 2) + 1):
        same = np.zeros(len(codes) - period + 2, np.int8)
        same[1:-1] = codes[period:] == codes[:-period]
        edges = np.flatnonzero(np.diff(same))
        start, end = edges[::2], edges[1::2] + period
        whole = end - start >= 2 * period
        found.append(np.stack([start[whole], end[whole], np.full(whole.sum(), period)], axis=1))
    return _smallest_periods(np.concatenate(found))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, _NONE)
    padded[: len(values)] = values
    parts = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(parts, axis=1).ravel()
    from_right = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[: len(values) - width + 1], from_left[width - 1 : len(values)])


def _selected(window_hashes: np.ndarray, scale: int, regular: np.ndarray) -> np.ndarray:
    """Positions that the hashes select at one scale; ``regular`` holds stretches of a much smaller period."""
    if len(regular):
        inside = np.zeros(len(window_hashes) + 1, np.int64)
        np.add.at(inside, regular[:, 0], 1)
        np.add.at(inside, regular[:, 1] - scale + 1, -1)
        window_hashes = np.where(np.cumsum(inside[:-1]) > 0, _NONE, window_hashes)
    least = _sliding_least(window_hashes, scale + 1)
    return np.flatnonzero(((least == window_hashes[: len(least)]) | (least == window_hashes[scale:])) & (least != _NONE))


def _equal_contexts(position: np.ndarray, context: np.ndarray, scale: int) -> np.ndarray:
    """(position, distance) of selected positions with equal words after them, 3 to 6 scales apart."""
    order = np.argsort(context, kind="stable")
    position, context = position[order], context[order]
    found, step, at = [np.zeros((0, 2), np.int64)], 1, np.arange(len(position))
    while len(at := at[at + step < len(position)]):
        gap = position[at + step] - position[at]
        near = (context[at + step] == context[at]) & (gap < 6 * scale)
        at, gap = at[near], gap[near]
        far = gap >= 3 * scale
        found.append(np.stack([position[at[far]], gap[far]], axis=1))
        step += 1
    return np.concatenate(found)


def _between_regular(codes: np.ndarray, regular: np.ndarray, scale: int) -> np.ndarray:
    """(position, distance) for longer periods between touching stretches of one much smaller period."""
    found = [np.zeros((0, 2), np.int64)]
    regular = regular[np.lexsort((regular[:, 0], regular[:, 2]))]
    touching = (regular[1:, 2] == regular[:-1, 2]) & (regular[1:, 0] <= regular[:-1, 1])
    for (start, end, period), (next_start, next_end, _) in zip(regular[:-1][touching], regular[1:][touching], strict=True):
        last = codes[end - period : end]
        phase = next((o for o in range(period) if np.array_equal(codes[next_start + o : next_start + o + period], last)), None)
        if phase is None:
            continue
        shift = next_start + phase - (end - period)
        distance = np.arange(3 * scale + (shift - 3 * scale) % period, 6 * scale, period)
        position = np.maximum(start, next_start - distance)
        fits = (position < end) & (position + distance < next_end)
        found.append(np.stack([position[fits], distance[fits]], axis=1))
    return np.concatenate(found)


def find_runs(codes: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs (start, end, period) of a row of word numbers, by start, then period.

    Only runs of at least two periods and ``LEAST_WORDS`` words are returned.
    ``longest`` may bound the length of a run, where the row holds several
    texts with unique numbers between them.
    """
    longest = len(codes) if longest is None else longest
    runs = _short_runs(codes)
    if longest > 2 * SHORT_PERIOD:
        passages, level = Passages(codes, longest), 2
        while 6 << level <= longest and level + 1 < len(passages.levels):
            scale = 1 << level
            regular = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
            position = _selected(passages.levels[level], scale, regular)
            proposed = _equal_contexts(position, passages.levels[level + 1][position], scale)
            if len(regular) > 1:
                wide = regular[regular[:, 1] - regular[:, 0] >= 3 * scale]
                proposed = np.concatenate([proposed, _between_regular(codes, wide, scale)])
            if len(proposed):
                a, b = proposed[:, 0], proposed.sum(axis=1)
                start, end = a - passages.alike_before(a, b), b + passages.alike_after(a, b)
                whole = end - start >= 2 * proposed[:, 1]
                runs = _smallest_periods(np.concatenate([runs, np.stack([start, end, proposed[:, 1]], axis=1)[whole]]))
            level += 1
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given by its word numbers (0 or more). Texts of similar length are searched together."""
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    order, at = sorted(range(len(texts)), key=lambda i: len(texts[i])), 0
    while at < len(order):
        group, words = [], 0
        while at < len(order) and (not group or words + len(texts[order[at]]) <= GROUP_WORDS):
            group.append(order[at])
            words += len(texts[order[at]]) + 1
            at += 1
        longest = len(texts[group[-1]])
        if longest < LEAST_WORDS:
            continue
        # A number of its own after each text, so that no run reaches over its end.
        codes = np.concatenate([x for k, i in enumerate(group) for x in (texts[i], np.array([-1 - k]))])
        first = np.concatenate([[0], np.cumsum([len(texts[i]) + 1 for i in group])])
        runs = find_runs(codes, longest)
        cuts = np.searchsorted(runs[:, 0], first)
        for k, i in enumerate(group):
            if cuts[k] < cuts[k + 1]:
                found[i] = runs[cuts[k] : cuts[k + 1]] - [first[k], first[k], 0]
    return found


def _described(words: list[bytes], runs: np.ndarray) -> tuple:
    """The result columns of one text."""
    listing = "".join(f"{start},{end - start},{period}\n" for start, end, period in runs.tolist())
    best: tuple = (None, None, None, None)
    if len(runs):
        start, end, period = min(runs.tolist(), key=lambda r: (r[0] - r[1], r[0], r[2]))
        best = (start, end - start, period, 1000 * (end - start) // period)
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
    return len(runs), *best, hashlib.sha256(listing.encode()).hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest()


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    ``start`` counts words from 0, and ``exponent_milli`` is a thousand times
    the number of periods. ``runs_sha256`` covers a line ``start,length,period``
    per run, ``collapsed_sha256`` the words left, joined by spaces, once each
    run is cut back to its first period. Words are parted by ASCII white space
    and compare exactly.

    A null or empty text has no words and no runs; the columns of the longest
    run are then null. Rows are described one by one, so repeated rows and
    missing ids stay as they are. No documents give no rows. Columns other
    than doc_id and text are ignored.
    """
    columns = [x.split()[0] for x in RESULT.split(", ")]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers: dict[bytes, int] = {}
            words = [(x or "").encode().split() for x in batch.column("text").to_pylist()]
            codes = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in x), np.int64, len(x)) for x in words]
            rows = [_described(x, runs) for x, runs in zip(words, runs_of_texts(codes), strict=True)]
            types = [*[pa.int64()] * 5, pa.string(), pa.string()]
            found = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", *columns])

    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {RESULT}")
