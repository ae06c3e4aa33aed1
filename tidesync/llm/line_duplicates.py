"""Remove lines that repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity. Two lines with a
Jaccard similarity of at least 0.8 must share a word among the first few of
that order (the prefix), so lines meet only in the groups of their prefix
words. Groups give sums per line, never pairs, and the groups of frequent words
are dealt in blocks.

Lines meet twice. First each brings only a sketch: every word flips one of 128
bits, so the sketches of two lines differ in no more bits than the lines do in
words. Lengths, the word's positions and these bits rule out nearly all lines
without a match, and no others. Then those left bring their words, and their
pairs are verified.

A pair is counted in the group of its first common word alone. Each line also
names the two words before the common one. If the other line names one of them
too, the pair has met before. So two long lines that are nearly equal meet a few
times, not once for every rare word, and bring their words only there.

Lines with equal word sets are joined as one line with a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.llm.storage import stored
from tidesync.llm.word_hashes import blocks, hash_words, mix

SIMILAR = 0.8
RARITY_SLOTS = 1 << 22
#: Counts travel in binary columns of so many neighbouring slots.
SLOTS_AT_ONCE = 1 << 14
#: Texts are read in runs of about this many bytes, so that the arrays stay in the processor's cache.
RUN_BYTES = 1 << 16
#: What is found in several runs leaves together, in batches of about this many bytes.
BATCH_BYTES = 1 << 20
#: Lines are compared in tables of about this many bytes, with many groups in each.
TABLE_BYTES = 1 << 22
BLOCK_LINES = 400
PAIRS_AT_ONCE = 1 << 15
#: Words of the pairs that are verified together.
PAIR_WORDS = 1 << 20
#: Stands where a line has no word before the common one.
NO_WORD = -1
#: Words in one batch of lines that are sent to their groups.
ROWS_WORDS = 1 << 20
#: Lines that may have a match, and the words by which they met, are marked in a table of fixed size.
MARK_BITS = 26
MARKS = 1 << MARK_BITS
#: Place of documents without an id: after all others.
NO_ID = (1 << 63) - 1
#: From the first word of a line to its end.
LINE_WITH_WORD = r"[^ \t-\r][^\n]*"
SKETCH = "key long, doc_id long, digest long, line int, n int, bits long, more_bits long, prefix array<int>"
PREFIX = "word int, key long, doc_id long, digest long, line int, copies long, place int, words binary"


def _line_sets(raw: np.ndarray, starts: np.ndarray, levels: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Of each line with a word: its text, number, key and distinct words (with the first of each line), and the words' levels.

    The words of a line are sorted by their ``levels``, if these are given, and then by value.
    """
    breaks = np.flatnonzero(raw == 10)
    begins = np.unique(np.concatenate([starts[:-1][starts[1:] > starts[:-1]], breaks[breaks + 1 < len(raw)] + 1]))
    text = np.searchsorted(starts, begins, "right") - 1
    number = np.arange(len(begins)) - np.searchsorted(begins, starts[text])
    words, first = hash_words(raw, np.append(begins, len(raw)))
    words >>= np.uint64(32)
    lines = np.arange(len(begins) + 1, dtype=np.uint64) << np.uint64(40)
    sets = np.repeat(lines[:-1], np.diff(first)) | words
    if levels is not None:
        sets |= levels[_slot(words.view(np.int64))].astype(np.uint64) << np.uint64(32)
    sets.sort()
    sets = sets[np.append(True, sets[1:] != sets[:-1])[: len(sets)]]
    at = np.searchsorted(sets, lines)
    filled = np.flatnonzero(at[1:] > at[:-1])
    word = sets.astype(np.uint32)
    key = mix(np.add.reduceat(mix(word + np.uint64(1)), at[filled])) if len(filled) else np.zeros(0, np.uint64)
    return text[filled], number[filled], key.view(np.int64), word.view(np.int32), np.append(at[filled], len(word)), (sets >> np.uint64(32)).astype(np.uint8)


def _mark(key: np.ndarray) -> np.ndarray:
    return key & np.int64(MARKS - 1)


def _word_mark(mark: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The mark of a line in the group of one of its words."""
    return (mix(mark.astype(np.uint64) << np.uint64(32) | (word.astype(np.int64) & 0xFFFFFFFF).astype(np.uint64)) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _is_marked(table: np.ndarray, mark: np.ndarray) -> np.ndarray:
    return (table[mark >> 6] >> (mark & 63)) & 1 == 1


def _mark_table(marks: DataFrame) -> np.ndarray:
    """A bit for every possible mark, set for those in ``marks``."""
    packed = marks.groupBy(F.shiftright("mark", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(MARKS // 64, np.int64)
    table[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return table


def _of_lines(batch: pa.RecordBatch, text: np.ndarray) -> dict[str, pa.Array]:
    """Id and digest of the document of each line."""
    return {c: batch.column(c).take(pa.array(text)) for c in ("doc_id", "digest")}


def _binary(words: np.ndarray, first: np.ndarray) -> pa.Array:
    """The 32-bit words of each line as one binary value, which Spark copies as a whole."""
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int64) * 4), pa.py_buffer(np.ascontiguousarray(words))]).cast(pa.binary())


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words in a column made by ``_binary``, and where each line starts."""
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)])
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    begin = int(np.frombuffer(offsets, np.int64)[column.offset]) if len(column) else 0
    return np.frombuffer(data or b"", np.uint8)[begin : begin + starts[-1]].view(np.int32), starts // 4


def _joined(batches: Iterator[pa.RecordBatch], least: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches of at least so many bytes: each costs some time, however small it is."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= least:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def marked_lines(documents: DataFrame, met: np.ndarray, copied: np.ndarray) -> DataFrame:
    """(doc_id, digest, line, key, words) of every line that is marked in one of two tables; those in ``met`` alone have words."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, starts in blocks(batch.column("text"), RUN_BYTES):
                text, number, key, words, first, _ = _line_sets(raw, starts)
                compared, n = _is_marked(met, _mark(key)), np.diff(first)
                kept = np.flatnonzero(compared | _is_marked(copied, _mark(key)))
                column = _binary(words[np.repeat(compared, n)], np.concatenate([[0], np.cumsum((n * compared)[kept])]))
                yield pa.RecordBatch.from_pydict({**_of_lines(batch, text[kept] + row), "line": pa.array(number[kept].astype(np.int32)), "key": pa.array(key[kept]), "words": column})

    return documents.mapInArrow(lambda batches: _joined(lines(batches)), "doc_id long, digest long, line int, key long, words binary")


def _slot(words: np.ndarray) -> np.ndarray:
    return words & (RARITY_SLOTS - 1)


def _slot_counts(rows: DataFrame, words: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all ``words`` of the rows and how many fall into each; at most ``RARITY_SLOTS``, however many rows there are."""
    schema = "part int, slots binary, n binary"

    def packed(part: int, seen: np.ndarray) -> pa.RecordBatch:
        slots = np.flatnonzero(seen)
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "slots": [slots.astype(np.int32).tobytes()], "n": [seen[slots].tobytes()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((RARITY_SLOTS // SLOTS_AT_ONCE, SLOTS_AT_ONCE), np.int64)
        for batch in batches:
            for some in words(batch):
                np.add.at(seen.reshape(-1), _slot(some.astype(np.int64)), 1)
        yield from (packed(part, seen[part]) for part in np.flatnonzero(seen.any(axis=1)).tolist())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, slots, n in zip(*(batch.column(c).to_pylist() for c in ("part", "slots", "n"))):
                seen.setdefault(part, np.zeros(SLOTS_AT_ONCE, np.int64))[np.frombuffer(slots, np.int32)] += np.frombuffer(n, np.int64)
        yield from (packed(part, n) for part, n in seen.items())

    found = rows.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow().to_pydict()
    slots = [np.frombuffer(x, np.int32) + part * SLOTS_AT_ONCE for part, x in zip(found["part"], found["slots"])]
    return np.concatenate([np.zeros(0, np.int64), *slots]), np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x, np.int64) for x in found["n"])])


def word_levels(documents: DataFrame) -> np.ndarray:
    """How often the words of each slot occur: exact up to 100, then by eighths of a doubling; a table of fixed size."""

    def words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (hash_words(raw, starts)[0] >> np.uint64(32) for _, raw, starts in blocks(batch.column("text"), RUN_BYTES))

    slots, n = _slot_counts(documents.select("text"), words)
    levels = np.zeros(RARITY_SLOTS, np.uint8)
    levels[slots] = np.where(n <= 100, n, np.minimum(255, 100 + 8 * np.log2(np.maximum(n, 100) / 100))).astype(np.uint8)
    return levels


def _in_prefix(first: np.ndarray, level: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Line and place of the words by which lines may match others; ``level`` has those of each line in rising order, and words that occur only once match none."""
    n = np.diff(first)
    size = n - np.ceil(similar * n - 1e-9).astype(np.int64) + 1
    line = np.repeat(np.arange(len(n)), size)
    place = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
    known = level[first[line] + place] > 1
    return line[known], place[known]


def _by_rarity(words: np.ndarray, first: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each line, rarest first, and their levels."""
    line = np.repeat(np.arange(len(first) - 1), np.diff(first))
    word = words.view(np.uint32).astype(np.int64)
    ordered = np.sort((line << 40) | (levels[_slot(word)].astype(np.int64) << 32) | word)
    return ordered.astype(np.uint32).view(np.int32), (ordered >> 32).astype(np.uint8)


def _bits(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The two halves of each line's sketch."""
    spread = mix(words.astype(np.uint64) + np.uint64(7))
    flip, half = np.uint64(1) << (spread & np.uint64(63)), (spread >> np.uint64(6)) & np.uint64(1)
    return [np.bitwise_xor.reduceat(flip * (half == h), first[:-1]) for h in (0, 1)]


def _differ(bits: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits the sketches of each pair differ: never more than the lines do in words."""
    return sum(np.bitwise_count(x[a] ^ x[b]).astype(np.int64) for x in bits)


def _sketches(documents: DataFrame, levels: np.ndarray, similar: float) -> DataFrame:
    """Every line that has a word, with its number of words, its sketch and its prefix."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, starts in blocks(batch.column("text"), RUN_BYTES):
                text, number, key, words, first, level = _line_sets(raw, starts, levels)
                if not len(key):
                    continue
                line, place = _in_prefix(first, level, similar)
                bits = [x.view(np.int64) for x in _bits(words.view(np.uint32), first)]
                ends = np.concatenate([[0], np.cumsum(np.bincount(line, minlength=len(key)))]).astype(np.int32)
                prefix = pa.ListArray.from_arrays(pa.array(ends), pa.array(words[first[line] + place]))
                columns = [pa.array(key), *_of_lines(batch, text + row).values(), pa.array(number.astype(np.int32)), pa.array(np.diff(first).astype(np.int32)), *map(pa.array, bits), prefix]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in SKETCH.split(", ")])

    return documents.mapInArrow(lambda batches: _joined(sketch(batches)), SKETCH)


def _prefixes(lines: DataFrame, levels: np.ndarray, marked: np.ndarray, similar: float) -> DataFrame:
    """A row with all words of the line for each word by which it may match another."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = _words(batch.column("words"))
            words, level = _by_rarity(words, first, levels)
            line, place = _in_prefix(first, level, similar)
            word = words[first[line] + place]
            chosen = np.flatnonzero(_is_marked(marked, _word_mark(_mark(batch.column("key").to_numpy())[line], word)))
            line, place, word = line[chosen], place[chosen], word[chosen]
            ordered, size, start = _binary(words, first), np.diff(first)[line], 0
            while start < len(line):  # a few megabytes at a time, however long the lines are
                end = max(start + 1, int(np.searchsorted(np.cumsum(size[start:]), ROWS_WORDS, "right")) + start)
                taken = pa.array(line[start:end])
                kept = [batch.column(c).take(taken) for c in ("key", "doc_id", "digest", "line", "copies")]
                columns = [pa.array(word[start:end]), *kept, pa.array(place[start:end].astype(np.int32)), ordered.take(taken)]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PREFIX.split(", ")])
                start = end

    return lines.mapInArrow(rows, PREFIX)


def _neighbours(group: np.ndarray, n: np.ndarray, side: np.ndarray, similar: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of similar length that meet in a group, a part at a time; within a part every row occurs once on each side.

    The rows of a group are sorted by length ``n``, so a row is done at the first one that is too long for it.
    """
    step, open_rows = 1, np.arange(len(group) - 1)
    while len(open_rows := open_rows[open_rows + step < len(group)]):
        other = open_rows + step
        open_rows = open_rows[(group[open_rows] == group[other]) & (n[open_rows] >= similar * n[other] - 1e-9)]
        for a in np.array_split(open_rows, len(open_rows) // PAIRS_AT_ONCE + 1):
            a = a[(side[a] != side[a + step]) | (side[a] == 0)]
            yield a, a + step
        step += 1


def _possible(n: np.ndarray, left: np.ndarray, a: np.ndarray, b: np.ndarray, similar: float) -> tuple[np.ndarray, ...]:
    """Pairs that positions allow, and how many words they must share; ``left`` counts words from the common one on."""
    need = np.ceil(similar / (1 + similar) * (n[a] + n[b]) - 1e-9).astype(np.int64)
    possible = np.minimum(left[a], left[b]) >= need
    return a[possible], b[possible], need[possible]


def _close_sketches(group: np.ndarray, rows: pa.Table, similar: float) -> pa.Table:
    """Marks of the lines in some whole groups that may match another line there, with and without the word."""
    order = np.argsort((group << 32) | (rows["sizes"].to_numpy() >> 32))
    column = lambda c: rows[c].to_numpy()[order]
    halves = lambda c: column(c).view(np.int32).reshape(-1, 2).T  # the lower one first
    (left, n), (second, before), (word, mark) = halves("sizes").astype(np.int64), halves("earlier"), halves("of")
    group = group[order]
    bits = [column(c).view(np.uint64) for c in ("bits", "more_bits")]
    close = np.zeros(len(n), bool)
    for a, b in _neighbours(group, n, column("side"), similar):
        a, b, need = _possible(n, left, a, b, similar)
        near = _differ(bits, a, b) <= n[a] + n[b] - 2 * need
        a, b = a[near], b[near]
        x, y, v, w = before[a], second[a], before[b], second[b]
        new = ~((x != NO_WORD) & ((x == v) | (x == w)) | (y != NO_WORD) & ((y == v) | (y == w)))
        close[a[new]] = close[b[new]] = True
    mark = mark[close].astype(np.int64)
    return pa.table({"mark": np.unique(np.concatenate([mark, _word_mark(mark, word[close])]))})


def _n_common(words: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many words two stretches share, for each pair of them; stretches start somewhere in ``words``, have a length and repeat no word."""
    start, n = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    pair = np.repeat(np.tile(np.arange(len(a[0])), 2), n)
    at = np.arange(len(pair)) + np.repeat(start - np.cumsum(n) + n, n)
    both = np.sort((pair << 32) | words[at])
    return np.bincount(both[1:][both[1:] == both[:-1]] >> 32, minlength=len(a[0]))


def _matches(group: np.ndarray, rows: pa.Table, similar: float) -> pa.Table:
    """Links of the lines in some whole groups: how many lines each matches, the first document among them, and whether one is earlier."""
    order = np.argsort((group << 32) | pc.binary_length(rows["words"]).to_numpy())
    group, rows = group[order], rows.take(pa.array(order))
    doc_id, digest, line, copies, place = (rows[c].to_numpy() for c in ("doc_id", "digest", "line", "copies", "place"))
    words, first = _words(rows["words"].combine_chunks())
    words = words.astype(np.int64) & 0xFFFFFFFF
    n, first = np.diff(first), first[:-1]
    bits = _bits(words, np.append(first, len(words)))
    common = first + place  # where the word of the group stands
    links, later = np.zeros(len(n), np.int64), np.zeros(len(n), bool)
    earliest = np.full(len(n), NO_ID)
    for some, others in _neighbours(group, n, rows["side"].to_numpy(), similar):
        some, others, needed = _possible(n, n - place, some, others, similar)
        near = (_differ(bits, some, others) <= n[some] + n[others] - 2 * needed) & (words[common[some]] == words[common[others]])
        some, others, needed = some[near], others[near], needed[near]
        for part in np.split(np.arange(len(some)), np.flatnonzero(np.diff(np.cumsum(n[some]) // PAIR_WORDS)) + 1):
            a, b, need = some[part], others[part], needed[part]
            # All lines have their words in one order, so those before the common one can only meet each other.
            new = _n_common(words, (first[a], place[a]), (first[b], place[b])) == 0
            a, b, need = a[new], b[new], need[new]
            linked = _n_common(words, (common[a], (n - place)[a]), (common[b], (n - place)[b])) >= need
            a, b = a[linked], b[linked]
            if not len(a):
                continue
            same = doc_id[a] == doc_id[b]
            a_later = (doc_id[b] < doc_id[a]) | same & ((digest[b] < digest[a]) | (digest[b] == digest[a]) & (line[b] < line[a]))
            for x, y, is_later in ((a, b, a_later), (b, a, ~a_later)):
                np.add.at(links, x, copies[y])
                np.minimum.at(earliest, x, doc_id[y])
                later[x[is_later]] = True
    found = links > 0
    return pa.table({"key": rows["key"].to_numpy()[found], "links": links[found], "earliest": earliest[found], "later": later[found]})


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows that are sorted by group into tables of whole groups."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch["group"].to_numpy()
        others = np.flatnonzero(group != group[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if rest and (cut or last != group[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        rest.append(batch.slice(cut))
        last = group[-1]
    if rest:
        yield pa.Table.from_batches(rest)


def _met(rows: DataFrame, words: DataFrame, own: Column, compare: Callable[[np.ndarray, pa.Table, float], pa.Table], schema: str, similar: float, block: int) -> DataFrame:
    """Apply ``compare`` to whole groups of rows with the same word; large groups are dealt in pairs of blocks by the column ``own``.

    ``words`` has the words of all rows, in arrays.
    """
    slots, n = _slot_counts(words, lambda batch: [batch.column(0).flatten().to_numpy()])
    hot = pa.table({"slot": slots[n > block].astype(np.int32), "blocks": -(-n[n > block] // block)})
    hot = F.broadcast(rows.sparkSession.createDataFrame(hot, "slot int, blocks long"))
    dealt = rows.join(hot, F.col("word").bitwiseAND(RARITY_SLOTS - 1) == F.col("slot"), "left")
    at = F.pmod(F.xxhash64(own), "blocks")
    # Rows of one block meet in (i, i); in (i, j) only rows of different blocks, the two sides, are compared.
    pair = lambda x: F.struct((F.least(x, at) * F.col("blocks") + F.greatest(x, at)).alias("part"), F.when(x == at, 0).when(at < x, 1).otherwise(2).alias("side"))
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), pair)
    once = F.array(F.struct(F.lit(0).cast("long").alias("part"), F.lit(0).alias("side")))
    dealt = dealt.withColumn("at", F.explode(F.when(F.col("blocks").isNull(), once).otherwise(every)))
    # A single number is dealt and sorted faster than two columns.
    dealt = dealt.select(F.xxhash64("word", "at.part").alias("group"), "at.side", *[c for c in rows.columns if c != "word"])
    dealt = dealt.repartition("group").sortWithinPartitions("group")

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(_joined(batches, TABLE_BYTES)):
            if len(rows) > 1:
                group = np.concatenate([[0], np.cumsum(np.diff(rows["group"].to_numpy()) != 0)])
                yield from compare(group, rows, similar).to_batches()

    return dealt.mapInArrow(groups, schema)


def _two(high: Column, low: Column) -> Column:
    """Two 32-bit numbers in one of 64 bits."""
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def _marked(sketches: DataFrame, similar: float, block: int) -> np.ndarray:
    """Marks of all lines that may match another."""
    prefix = sketches.select(F.col("key").bitwiseAND(MARKS - 1).alias("mark"), "n", "bits", "more_bits", "prefix", F.posexplode("prefix").alias("at", "word"))
    left = F.ceil(similar * F.col("n") - 1e-9) - 1 + F.size("prefix") - F.col("at")
    earlier = lambda steps: F.when(F.col("at") >= steps, F.get("prefix", F.col("at") - steps)).otherwise(NO_WORD)
    rows = prefix.select("word", _two(F.col("mark"), F.col("word")).alias("of"), _two(F.col("n"), left).alias("sizes"), "bits", "more_bits", _two(earlier(1), earlier(2)).alias("earlier"))
    return _mark_table(_met(rows, sketches.select("prefix"), F.shiftright("of", 32), _close_sketches, "mark long", similar, block))


def _without_lines(text: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines of the given numbers, a few hundred texts at a time."""

    def kept(text: str | None, gone: list[int] | None) -> str | None:
        if text is None or not gone:
            return text
        drop = set(gone)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)

    parts = [pa.array(map(kept, text.slice(i, 256).to_pylist(), gone.slice(i, 256).to_pylist()), pa.string()) for i in range(0, len(text), 256)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def remove_repeated_lines(documents: DataFrame, similar: float = SIMILAR, block: int = BLOCK_LINES) -> DataFrame:
    """All rows and columns of ``documents`` with repeated lines taken out of the text, and four counts.

    A line goes if an earlier one, by doc_id and then by place in the text,
    has a similarity of at least ``similar``. ``n_lines`` counts lines with a
    word, ``n_removed`` those taken out, ``n_links`` the lines anywhere that
    match one of the document's lines, and ``class_id`` is the smallest doc_id
    that has a match, or the document's own. Blank lines and null or empty
    texts stay as they are. Columns with the names of the counts are replaced.

    Documents without an id come last and take part like all others. Different
    texts under one id are documents of their own, in a fixed order; rows that
    repeat both id and text are treated alike, so their lines stay or go in all
    of them. No documents give no rows.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("digest"), "text")
    levels = word_levels(texts)
    at = F.min(F.struct("doc_id", "digest", "line")).alias("at")
    sketches = _sketches(texts, levels, similar).groupBy("key").agg(at, F.count("*").alias("copies"), F.any_value(F.struct("n", "bits", "more_bits", "prefix")).alias("of"))
    sketches = stored(sketches.select("key", "at.*", "copies", "of.*"), "line-sketches")
    met = _marked(sketches, similar, block)
    copied = _mark_table(sketches.where("copies > 1").select(F.col("key").bitwiseAND(MARKS - 1).alias("mark")))
    places = stored(marked_lines(texts, met, copied), "marked-lines")
    lines = places.where(F.octet_length("words") > 0).groupBy("key").agg(at, F.count("*").alias("copies"), F.any_value("words").alias("words"))
    prefixes = stored(_prefixes(lines.select("key", "at.*", "copies", "words"), levels, met, similar), "line-prefixes")
    links = _met(prefixes, prefixes.select(F.array("word")), F.col("key"), _matches, "key long, links long, earliest long, later boolean", similar, block)
    links = links.groupBy(F.col("key").alias("of")).agg(F.sum("links").alias("links"), F.min("earliest").alias("earliest"), F.max("later").alias("later"))
    known = sketches.where("copies > 1").select("key", *[F.col(c).alias(f"first_{c}") for c in ("doc_id", "digest", "line")], "copies")
    notable = known.join(links, known["key"] == links["of"], "full").select(
        F.coalesce("key", "of").alias("key"), "first_doc_id", "first_digest", "first_line", F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("links", F.lit(0)).alias("links"), "earliest", F.coalesce("later", F.lit(False)).alias("later")
    )
    places = places.select("doc_id", "digest", "line", "key").distinct().join(notable, "key")
    is_copy = F.coalesce(F.struct("first_doc_id", "first_digest", "first_line") != F.struct("doc_id", "digest", "line"), F.lit(False)) & F.col("first_line").isNotNull()
    per_document = places.groupBy("doc_id", "digest").agg(
        F.collect_list(F.when(is_copy | F.col("later"), F.col("line"))).alias("_gone"),
        F.sum(F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.min(F.least("doc_id", "first_doc_id", "earliest")).alias("class_id"),
    )
    per_document = stored(per_document, "lines-to-remove").withColumnsRenamed({"doc_id": "_of", "digest": "_digest"})
    is_of = (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_of")) & (F.xxhash64("text") == F.col("_digest"))
    n_lines = F.coalesce(F.regexp_count("text", F.lit(LINE_WITH_WORD)), F.lit(0)).cast("long")
    rows = documents.drop("n_lines", "n_removed", "n_links", "class_id").withColumn("n_lines", n_lines).join(per_document.hint("shuffle_hash"), is_of, "left")
    changes = F.size("_gone") > 0  # the other texts stay where they are
    return rows.withColumns(
        {
            "text": F.when(changes, F.arrow_udf(_without_lines, "string")(F.when(changes, F.col("text")), "_gone")).otherwise(F.col("text")),
            "n_removed": F.when(changes, F.size("_gone")).otherwise(0).cast("long"),
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.nullif(F.coalesce("class_id", "doc_id"), F.lit(NO_ID)),
        }
    ).drop("_gone", "_of", "_digest")
