"""Find near-duplicate documents by consistent weighted sampling.

A text is the set of its runs of five words, each weighted by how often it
occurs in the text and how rare its words are in the corpus. Improved
consistent weighted sampling draws features so that two texts share a draw
with a probability equal to their weighted Jaccard similarity. Draws are
joined to bands; texts that share a band are candidates, and the exact
similarity decides.

A band can be shared by a very large group. So its texts are first compared
with one of them, the band's leader, which differs from band to band. That
links almost all of a group at a cost that grows with its size alone. Only
texts that are still apart from their leader's group are then compared with
all texts of the band, block by block. No link between groups is lost, and no
task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.llm.components import components
from tidesync.llm.storage import stored
from tidesync.llm.word_hashes import hash_words, mix, text_bytes

WORDS = 5
SIMILAR = 0.8
BANDS, DRAWS = 12, 4
RARITY_SLOTS = 1 << 18
BLOCK_TEXTS = 256
#: Texts are sampled in runs of about this many bytes, so that the arrays stay in the processor's cache.
RUN_BYTES = 1 << 18

_LEVELS = (np.arange(1 << 16) + 0.5) / (1 << 16)
_GRID = np.concatenate([np.linspace(0, 1, 20001)[1:] ** 3, np.linspace(1, 40, 100000)[1:]])
_GAMMA = np.interp(_LEVELS, 1 - (1 + _GRID) * np.exp(-_GRID), _GRID).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_UNIFORM = _LEVELS.astype(np.float32)
_SEEDS = mix(np.arange(1, BANDS * DRAWS + 1, dtype=np.uint64))
_STEP = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(WORDS)], np.uint64)


def _slot(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(RARITY_SLOTS)).astype(np.int64)


def word_rarity(texts: DataFrame) -> np.ndarray:
    """For each hashed word slot a number from 0 (in every text) to 1 (in one text).

    The table has a fixed size whatever the vocabulary; words that share a
    slot count as one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(RARITY_SLOTS, np.int64), 0
        for batch in batches:
            for row, end, raw, starts in _text_runs(batch.column("text")):
                words, first = hash_words(raw, starts)
                of_text = np.repeat(np.arange(end - row), np.diff(first))
                once = np.unique(of_text * RARITY_SLOTS + _slot(words))
                seen += np.bincount(once % RARITY_SLOTS, minlength=RARITY_SLOTS)
                n += end - row
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"slot": np.append(slots, -1), "n": np.append(seen[slots], n)})

    counts = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = max(2, int(counts.loc[counts["slot"] == -1, "n"].sum()))
    counts = counts[counts["slot"] >= 0]
    rarity = np.ones(RARITY_SLOTS, np.float32)
    rarity[counts["slot"]] = np.log(total / counts["n"].to_numpy()) / np.log(total)
    return rarity


def weighted_runs(raw: np.ndarray, starts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words of each text: 44-bit keys, weights, and each text's first run.

    A text of one to four words is a single run. Weights are one plus
    the logarithm of the count in the text, times one plus the mean rarity of
    the words: one phrase repeated through a text does not outweigh the rest,
    and no run counts for nothing.
    """
    words, first = hash_words(raw, starts)
    n = np.diff(first)
    code, rare = np.zeros(len(words), np.uint64), np.zeros(len(words), np.float32)
    of_word = rarity[_slot(words)]
    for i in range(WORDS):
        code[: max(0, len(words) - i)] += words[i:] * _STEP[i]
        rare[: max(0, len(words) - i)] += of_word[i:]
    of_text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(words)) - first[of_text]
    whole = place + WORDS <= n[of_text]
    for t in np.flatnonzero((n > 0) & (n < WORDS)):
        a, b = first[t], first[t + 1]
        code[a] = (words[a:b] * _STEP[: b - a]).sum()
        rare[a] = of_word[a:b].sum() * WORDS / (b - a)
        whole[a] = True
    key = (of_text[whole].astype(np.uint64) << np.uint64(44)) | (mix(code[whole]) >> np.uint64(20))
    keys, at, count = np.unique(key, return_index=True, return_counts=True)
    weights = ((1 + np.log(count)) * (1 + rare[whole][at] / WORDS)).astype(np.float32)
    return keys & np.uint64((1 << 44) - 1), weights, np.searchsorted(keys >> np.uint64(44), np.arange(len(n) + 1).astype(np.uint64))


def weighted_draws(keys: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of consistent weighted samples per text that has runs."""
    filled = first[:-1][np.diff(first) > 0]
    log_weight = np.log(weights)
    draws = np.empty((len(filled), len(_SEEDS)), np.float32)
    spread = mix(keys)
    for k, seed in enumerate(_SEEDS):
        h = (spread ^ seed) * np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xC4CEB9FE1A85EC53)
        part = h.view(np.uint16).reshape(-1, 4)
        r, beta = _GAMMA[part[:, 3]], _UNIFORM[part[:, 2]]
        step = np.floor(log_weight / r + beta)
        draws[:, k] = np.minimum.reduceat(_LOG_GAMMA[part[:, 1]] - r * (step - beta + 1), filled)
    return draws


def _text_runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    raw, starts = text_bytes(texts)
    row, n = 0, len(starts) - 1
    while row < n:
        end = min(n, max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1))
        yield row, end, raw[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def band_keys(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(doc_id, copy_of, bands): the text's digest and its band keys; texts without words are left out."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, raw, starts in _text_runs(batch.column("text")):
                keys, weights, first = weighted_runs(raw, starts, rarity)
                rows = np.flatnonzero(np.diff(first) > 0)
                if not len(rows):
                    continue
                draws = weighted_draws(keys, weights, first).view(np.uint32).astype(np.uint64).reshape(-1, BANDS, DRAWS)
                band = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(DRAWS):
                    band = mix(band ^ draws[:, :, i]) + np.uint64(1)
                part = batch.slice(row, end - row).select(["doc_id", "copy_of"]).take(pa.array(rows))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), pa.array(band.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["doc_id", "copy_of", "bands"])

    return texts.select("doc_id", "text", F.md5("text").alias("copy_of")).mapInArrow(sample, "doc_id long, copy_of string, bands array<long>")


class Texts:
    """The weighted runs of some texts, ready to compare one with many."""

    def __init__(self, texts: pd.Series, rarity: np.ndarray):
        parts = [weighted_runs(raw, starts, rarity) for _, _, raw, starts in _text_runs(pa.Array.from_pandas(texts, type=pa.string()))]
        self.keys = np.concatenate([np.zeros(0, np.uint64), *(k for k, _, _ in parts)])
        self.weights = np.concatenate([np.zeros(0, np.float32), *(w for _, w, _ in parts)])
        self.first = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(f) for _, _, f in parts)]))]).astype(np.int64)
        self.total = self._sums(self.weights)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[self.first])

    def similarity(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weighted Jaccard similarity of one text, given by its sorted runs, with each of these."""
        at = np.minimum(np.searchsorted(keys, self.keys), len(keys) - 1)
        shared = self._sums(np.where(keys[at] == self.keys, np.minimum(weights[at], self.weights), 0))
        return shared / (self.total + weights.sum(dtype=np.float64) - shared)

    def one(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        return self.keys[self.first[i] : self.first[i + 1]], self.weights[self.first[i] : self.first[i + 1]]


def _leader_links(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, similar: float) -> DataFrame:
    """The pairs (doc_id, leader) whose texts are similar."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaders = batch.drop_duplicates("leader")
            lead, members = Texts(leaders["leader_text"], rarity), Texts(batch["text"], rarity)
            place = dict(zip(leaders["leader"], range(len(leaders)), strict=True))
            linked = []
            for i, leader in enumerate(batch["leader"]):
                (a, v), (b, w) = lead.one(place[leader]), members.one(i)
                _, x, y = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                shared = np.minimum(v[x], w[y]).sum(dtype=np.float64)
                linked.append(shared >= similar * (v.sum(dtype=np.float64) + w.sum(dtype=np.float64) - shared))
            yield batch.loc[linked, ["doc_id", "leader"]]

    joined = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text")), "leader")
    return joined.select("doc_id", "leader", "text", "leader_text").mapInPandas(verify, "doc_id long, leader long")


def _block_links(members: DataFrame, texts: DataFrame, rarity: np.ndarray, similar: float, block: int) -> DataFrame:
    """Links between different groups inside one band.

    ``members`` has band, doc_id, component and apart (not in its leader's
    group). Every text apart meets every block of its band.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        seekers, others = rows[rows["seeks"]], rows[~rows["seeks"]]
        found = []
        if len(seekers) and len(others):
            one, many = Texts(seekers["text"], rarity), Texts(others["text"], rarity)
            component, doc_id = others["component"].to_numpy(), others["doc_id"].to_numpy()
            for i, (seeker, own) in enumerate(zip(seekers["doc_id"], seekers["component"], strict=True)):
                hit = np.flatnonzero((many.similarity(*one.one(i)) >= similar) & (component != own))
                _, each = np.unique(component[hit], return_index=True)
                found += [(seeker, x) for x in doc_id[hit[each]]]
        return pd.DataFrame(found, columns=["doc_id", "leader"], dtype="int64")

    sizes = members.groupBy("band").agg(F.ceil(F.count("*") / block).alias("blocks"), F.ceil(F.sum(F.col("apart").cast("int")) / block).alias("apart_blocks"))
    dealt = members.join(sizes, "band").withColumn("h", F.xxhash64("doc_id", "band"))
    own, seek = F.pmod("h", "blocks"), F.pmod("h", "apart_blocks")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    stay = dealt.select("band", "doc_id", "component", own.alias("block"), every("apart_blocks").alias("part"), F.lit(False).alias("seeks"))
    go = dealt.where("apart").select("band", "doc_id", "component", every("blocks").alias("block"), seek.alias("part"), F.lit(True).alias("seeks"))
    return stay.union(go).join(texts, "doc_id").groupBy("band", "block", "part").applyInPandas(compare, "doc_id long, leader long")


#: Numbers from here on stand for texts whose id is missing or belongs to another text too.
FURTHER = 1 << 62


def _numbered(rows: DataFrame, digest: Column, shared: DataFrame) -> DataFrame:
    """Add ``node``, a number of its own for each text: the doc_id, unless an earlier text has it."""
    own = F.col("doc_id").isNotNull() & (F.col("first_text").isNull() | (F.col("first_text") == digest))
    other = F.shiftrightunsigned(F.xxhash64("doc_id", digest), 2) + FURTHER
    joined = rows.join(shared.withColumnRenamed("doc_id", "_shared"), F.col("doc_id") == F.col("_shared"), "left")
    return joined.withColumn("node", F.when(own, F.col("doc_id")).otherwise(other)).drop("_shared", "first_text")


def text_classes(documents: DataFrame, similar: float = SIMILAR, block: int = BLOCK_TEXTS) -> DataFrame:
    """(doc_id, copy_of, class_id, kept) for every different text of every id, if it has words.

    ``copy_of`` is the text's MD5; ``kept`` marks one text of each class.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity = word_rarity(texts)
    sampled = stored(band_keys(texts, rarity), "near-duplicate-bands")
    shared = sampled.where("doc_id is not null").groupBy("doc_id").agg(F.min("copy_of").alias("first_text"), F.max("copy_of").alias("last_text"))
    shared = stored(shared.where("first_text != last_text").drop("last_text"), "shared-ids")
    sampled = _numbered(sampled, F.col("copy_of"), shared)
    first = sampled.groupBy("copy_of").agg(F.min("node").alias("copied"), F.count("*").alias("n"), F.any_value("bands").alias("bands"))
    first = stored(first, "distinct-texts")
    banded = first.select(F.col("copied").alias("doc_id"), F.explode("bands").alias("band"))
    bands = banded.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("band", "doc_id"), "doc_id"))["doc_id"].alias("leader")).where("n > 1")
    members = stored(banded.join(bands, "band"), "near-duplicate-candidates")
    needed = members.select(F.col("doc_id").alias("node")).distinct()
    # Digests are computed again only where an id is missing or shared.
    digest = F.when(F.col("doc_id").isNull() | F.col("first_text").isNotNull(), F.md5("text"))
    wanted = _numbered(texts, digest, shared).join(needed, "node", "left_semi").select(F.col("node").alias("doc_id"), "text")
    wanted = stored(wanted.dropDuplicates(["doc_id"]), "candidate-texts")
    links = stored(_leader_links(members.where("doc_id != leader").select("doc_id", "leader").distinct(), wanted, rarity, similar), "near-duplicate-links")

    groups = components(links)
    label = lambda of: groups.select(F.col("id").alias(of), F.col("component").alias(f"{of}_component"))
    placed = members.where("n > 2").join(label("doc_id"), "doc_id", "left").join(label("leader"), "leader", "left")
    own = F.coalesce("doc_id_component", "doc_id")
    placed = placed.select("band", "doc_id", own.alias("component"), (own != F.coalesce("leader_component", "leader")).alias("apart"))
    placed = stored(placed, "near-duplicate-members")
    open_bands = placed.where("apart").select("band").distinct()
    more = _block_links(placed.join(open_bands, "band", "left_semi"), wanted, rarity, similar, block)

    classes = components(links.union(more))
    copies = sampled.select("doc_id", "node", "copy_of").distinct().join(first.where("n > 1").select("copy_of", "copied"), "copy_of", "left")
    copies = copies.withColumn("copied", F.coalesce("copied", "node"))
    found = copies.join(classes, copies["copied"] == classes["id"], "left").withColumn("component", F.coalesce("component", "copied"))
    ids = sampled.where(F.col("node") >= FURTHER).select(F.col("node").alias("component"), F.col("doc_id").alias("of_component")).distinct()
    class_id = F.when(F.col("component") < FURTHER, F.col("component")).otherwise(F.coalesce("of_component", "doc_id"))
    return found.join(ids, "component", "left").select("doc_id", "copy_of", class_id.alias("class_id"), (F.col("node") == F.col("component")).alias("kept"))


def _with_classes(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """All rows of ``documents`` with the columns _class_id and _kept of their text."""
    found = classes.select(F.col("doc_id").alias("_of"), F.col("copy_of").alias("_copy_of"), F.col("class_id").alias("_class_id"), F.col("kept").alias("_kept"))
    own = F.col("doc_id").eqNullSafe(F.col("_of")) & (F.md5("text") == F.col("_copy_of"))
    return documents.join(found, own, "left").drop("_of", "_copy_of")


def duplicate_classes(documents: DataFrame, similar: float = SIMILAR, block: int = BLOCK_TEXTS) -> DataFrame:
    """(doc_id, class_id) for every row; class_id is the smallest doc_id of its near duplicates.

    Two documents are in one class if a chain of similar texts joins them.
    Null, empty and blank texts are classes of their own. Columns other than doc_id and text are ignored.

    Different texts under one id are documents of their own, as are texts
    without an id; rows that repeat both id and text get the same result. A class
    in which no document has an id has none either. No documents give no rows.
    """
    rows = _with_classes(documents.select("doc_id", "text"), text_classes(documents, similar, block))
    return rows.select("doc_id", F.when(F.col("_kept").isNull(), F.col("doc_id")).otherwise(F.col("_class_id")).alias("class_id"))


def without_near_duplicates(documents: DataFrame, similar: float = SIMILAR, block: int = BLOCK_TEXTS) -> DataFrame:
    """One document of each class of near duplicates, with all its columns, and one row of each repeated document."""
    rows = _with_classes(documents, text_classes(documents, similar, block)).where(F.coalesce("_kept", F.lit(True)))
    return rows.withColumn("_digest", F.md5("text")).dropDuplicates(["doc_id", "_digest"]).select(*[F.col(f"`{c}`") for c in documents.columns])
