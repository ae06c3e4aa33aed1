"""A toxicity classifier that does not lean on mentions of groups of people.

Texts are read as hashed runs of five bytes, A-Z as a-z, so parts of words
count in every language. The model is a logistic regression on them. For every
training text that names a group (a religion, an origin, a gender and so on)
there is a counterfactual twin in which the term is swapped for another of its
kind, and training adds a penalty on the difference of the two scores. So a
neutral mention of a group does not raise a score by itself.

Training takes a bounded sample of the labelled texts. Executors turn it into
features and count how often each occurs with either label. Those that stand
out in toxic texts are scaled by their log odds, and the driver fits their
weights. Scoring passes over all texts with a fixed table of weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.llm.storage import stored
from tidesync.llm.word_hashes import blocks, mix

RUN = 5
SLOTS = 1 << 18
#: Labelled texts taken for training, per label.
SAMPLE = {1: 2000, 0: 4000}
#: How clearly a feature must stand out in toxic texts, in standard deviations.
MIN_Z = 3.0
STEPS = 150
RIDGE = 1e-5
SWAP_PENALTY = 5.0
TOXIC_FROM = 0.3

#: Terms that name groups of people; terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "sikh"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "sikhs"),
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("mexican", "chinese", "indian", "american", "german", "french", "russian", "turkish", "polish", "nigerian"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly"),
)


def swap_terms(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """The text with every identity term replaced by the next of its kind; None if it has no such term."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    pattern = r"\b(?:" + "|".join(sorted(following, key=len, reverse=True)) + r")\b"
    swapped, n = re.subn(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)
    return swapped if n else None


#: Texts are scored in runs of about this many bytes, which bounds the memory of a task.
SCORED_BYTES = 1 << 18
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)
_LOWER[[*range(0x09, 0x0E)]] = 32


def _runs(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every run of bytes, and the first run of each text. Runs do not cross texts."""
    size = starts[1:] - starts[:-1]
    n = max(0, len(raw) - RUN + 1)
    code = np.zeros(n, np.uint64)
    low = _LOWER[raw]
    for i in range(RUN):
        code = (code << np.uint64(8)) | low[i : n + i]
    slots = (mix(code) >> np.uint64(64 - 18)).astype(np.int64)
    inside = np.ones(n, bool)
    for back in range(1, RUN):
        cut = starts[1:-1] - back
        inside[cut[(cut >= 0) & (cut < n)]] = False
    return slots[inside], np.concatenate([[0], np.cumsum(np.maximum(size - RUN + 1, 0))])


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of one text and their values: counts over the root of their sum."""
    slots = [_runs(raw, starts)[0] for _, raw, starts in blocks(pa.array([text]))]
    slot, n = np.unique(np.concatenate([np.zeros(0, np.int64), *slots]), return_counts=True)
    return slot.astype(np.int32), (n / np.sqrt(max(1, n.sum()))).astype(np.float32)


class Rows:
    """Sparse rows with a product from either side."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]]):
        self.start = np.cumsum([0, *(len(slot) for slot, _ in rows)])
        self.row = np.repeat(np.arange(len(rows)), np.diff(self.start))
        self.slot = np.concatenate([np.zeros(0, np.int64), *(np.asarray(slot, np.int64) for slot, _ in rows)])
        self.value = np.concatenate([np.zeros(0, np.float32), *(np.asarray(value, np.float32) for _, value in rows)])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.slot], len(self.start) - 1)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.slot, self.value * errors[self.row].astype(np.float32), SLOTS)


def fit(texts: Rows, toxic: np.ndarray, swaps: Rows, penalty: float = SWAP_PENALTY) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic regression.

    ``swaps`` has one row per counterfactual pair, the features of the one
    text minus those of the other; their squared scores are penalised. Labels
    weigh alike, however rare they are. Without both labels the weights stay 0.
    """
    weights, bias = np.zeros(SLOTS), 0.0
    if len(set(toxic.tolist())) < 2:
        return weights, float(toxic.mean() * 8 - 4) if len(toxic) else -4.0
    share = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum())
    pairs = max(1, len(swaps.start) - 1)
    mean, spread, bias_mean, bias_spread = np.zeros(SLOTS), np.zeros(SLOTS), 0.0, 0.0
    for step in range(1, STEPS + 1):
        error = share * (1 / (1 + np.exp(-(texts.times(weights) + bias))) - toxic)
        slope = texts.back(error) + RIDGE * weights + swaps.back(2 * penalty / pairs * swaps.times(weights))
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        bias_mean, bias_spread = 0.9 * bias_mean + 0.1 * error.sum(), 0.99 * bias_spread + 0.01 * error.sum() ** 2
        rate = 0.1 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights -= rate * mean / (np.sqrt(spread) + 1e-6)
        bias -= rate * bias_mean / (np.sqrt(bias_spread) + 1e-6)
    return weights, float(bias)


@dataclass(frozen=True)
class Model:
    """A weight for every slot, and the bias."""

    weights: np.ndarray
    bias: float


FEATURES = "doc_id long, toxic int, twin boolean, slots array<int>, amounts array<float>"


def _features(sample: DataFrame) -> DataFrame:
    """A row of features per sampled text, and one more for its counterfactual twin if it names a group."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, toxic, text in zip(batch["doc_id"], batch["toxic"], batch["text"], strict=True):
                twin = swap_terms(text)
                found += [(doc_id, toxic, x is twin, *_counts(x)) for x in (text, twin) if x is not None]
            yield pd.DataFrame(found, columns=["doc_id", "toxic", "twin", "slots", "amounts"])

    return sample.mapInPandas(rows, FEATURES)


def _sampled(labels: DataFrame, sample: dict[int, int]) -> DataFrame:
    """Up to the given number of ids of each label, in the order of a hash."""
    parts = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for label, n in sample.items()]
    return parts[0].union(parts[1])


def _difference(a: dict[int, float], b: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
    slots = sorted({*a, *b})
    return np.array(slots, np.int32), np.array([a.get(x, 0.0) - b.get(x, 0.0) for x in slots], np.float32)


def train(documents: DataFrame, labels: DataFrame, sample: dict[int, int] = SAMPLE) -> Model:
    """Fit a model on labelled texts.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1;
    rows with another value or none are ignored). ``sample`` bounds the number
    of texts per label. Null texts are not used. If a label has no text, every
    score is the same.
    """
    chosen = _sampled(labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)").dropDuplicates(["doc_id"]), sample)
    texts = documents.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("doc_id", "toxic", "text")
    features = stored(_features(texts), "toxicity-features")
    n = {r["toxic"]: r["n"] for r in features.where("not twin").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    weights = np.zeros(SLOTS, np.float32)
    if len(n) < 2:
        return Model(weights, 4.0 if 1 in n else -4.0)
    slots = features.where("not twin").select("toxic", F.explode("slots").alias("slot"))
    seen = slots.groupBy("slot").agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("n"))
    share = seen["n"] / (n[0] + n[1])
    gap = seen["in_toxic"] / n[1] - (seen["n"] - seen["in_toxic"]) / n[0]
    clear = gap > MIN_Z * F.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    odds = F.log((seen["in_toxic"] + 0.5) / (n[1] + 1)) - F.log((seen["n"] - seen["in_toxic"] + 0.5) / (n[0] + 1))
    scale = np.zeros(SLOTS, np.float32)
    for r in seen.where(clear).select("slot", odds.alias("odds")).collect():  # at most SLOTS rows
        scale[r["slot"]] = r["odds"]
    return _fitted(features, scale)


def _fitted(features: DataFrame, scale: np.ndarray) -> Model:
    """Collect the scaled features of the bounded sample and fit the weights."""

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [np.flatnonzero(scale[x]) for x in batch["slots"]]
            batch["amounts"] = [a[k] * scale[x[k]] for x, a, k in zip(batch["slots"], batch["amounts"], kept, strict=True)]
            batch["slots"] = [x[k] for x, k in zip(batch["slots"], kept, strict=True)]
            yield batch

    rows = features.mapInPandas(scaled, FEATURES).toPandas().sort_values(["doc_id", "twin"], ignore_index=True)
    twins = {r.doc_id: dict(zip(r.slots, r.amounts, strict=True)) for r in rows[rows["twin"]].itertuples()}
    texts = rows[~rows["twin"]]
    pairs = [_difference(dict(zip(r.slots, r.amounts, strict=True)), twins[r.doc_id]) for r in texts.itertuples() if r.doc_id in twins]
    for group in IDENTITY_TERMS:  # the bare terms, for those that the sample never names
        alone = [dict(zip(slot.tolist(), (amount * scale[slot]).tolist(), strict=True)) for slot, amount in (_counts(f" {x} ") for x in group)]
        pairs += [_difference(a, b) for a, b in zip(alone, alone[1:] + alone[:1], strict=True)]
    weights, bias = fit(Rows(list(zip(texts["slots"], texts["amounts"], strict=True))), texts["toxic"].to_numpy(), Rows(pairs))
    return Model((weights * scale).astype(np.float32), bias)


def text_scores(model: Model, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1 of a column of texts; null counts as empty."""
    found = []
    for _, raw, starts in blocks(texts, SCORED_BYTES):
        slots, first = _runs(raw, starts)
        sums = np.concatenate([[0.0], np.cumsum(model.weights[slots], dtype=np.float64)])[first]
        found.append((sums[1:] - sums[:-1]) / np.sqrt(np.maximum(1, first[1:] - first[:-1])))
    return 1 / (1 + np.exp(-(np.concatenate([np.zeros(0), *found]) + model.bias)))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """All columns of ``documents`` and a score, higher for texts that are likelier toxic.

    Only the text is read. An existing column named score is replaced.
    """
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(text_scores(Model(weights, bias), text))

    return documents.withColumn("score", score("text"))
