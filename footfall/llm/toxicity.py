"""A toxicity classifier over subword bags, trained in numpy and applied by Spark."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import exp
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import CACHED_WORDS, ascii_lower, hold_caches, shorten, texts_of, whole_text

BUCKETS = 1 << 17
DIMENSIONS = 8
STEPS = 60
DECAY = 0.001
# Words in fewer sampled texts are left out: a model could learn those texts by heart.
LEAST_TEXTS = 3
# Labelled documents that a model is fitted on, half of them toxic where there are enough.
TRAINING_DOCUMENTS = 6000
EDGES = "\"'.,;:!?#*$%&|()[]<>"


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its runs of three and four bytes.

    A misspelled word shares most runs with the word it comes from, and so
    most of its vectors.
    """
    marked = f"<{word.strip(EDGES)}>".encode()
    runs = [marked, *(marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1))]
    return [crc32(run) % BUCKETS for run in runs]


class WordLogits(dict):
    """Each word's logit: the mean weight of its subwords. Shortened when it grows past ``limit``."""

    def __init__(self, weights: np.ndarray, limit: int = CACHED_WORDS):
        super().__init__()
        self._weights = weights.tolist()
        self._limit = limit

    def __missing__(self, word: str) -> float:
        shorten(self, self._limit)
        buckets = subwords(word)
        self[word] = value = sum(map(self._weights.__getitem__, buckets)) / len(buckets)
        return value

    def strongest(self, text: str) -> float:
        """Highest logit among the text's words; 0, as for a neutral word, without any."""
        return max(map(self.__getitem__, set(ascii_lower(text).split())), default=0.0)


@dataclass
class ToxicityModel:
    """Each subword's weight towards the toxic class, and the line from the strongest word to odds."""

    weights: np.ndarray
    slope: float
    bias: float

    def score(self, text: str, logits: WordLogits | None = None) -> float:
        """Probability that the text is toxic."""
        logits = WordLogits(self.weights) if logits is None else logits
        return 1 / (1 + exp(-min(max(self.slope * logits.strongest(text) + self.bias, -50.0), 50.0)))


@lru_cache(maxsize=1)
def _worker_logits(weights: bytes) -> WordLogits:
    """One table of word logits per Python worker and model."""
    return WordLogits(np.frombuffer(weights, dtype=np.float32))


def _fit_words(texts: Sequence[str], labels: np.ndarray, steps: int, random: np.random.Generator) -> np.ndarray:
    """Subword vectors and softmax, trained together to tell which class's texts a word is found in."""
    seen = np.bincount(labels, minlength=2)
    found = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        found[label].update(set(ascii_lower(text).split()))
    words = [word for word in found[0] | found[1] if found[0][word] + found[1][word] >= LEAST_TEXTS]
    if not words:
        return np.zeros(BUCKETS, np.float32)
    target = np.array([[found[0][word] / seen[0], found[1][word] / seen[1]] for word in words], dtype=np.float32)
    parts = [subwords(word) for word in words]
    sizes = np.array([len(part) for part in parts])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    bucket = np.concatenate(parts)
    order = np.argsort(bucket, kind="stable")
    firsts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
    used, owner = bucket[order][firsts], np.repeat(np.arange(len(words)), sizes)[order]
    place = np.empty(len(bucket), dtype=np.int64)
    place[order] = np.repeat(np.arange(len(firsts)), np.diff(np.r_[firsts, len(bucket)]))
    share = (1 / sizes)[:, None].astype(np.float32)

    parameters = [
        random.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32),
        random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32),
    ]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    total = target.sum(axis=1, keepdims=True)
    for step in range(1, steps + 1):
        vectors, output = parameters
        average = np.add.reduceat(vectors[place], starts, axis=0) * share
        logits = average @ output
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) * total - target
        back = (error @ output.T) * share
        gradients = [np.add.reduceat(back[owner], firsts, axis=0), average.T @ error]
        for parameter, gradient, (first, second) in zip(parameters, gradients, moments):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient * gradient - second)
            parameter *= 1 - DECAY
            parameter -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = parameters[0] @ (parameters[1][:, 1] - parameters[1][:, 0])
    return weights


def train(texts: Sequence[str], toxic: Sequence[int], steps: int = STEPS, seed: int = 7) -> ToxicityModel:
    """Fit a model on labelled texts.

    A toxic text holds few toxic words, so the softmax judges the average of one
    word's subwords, and a text is as toxic as its strongest word. Each fifth
    text is kept from that fit and sets the line from the strongest word to odds.
    Without texts of both classes every text scores the share of toxic ones.
    """
    labels = np.asarray(toxic, dtype=np.int64)
    random = np.random.default_rng(seed)
    apart = random.permutation(len(labels)) % 5 == 0
    if min(np.bincount(labels[~apart], minlength=2)) == 0:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, float(np.log(share / (1 - share))))
    weights = _fit_words([t for t, a in zip(texts, apart) if not a], labels[~apart], steps, random)
    top = np.array(list(map(WordLogits(weights).strongest, texts)))
    judged = apart if min(np.bincount(labels[apart], minlength=2)) >= 20 else np.ones_like(apart)
    order = np.argsort(top[judged])
    tops, sorted_labels = top[judged][order], labels[judged][order]
    # Errors when everything above position i is called toxic.
    errors = np.r_[0, np.cumsum(sorted_labels)] + np.r_[np.cumsum((1 - sorted_labels)[::-1])[::-1], 0]
    best = np.flatnonzero(errors == errors.min())
    edges = np.r_[tops[0] - 1, tops, tops[-1] + 1]
    cut = float((edges[best[0]] + edges[best[-1] + 1]) / 2)
    return ToxicityModel(weights, 4 / max(float(tops[-1] - cut), 1e-3), -4 * cut / max(float(tops[-1] - cut), 1e-3))


def fit_toxicity(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``size`` rows of ``docs`` that ``labels`` (``doc_id, toxic``) covers.

    Up to half of them are toxic. Rows are taken by a hash of their id, which
    spreads them over the whole table.
    """
    known = labels.filter(F.col("toxic").isNotNull()).join(docs.select("doc_id"), "doc_id", "left_semi")
    taken = [
        known.filter(F.col("toxic") == toxic).groupBy("doc_id").agg(F.lit(toxic).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2)
        for toxic in (0, 1)
    ]
    rows = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(taken[0].union(taken[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    )
    rows.sort(key=lambda row: (row.doc_id, row.toxic))
    return train([row.text for row in rows], [row.toxic for row in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every text in ``docs``.

    A null or empty text scores as neutral words do. Repeated rows are scored
    each, an empty table gives no rows, and other columns are ignored.
    """
    weights, slope, bias = model.weights.tobytes(), model.slope, model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logits = _worker_logits(weights)
        hold_caches(logits)
        own = ToxicityModel(np.frombuffer(weights, dtype=np.float32), slope, bias)
        for batch in batches:
            scores = [own.score(text, logits) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"]
            )

    return (
        docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
        .mapInArrow(score, "doc_id long, score double")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, all columns kept.

    A null or empty text scores as neutral words do. Repeated rows are judged alike, and an
    empty table gives no rows.
    """
    weights, slope, bias = model.weights.tobytes(), model.slope, model.bias

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logits = _worker_logits(weights)
        hold_caches(logits)
        own = ToxicityModel(np.frombuffer(weights, dtype=np.float32), slope, bias)
        for batch in batches:
            yield batch.filter(pa.array([own.score(text, logits) < 0.5 for text in texts_of(batch)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
