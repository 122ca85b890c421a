"""Score how toxic texts are with a factorization machine over hashed terms.

Terms are a text's distinct words and the beginnings of its words, which stand for word
families in any language. A linear model adds up the weight of each term; a factorization
machine also gives each term a short vector, and the product of two vectors is the weight of
their terms occurring together, as an insult does with the mention of a group.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.texts import WORD, map_texts, saved

BUCKETS = 1 << 18
FACTORS = 4
#: Labelled documents to learn from, at most; chosen by a hash of their ids.
SAMPLE = 12_000
#: A term takes part if the classes differ in using it by so many standard errors.
SIGNIFICANT = 4.0
_STARTS = (4, 5, 6, 7)
_KNOWN = 300_000


def _hasher(used: np.ndarray | None = None) -> Callable[[str], np.ndarray]:
    """A function that gives the distinct buckets of a text's terms; with ``used``, only of those marked there."""
    known: dict[str, tuple[int, ...]] = {}

    def buckets(word: str) -> tuple[int, ...]:
        starts = (word[:n] + "*" for n in _STARTS if len(word) > n)
        every = (zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in (word, *starts))
        return tuple(every if used is None else (b for b in every if used[b]))

    def of(text: str) -> np.ndarray:
        distinct = set(WORD.findall(text.lower()))
        if len(known) > _KNOWN:
            known.clear()
        known.update((w, buckets(w)) for w in distinct.difference(known))
        found = set(chain.from_iterable(map(known.__getitem__, distinct)))
        return np.array(sorted(found), np.int32)

    return of

#: The log odds of every text if there are no labels to learn from, about one in twenty.
UNTRAINED = -3.0


class FactorizationMachine:
    """Weights and vectors of terms. Only terms that the classes use differently have any."""

    def __init__(self, terms: list[np.ndarray], labels: np.ndarray, rounds: int = 30, seed: int = 1):
        bad, n_bad = labels > 0, max(1, int((labels > 0).sum()))
        n_good = max(1, len(labels) - n_bad)
        count = lambda rows: np.bincount(np.concatenate([np.zeros(0, np.int32), *rows]), minlength=BUCKETS)
        in_bad = count([t for t, b in zip(terms, bad, strict=True) if b])
        in_good = count([t for t, b in zip(terms, bad, strict=True) if not b])
        share = (in_bad + in_good + 1) / (n_bad + n_good + 2)
        error = np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))
        self.used = np.abs(in_bad / n_bad - in_good / n_good) > SIGNIFICANT * error
        rng = np.random.default_rng(seed)
        self.bias = float(np.log(n_bad / n_good))
        self.weights = np.zeros(BUCKETS, np.float32)
        self.vectors = np.where(self.used[:, None], rng.normal(0, 0.05, (BUCKETS, FACTORS)), 0).astype(np.float32)
        self._learn([t[self.used[t]] for t in terms], bad.astype(np.float32), rounds, rng)

    def _learn(self, terms: list[np.ndarray], labels: np.ndarray, rounds: int, rng: np.random.Generator) -> None:
        """Gradient steps over batches; each weight's steps shrink with the gradients that it has seen."""
        seen_w, seen_v, rate, decay = np.full(BUCKETS, 1e-2), np.full((BUCKETS, FACTORS), 1e-2), 0.1, 1e-4
        if not terms:
            self.bias = UNTRAINED
        for _ in range(rounds if terms else 0):
            for rows in np.array_split(rng.permutation(len(terms)), max(1, len(terms) // 256)):
                sizes = np.array([len(terms[r]) for r in rows], int)
                at = np.concatenate([np.zeros(0, np.int32), *(terms[r] for r in rows)])
                row = np.repeat(np.arange(len(rows)), sizes)
                sums = np.zeros((len(rows), FACTORS))
                np.add.at(sums, row, self.vectors[at])
                score = self.bias + np.bincount(row, self.weights[at], len(rows))
                score += 0.5 * ((sums**2).sum(1) - np.bincount(row, (self.vectors[at] ** 2).sum(1), len(rows)))
                off = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]
                terms_used, place = np.unique(at, return_inverse=True)
                step_w = np.bincount(place, off[row], len(terms_used)) / len(rows) + decay * self.weights[terms_used]
                step_v = np.zeros((len(terms_used), FACTORS))
                np.add.at(step_v, place, off[row, None] * (sums[row] - self.vectors[at]))
                step_v = step_v / len(rows) + decay * self.vectors[terms_used]
                seen_w[terms_used] += step_w**2
                seen_v[terms_used] += step_v**2
                self.weights[terms_used] -= rate * step_w / np.sqrt(seen_w[terms_used])
                self.vectors[terms_used] -= rate * step_v / np.sqrt(seen_v[terms_used])
                self.bias -= rate * off.mean()

    def score(self, terms: np.ndarray) -> float:
        """The probability that a text with these terms is toxic."""
        v = self.vectors[terms := terms[self.used[terms]]]
        score = self.bias + self.weights[terms].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v**2).sum())
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of these documents, ``sample`` of them at most."""
    chosen = labels.dropna(subset=["doc_id", "toxic"]).dropDuplicates(["doc_id"])
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "toxic"), "toxicity-sample")

    def make() -> Callable[[str], tuple]:
        terms = _hasher()
        return lambda text: (terms(text).tobytes(),)

    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    rows = map_texts(texts, "terms binary", make, keep=("toxic",)).orderBy("doc_id").collect()
    return FactorizationMachine([np.frombuffer(r.terms, np.int32) for r in rows], np.array([r.toxic for r in rows], np.int32))


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, for each row of ``docs``.

    Null and empty texts get the score of a text without any telling term. Repeated rows get a row each.
    """

    def make() -> Callable[[str], tuple]:
        terms = _hasher(model.used)
        return lambda text: (model.score(terms(text)),)

    return map_texts(docs, "score double", make, id_col, text_col)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents. A fifth of the labels, chosen by a checksum of the id, is held out of the training."""
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return score_toxicity(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
