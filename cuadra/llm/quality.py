"""Text quality from learned subword embeddings.

Every document is the average of the embeddings of its n-grams: runs of two to four
characters, single words and word pairs, all hashed into one table. A softmax layer over
the average gives the class. Table and layer are learned together by stochastic gradient
descent in numpy, on a bounded sample of labelled rows; scoring then reads every character
of every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.llm.texts import add_text_columns, code_points, mix, pieces, words
from cuadra.sources.tables import read_table

BUCKETS = 1 << 16
CHAR_GRAMS = (2, 3, 4)
# Labelled rows to learn from at most; the rest of the labels is not needed.
MAX_TRAINING_ROWS = 6_000


def ngram_buckets(text: str) -> list[np.ndarray]:
    """Table rows of the n-grams of ``text``, one array for each kind of n-gram.

    A word that follows itself counts as one common pair, whatever the word is, so that
    repetition can be learned from few examples.
    """
    points = code_points(f"\n{text}\n")
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    found, h = [], points * np.uint32(0x85EBCA6B)
    for n in range(2, max(CHAR_GRAMS) + 1):
        h = (h[:-1] ^ (h[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE35) + points[n - 1:] * np.uint32(0x27D4EB2F)
        if n in CHAR_GRAMS:
            found.append((h * np.uint32(0x9E3779B1)) >> shift)
    _, single = words(points)
    again = single[1:] == single[:-1]
    pair = np.where(again, np.uint64(1), mix(single[:-1] * np.uint64(3) + single[1:]))
    return found + [(h % np.uint64(BUCKETS)).astype(np.uint32) for h in (single, pair)]


@dataclass
class SubwordClassifier:
    """Embedding table (buckets x size), output layer (size x classes) and its bias."""

    table: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int = 2,
            size: int = 12, rate: float = 0.5, updates: int = 30_000, seed: int = 7) -> SubwordClassifier:
        """Learn from (table rows, share of each) per document; ``updates`` documents are
        visited, each at least four times, with a falling learning rate."""
        rng = np.random.default_rng(seed)
        model = cls(rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32),
                    np.zeros((size, classes), np.float32), np.zeros(classes, np.float32))
        passes = max(4, -(-updates // max(len(rows), 1)))
        order = np.concatenate([rng.permutation(len(rows)) for _ in range(passes)])
        for step, i in enumerate(order):
            buckets, share = rows[i]
            now = np.float32(rate * (1 - step / len(order)))
            hidden = share @ model.table[buckets]
            wrong = softmax(hidden @ model.output + model.bias)
            wrong[labels[i]] -= 1
            back = model.output @ wrong
            model.output -= now * np.outer(hidden, wrong)
            model.bias -= now * wrong
            model.table[buckets] -= now * len(buckets) ** 0.5 * np.outer(share, back)
        return model

    def scorer(self, label: int = 1):
        """Function from texts to the probability of ``label``.

        Average and output layer are both linear, so each table row is multiplied with the
        layer once and a text needs one sum over its n-grams.
        """
        rest = np.delete(np.arange(self.output.shape[1]), label)
        worth = self.table @ (self.output - self.output[:, [label]])[:, rest]
        bias = (self.bias - self.bias[label])[rest]

        def score(texts: list[str]) -> np.ndarray:
            total = np.zeros((len(texts), len(rest)))
            count = np.zeros(len(texts))
            for row, piece in pieces(texts):
                for found in ngram_buckets(piece):
                    for k in range(len(rest)):
                        total[row, k] += worth[:, k].take(found).sum(dtype=np.float64)
                    count[row] += len(found)
            logits = total / np.maximum(count, 1)[:, None] + bias
            return 1 / (1 + np.exp(np.minimum(logits, 700)).sum(1))

        return score


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, limit: int) -> DataFrame:
    """Documents of at most ``limit`` labelled rows, picked by a hash of the key.

    The chosen labels are bounded, so they are broadcast; the texts stay where they are.
    """
    few = labels.orderBy(F.xxhash64(key), key).limit(limit)
    return docs.join(F.broadcast(few), key)


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> SubwordClassifier:
    """Classifier learned from ``labels`` (key, label 0 or 1; other labels are ignored).

    Tasks turn the sampled texts into n-gram counts; those, not the texts, are collected.
    Without any labelled row the model gives every text 0.5.
    """
    chosen = labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    sample = labelled_sample(docs.select(key, text), chosen, key, max_rows)
    fields = [T.StructField("buckets", T.ArrayType(T.IntegerType())),
              T.StructField("counts", T.ArrayType(T.IntegerType()))]

    def prepare():
        def count(texts):
            found = [np.unique(np.concatenate(ngram_buckets(t)), return_counts=True) for t in texts]
            return [[b.astype(np.int32) for b, _ in found], [c.astype(np.int32) for _, c in found]]
        return count

    rows = add_text_columns(sample, text, fields, prepare, keep=[key, "label"]).toArrow().to_pandas()
    rows = rows.sort_values([key, "label"], kind="stable")
    documents = [(b, (c / max(c.sum(), 1)).astype(np.float32)) for b, c in zip(rows["buckets"], rows["counts"])]
    return SubwordClassifier.fit(documents, rows["label"].to_numpy())


def add_quality(docs: DataFrame, model: SubwordClassifier, text: str = "text",
                score: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability (0 to 1) that a text is of good quality.

    Null and empty texts are scored like any other, as a text without words.
    """
    return add_text_columns(docs, text, [T.StructField(score, T.DoubleType())],
                            lambda: (lambda texts, f=model.scorer(): [f(texts)]), keep)


def fold(key: str, parts: int) -> Column:
    """Fixed fold of a row: crc32 of the key as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of fold 1 of 3 are held out from learning."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.filter(fold("doc_id", 3) != 1))
    scored = add_quality(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
