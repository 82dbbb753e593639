"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL.

The features of a text are its words, its pairs of words, and for every word
its shape with the distance to the same word before. All are hashed into one
weight vector, so scoring is a sparse dot product.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.marked_words import WordTable
from revlens.llm.training import fold, labelled_sample

BITS = 18
SAMPLE = 16_000
SCALE = 20.0
_SHAPES = [(re.compile(p), s) for p, s in (
    (r"[^\W\d_A-Z]+", "a"), (r"[A-Z]+", "A"), (r"\d+", "0"), (r"(\W)\1+", r"\1\1"))]


class WordHashes(WordTable):
    """Two 32-bit hashes of a word in one number: of the word and of its shape."""

    def find(self, word: str) -> int:
        shape = word
        for pattern, sign in _SHAPES:
            shape = pattern.sub(sign, shape)
        return xxhash.xxh32_intdigest(word) << 32 | xxhash.xxh32_intdigest(shape)


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def features(text: str) -> np.ndarray:
    """Places of all features of ``text`` in the weight vector, repeats included."""
    words = text.split()
    both = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    whole, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    order = np.argsort(whole, kind="stable")
    again = whole[order][1:] == whole[order][:-1]
    back = np.zeros(len(words), np.int64)
    back[order[1:][again]] = np.diff(order)[again]
    distance = np.frexp(back)[1].astype(np.uint64)
    pairs = whole[:-1] * np.uint64(31) + whole[1:] + np.uint64(7)
    shaped = (shape + np.uint64(1)) * np.uint64(131) + distance
    mixed = np.concatenate([whole, pairs, shaped]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def dot(weights: np.ndarray, text: str) -> float:
    """Log-odds of a text: the bias, in the last place, plus the scaled mean weight of its features."""
    places = features(text)
    return float(weights[-1]) + (SCALE * float(weights[places].mean()) if len(places) else 0.0)


def train(texts: list[str], labels: list[int], passes: int = 3, rate: float = 0.3, smooth: float = 1.0,
          l1: float = 0.01, l2: float = 0.1) -> np.ndarray:
    """Weights by follow-the-regularised-leader, one text at a time, in the given order."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def leader(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((smooth + np.sqrt(n[at])) / rate + l2))

    rows = []
    for text in texts:
        places, counts = np.unique(features(text), return_counts=True)
        rows.append((np.append(places, size - 1).astype(np.int32),
                     np.append(SCALE * counts / max(1, counts.sum()), 1.0).astype(np.float32)))
    for _ in range(passes):
        for (at, value), label in zip(rows, labels, strict=True):
            weights = leader(at)
            odds = min(30.0, max(-30.0, float(weights @ value)))
            gradient = (1 / (1 + np.exp(-odds)) - label) * value
            squared = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / rate * weights
            n[at] = squared
    return leader(np.arange(size)).astype(np.float32)


def fitted(sample: DataFrame) -> bytes:
    """Weights as 32-bit floats, fitted on a bounded sample of (text, label); all zero without rows."""
    def fit(rows: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorted by a hash, they give the same weights every time.
        hashes = [xxhash.xxh64_intdigest(t) for t in rows["text"].to_pylist()]
        rows = rows.take(np.lexsort([rows["label"].to_numpy(), np.array(hashes, np.uint64)]))
        weights = train(rows["text"].to_pylist(), rows["label"].to_pylist())
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    found = (sample.select("text", F.col("label").cast("int").alias("label"), F.lit(0).alias("one"))
             .groupBy("one").applyInArrow(fit, "weights binary").collect())
    return bytes(found[0][0]) if found else np.zeros((1 << BITS) + 1, np.float32).tobytes()


def score(text: Column | str, weights: bytes) -> Column:
    """Probability that a text has label 1; NULL counts as empty."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        model = np.frombuffer(weights, np.float32)
        odds = np.array([dot(model, t.as_py() or "") for t in texts])
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return scored(text)


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(fold("doc_id", 3) != 1)
    weights = fitted(labelled_sample(docs, labels, "quality", SAMPLE))
    return docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score("text", weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
