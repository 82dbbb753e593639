"""Language identification with Bloom filters sliced by language.

A filter slot holds one bit for each language. Looking up an n-gram combines a
few slots into the set of languages that contain it. Counting those sets over a
text, less the matches that chance would give, decides on its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.training import drawn, fold

GRAM = 5
SLOT_BITS = 18
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
GRAMS_PER_LANGUAGE = 20_000
SAMPLE_PER_LANGUAGE = 3_000
PART = 1 << 20
_LETTERS = np.array([c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)


def grams(text: bytes) -> np.ndarray:
    """The n-grams of UTF-8 bytes as numbers, one for each place; other than letters count as blanks."""
    letters = _LETTERS[np.frombuffer(text.lower(), np.uint8)].astype(np.uint64)
    n = max(0, len(letters) - GRAM + 1)
    found = np.zeros(n, np.uint64)
    for i in range(GRAM):
        found = found << np.uint64(8) | letters[i:i + n]
    return found


def slots(found: np.ndarray) -> Iterator[np.ndarray]:
    for factor in HASHES:
        yield (found * np.uint64(factor)) >> np.uint64(64 - SLOT_BITS)


@dataclass(frozen=True)
class LanguageFilter:
    """Slots of 64 bits, one bit for each of up to 64 languages."""

    languages: tuple[str, ...]
    slots: np.ndarray

    @classmethod
    def of(cls, found: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter that holds the n-grams found in each language."""
        table = np.zeros(1 << SLOT_BITS, np.uint64)
        for i, own in enumerate(found.values()):
            for at in slots(own):
                table[at] |= np.uint64(1 << i)
        return cls(tuple(found), table)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language, the share of n-grams in it beyond what chance matches."""
        joined = b" " + (b" " * GRAM).join(texts) + b" " * GRAM
        found = grams(joined)
        ends = np.cumsum([len(t) + GRAM for t in texts])
        starts = ends - [len(t) + GRAM for t in texts]
        blank = found == np.uint64(int.from_bytes(b" " * GRAM, "big"))
        masks = np.full(len(found), ~np.uint64(0))
        for at in slots(found):
            masks &= self.slots[at]
        masks[blank] = 0
        total = np.maximum(1, np.add.reduceat(~blank, starts, dtype=np.int64))
        result = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            bit = (self.slots >> np.uint64(i)) & np.uint64(1)
            chance = float(bit.mean()) ** len(HASHES)
            hits = np.add.reduceat((masks >> np.uint64(i)) & np.uint64(1), starts, dtype=np.int64)
            result[:, i] = np.clip((hits / total - chance) / (1 - chance), 0, None)
        return result


def learned(docs: DataFrame) -> list[LanguageFilter]:
    """Filters of the commonest n-grams of every value of ``lang``, 64 languages in each.

    Looks at about SAMPLE_PER_LANGUAGE documents of a language at most, drawn by
    a hash of their id, and keeps GRAMS_PER_LANGUAGE n-grams.
    """
    known = docs.filter("lang is not null and text is not null")
    counts = known.groupBy("lang").count()
    few = known.join(F.broadcast(counts), "lang").filter(drawn("doc_id", SAMPLE_PER_LANGUAGE, F.col("count")))

    def common(rows: pa.Table) -> pa.Table:
        found, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for i in range(0, len(rows), 500):
            part = grams((b" " * GRAM).join(t.encode() for t in rows["text"][i:i + 500].to_pylist()))
            more, n = np.unique(part, return_counts=True)
            found, at = np.unique(np.concatenate([found, more]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
        best = np.lexsort([found, -counts])[:GRAMS_PER_LANGUAGE]
        return pa.table({"lang": rows["lang"][:1], "grams": pa.array([found[best].tobytes()], pa.binary())})

    rows = (few.select("lang", "text").groupBy("lang")
            .applyInArrow(common, "lang string, grams binary").collect())
    found = {r.lang: np.frombuffer(bytes(r.grams), np.uint64) for r in sorted(rows, key=lambda r: r.lang)}
    names = list(found)
    return [LanguageFilter.of({k: found[k] for k in names[i:i + 64]}) for i in range(0, len(names), 64)]


def language(text: Column | str, filters: list[LanguageFilter]) -> Column:
    """The language of a text and how clearly it leads, as a struct (lang, score).

    Texts that are NULL or have no letter are ``und`` with score 0, as is every
    text if nothing was learned. The score is the winner's part of all shares.
    """
    names = [name for f in filters for name in f.languages]

    def told(texts: list[str]) -> Iterator[tuple[str, float]]:
        shares = np.concatenate([f.shares([t.encode() for t in texts]) for f in filters], 1)
        for text, row in zip(texts, shares, strict=True):
            if any(map(str.isalpha, text)):
                yield names[int(row.argmax())], float(row.max() / row.sum()) if row.sum() else 0.0
            else:
                yield "und", 0.0

    @F.arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        found, part, size = [], [], 0
        for text in texts:
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size > PART:
                found, part, size = found + list(told(part)), [], 0
        found += told(part) if part else []
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["lang", "score"])

    return identified(text) if names else F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    filters = learned(docs.filter(fold("doc_id", 4) != 2))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                       language("text", filters).alias("told")).select(
        "doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))
