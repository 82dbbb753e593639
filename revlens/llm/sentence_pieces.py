"""SentencePiece encoding and decoding through a table of distinct marked words.

Pieces can't reach across white space marks, so the library segments each
distinct word once; the ids of a text are those of its words, in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revlens.llm.marked_words import MARK, WordTable, marked_words, plain_pieces
from revlens.llm.token_counts import read_model


class WordIds(WordTable):
    """Ids of each marked word, as 32-bit integers in a byte string."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self.processor = processor
        self.lone_mark = np.int32(processor.piece_to_id(MARK)).tobytes()

    def find(self, word: str) -> bytes:
        return np.array(self.processor.encode(word), np.int32).tobytes() if word else self.lone_mark

    def learn(self, words: set[str]) -> None:
        """Segment all new ones among ``words`` in one call of the library."""
        new = [w for w in words if w not in self and w not in self.earlier and 0 < len(w) <= self.longest]
        for word, ids in zip(new, self.processor.encode(new, num_threads=1), strict=True):
            self.keep(word, pack(f"{len(ids)}i", *ids))


class Pieces:
    """A model with its table of words and the bytes that each id stands for."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.words = WordIds(self.processor)
        self.bytes = [b""] * self.processor.get_piece_size()
        for piece, i in plain_pieces(self.processor).items():
            self.bytes[i] = piece.replace(MARK, " ").encode()
        self.special = set()
        for i in range(len(self.bytes)):
            if self.processor.is_byte(i):
                self.bytes[i] = bytes([int(self.processor.id_to_piece(i)[1:-1], 16)])
            elif not self.bytes[i]:
                self.special.add(i)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        rows = [marked_words(t) for t in texts]
        self.words.learn(set().union(*rows))
        return [b"".join(map(self.words.__getitem__, words)) for words in rows]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the mark that encoding puts first.

        Ids with special tokens, or whose bytes are no valid text, go to the library.
        """
        if self.special.isdisjoint(ids):
            try:
                text = b"".join(map(self.bytes.__getitem__, ids)).decode()
                return text[1:] if text.startswith(" ") else text
            except UnicodeDecodeError:
                pass
        return self.processor.decode(ids)


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    """One table for each Python worker, kept from task to task."""
    return Pieces(model)


def parts(texts: pa.Array, size: int = 256) -> Iterator[list[str]]:
    """The texts of a batch, a few at a time, so that their words take little memory."""
    for i in range(0, len(texts), size):
        yield [t or "" for t in texts.slice(i, size).to_pylist()]


def encoded(text: Column | str, model: bytes) -> Column:
    """Token ids of ``text``, without begin or end ids; none for NULL or empty text."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        model_pieces = pieces(model)
        rows = [ids for part in parts(texts) for ids in model_pieces.encode(part)]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(rows), np.int32))

    return ids(text)


def decoded(ids: Column | str, model: bytes) -> Column:
    """The text that token ids stand for; empty for NULL or no ids."""
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        decode = pieces(model).decode
        return pa.array([decode(r.values.to_numpy().tolist() if r.is_valid else []) for r in rows], pa.string())

    return text(ids)


def tokenized(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with their token ids in the column ``ids``, which replaces one of that name."""
    return docs.withColumn("ids", encoded("text", model))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    model = read_model()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    texts = tokenized(docs, model).drop("text").withColumn("decoded", decoded("ids", model))
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
