"""Token counts by byte-pair merging over a heap and a linked list.

Counting needs no token ids: a text has as many tokens as it has symbols at
first, less the merges. Each word is merged on its own, since no piece of the
vocabulary reaches across white space marks.
"""

from __future__ import annotations

import os
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revlens.llm.marked_words import MARK, WordTable, marked_words, plain_pieces


class WordTokens(WordTable):
    """Tokens of each marked word."""

    def __init__(self, model: bytes):
        super().__init__()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = plain_pieces(processor)
        scores = {p: processor.get_score(i) for p, i in pieces.items()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {p: order[score] for p, score in scores.items()}
        self.characters = frozenset(p for p in pieces if len(p) == 1)
        self.adjacent = {pair for p in pieces for pair in pairwise(p)}

    def find(self, word: str) -> int:
        """Tokens of the mark and ``word``: those of its parts, cut where no piece joins two characters."""
        marked = MARK + word.replace(" ", MARK)
        cuts = [i for i, pair in enumerate(pairwise(marked), 1) if pair not in self.adjacent]
        if not cuts:
            return self.merged(marked)
        return self[word[:cuts[0] - 1]] + sum(
            self.merged(marked[a:b]) for a, b in pairwise([*cuts, len(marked)]))

    def merged(self, word: str) -> int:
        """Symbols left when no adjacent pair of ``word`` forms a piece.

        The pair of lowest rank goes first, the leftmost among equals. A
        character outside the vocabulary counts as its UTF-8 bytes.
        """
        end = len(word)
        left = end if self.characters.issuperset(word) else sum(
            1 if c in self.characters else len(c.encode()) for c in word)
        if end == 1:
            return left
        rank, symbols, shift = self.ranks.get, list(word), end.bit_length()
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        # The rank of each symbol with the next one; -1 if they form no piece.
        pair_ranks = [rank(a + b, -1) for a, b in pairwise(word)] + [-1]
        heap = [r << shift | i for i, r in enumerate(pair_ranks) if r >= 0]
        heapify(heap)
        while heap:
            first = heappop(heap)
            i = first & (1 << shift) - 1
            if pair_ranks[i] != first >> shift:
                continue  # one of the two has been merged with another since
            j = following[i]
            merged = symbols[i] = symbols[i] + symbols[j]
            pair_ranks[j] = pair_ranks[i] = -1
            left -= 1
            k = following[i] = following[j]
            if k < end:
                previous[k] = i
                if (r := rank(merged + symbols[k], -1)) >= 0:
                    pair_ranks[i] = r
                    heappush(heap, r << shift | i)
            h = previous[i]
            if h >= 0:
                r = pair_ranks[h] = rank(symbols[h] + merged, -1)
                if r >= 0:
                    heappush(heap, r << shift | h)
        return left


@lru_cache(maxsize=1)
def word_tokens(model: bytes) -> WordTokens:
    """One table for each Python worker, kept from task to task."""
    return WordTokens(model)


def token_count(text: Column | str, model: bytes) -> Column:
    """Number of tokens of ``text`` under a SentencePiece BPE model, 0 for NULL or empty text.

    Begin and end tokens aren't counted. Texts of any length count whole.
    """
    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        tokens = word_tokens(model).__getitem__
        return pa.array([sum(map(tokens, marked_words(t.as_py() or ""))) for t in texts], pa.int64())

    return counted(text)


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def with_token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit; columns of these names are replaced."""
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("n_tokens", token_count("text", model))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, read_model()).drop("text")
