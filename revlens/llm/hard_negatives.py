"""Mines hard negatives: rows of another label that look almost as close as a true match.

Vectors are rotated and reduced to one bit for each dimension, with the length
of the vector along that code stored beside it. What the code misses is coded
again, a few times over. Counting bits then estimates an inner product, and by
the Cauchy-Schwarz inequality the true one can't differ by more than the
lengths of what is left. Only pairs whose interval could matter are scored, in
integers. The search compares stated anchors with all rows, block by block:
each block of anchors meets each block of rows in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.operators.topk import top_k_per_group

CODES = 4
PLANES = 6
BLOCK = 8192
STEP = 1024
SLACK = 1e-9


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis as 64-bit words."""
    data = np.packbits(bits, axis=-1)
    return np.pad(data, [(0, 0)] * (data.ndim - 1) + [(0, -data.shape[-1] % 8)]).view(np.uint64)


def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of every vector, the step along each, and the length of what no code covers."""
    rest, codes, steps = vectors.astype(float), [], []
    for i in range(CODES):
        turned = rest @ rotation(vectors.shape[1], i)
        ahead = turned > 0
        step = np.abs(turned).mean(1)
        codes.append(packed(ahead))
        steps.append(step)
        rest = rest - (np.where(ahead, 1.0, -1.0) * step[:, None]) @ rotation(vectors.shape[1], i).T
    return np.stack(codes, 1), np.stack(steps, 1), np.linalg.norm(rest, axis=1)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length, as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Rows:
    """Vectors with their codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    rest: np.ndarray

    @classmethod
    def parts(cls, table: pa.Table) -> Iterator[Rows]:
        """The rows of a table, ``STEP`` at a time."""
        for i in range(0, len(table), STEP):
            part = table.slice(i, STEP)
            yield cls(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"]),
                      matrix(part["codes"]).view(np.uint64).reshape(len(part), CODES, -1),
                      matrix(part["steps"]), part["rest"].to_numpy())


class Asked:
    """Anchors, turned and cut into bit planes, so that products with codes are counts of bits."""

    def __init__(self, vectors: np.ndarray):
        self.lengths = np.linalg.norm(vectors.astype(float), axis=1)
        self.turns = []
        for i in range(CODES):
            turned = vectors @ rotation(vectors.shape[1], i)
            low = turned.min(1, keepdims=True)
            width = np.maximum((turned.max(1, keepdims=True) - low) / (2 ** PLANES - 1), 1e-300)
            level = np.rint((turned - low) / width).astype(np.int64)
            near = low + width * level
            planes = [packed((level >> p & 1).astype(bool)) for p in range(PLANES)]
            missed = np.linalg.norm(turned - near, axis=1)[:, None]
            self.turns.append((planes, low, width, near.sum(1, keepdims=True), missed))

    def bounds(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of every anchor with every row."""
        guess = np.zeros((len(self.lengths), len(rows.ids)))
        lengths = np.linalg.norm(rows.vectors.astype(float), axis=1)
        error = self.lengths[:, None] * (rows.rest + SLACK * lengths) + SLACK
        for i, (planes, low, width, total, missed) in enumerate(self.turns):
            code, step = rows.codes[:, i], rows.steps[:, i]
            ones = sum(np.bitwise_count(plane[:, None] & code).sum(2, dtype=np.int64) << p
                       for p, plane in enumerate(planes))
            ahead = low * np.bitwise_count(code).sum(1, dtype=np.int64) + width * ones
            guess += step * (2 * ahead - total)
            error += missed * step * np.sqrt(rows.vectors.shape[1])
        return guess - error, guess + error


def first(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` of each key: highest scores first, then smallest ids."""
    order = np.lexsort((ids, -scores, keys))
    starts = np.nonzero(np.diff(keys[order], prepend=-1))[0]
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def search(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int) -> Iterator[pa.Table]:
    """For each range of each anchor, the first ``k`` rows whose score lies within it.

    Rows have the anchor's label, or another one. Only the first ``k`` of this
    block of rows come out.
    """
    for i in range(0, len(anchors), STEP):
        part = anchors.slice(i, STEP)
        ids, vectors = part["id"].to_numpy(), matrix(part["vector"])
        asked, ranges = Asked(vectors), part["ranges"].to_pylist()
        hits = [np.empty((4, 0), np.int64)]
        for block in Rows.parts(rows):
            low, high = asked.bounds(block)
            match = ((part["label"].to_numpy()[:, None] == block.labels) == same_label) & (ids[:, None] != block.ids)
            for n in range(max(map(len, ranges))):
                own = np.array([j for j, r in enumerate(ranges) if len(r) > n])
                least, most = (np.array([ranges[j][n][f] for j in own], np.int64) for f in ("least", "most"))
                lower, upper = low[own], high[own]
                may = match[own] & (upper >= least[:, None]) & (lower <= most[:, None])
                if len(block.ids) > k:
                    # Rows that can't reach the k-th best of those surely within the range are out.
                    sure = may & (lower >= least[:, None]) & (upper <= most[:, None])
                    may &= upper >= np.partition(np.where(sure, lower, -np.inf), -k, axis=1)[:, [-k]]
                a, r = np.nonzero(may)
                score = np.einsum("ij,ij->i", vectors[own[a]], block.vectors[r])
                fits = (score >= least[a]) & (score <= most[a])
                a, r, score = a[fits], r[fits], score[fits]
                chosen = first(a, score, block.ids[r], k)
                hits.append(np.stack([own[a], np.full(len(a), n), block.ids[r], score])[:, chosen])
        place, n, found, score = np.concatenate(hits, 1)
        chosen = first(place * k + n, score, found, k)
        yield pa.table({"anchor_id": ids[place[chosen]], "range": n[chosen], "found_id": found[chosen],
                        "score": score[chosen]})


def searched(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, range, found_id, score, rank): the first ``k`` rows of every range of every anchor.

    ``anchors`` and ``rows`` carry their number of ``blocks``. Every pair of
    blocks is one group, so a task holds one block of each.
    """
    def cell(key: tuple, ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = list(search(ours, theirs, same_label, k)) if len(ours) and len(theirs) else []
        return pa.concat_tables(found) if found else pa.table(
            {c: pa.array([], pa.int64()) for c in ("anchor_id", "range", "found_id", "score")})

    def block(blocks: Column | str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))

    # Aliases tell the columns of anchors from those of rows: both come from one table.
    ours = anchors.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "ranges", "row_blocks")],
                          block("anchor_blocks").alias("a")).withColumn("r", every("row_blocks")).drop("row_blocks")
    theirs = rows.select("id", "label", "vector", "codes", "steps", "rest", "anchor_blocks",
                         block("row_blocks").alias("r")).withColumn("a", every("anchor_blocks")).drop("anchor_blocks")
    found = ours.groupBy("a", "r").cogroup(theirs.groupBy("a", "r")).applyInArrow(
        cell, "anchor_id bigint, range bigint, found_id bigint, score bigint")
    return top_k_per_group(found, ["anchor_id", "range"], [F.col("score").desc(), F.col("found_id")], k)


def prepared(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """One row per id with its vector in whole numbers and codes, saved.

    Components become floor(scale * x). Rows with a NULL id, label or vector, or
    with a component that is NULL or not finite, are left out. Of rows with the
    same id, the one with the smallest label, then vector, stays. Shorter
    vectors are filled up with zeros.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
            .select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    rows = saved(rows, "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, steps, rest = coded(matrix(pa.chunked_array([batch["vector"]])))
            yield pa.record_batch({
                "id": batch["id"], "label": batch["label"], "vector": batch["vector"],
                "codes": list(codes.reshape(len(rest), -1).view(np.int64)), "steps": list(steps), "rest": rest})

    full = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("vector")))
    return saved(rows.withColumn("vector", full).mapInArrow(
        encode, "id bigint, label bigint, vector array<bigint>, codes array<bigint>, steps array<double>, rest double"),
        "coded-vectors")


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, least: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id. See ``prepared`` for how rows are read. A row's score is its inner
    product with the anchor; higher scores come first, ties by smaller id. An
    anchor's positives are the first ``k`` other rows of its label. The
    negatives of a positive are the first ``k`` rows of other labels that score
    from ``least`` percent of the positive's score up to that score, so a true
    match that lacks its label isn't taken for one. Positives without a negative
    give no row. Scores must fit 64 bits.
    """
    rows = prepared(vectors, scale)
    asked = rows.withColumnRenamed("id", "vec_id").filter(is_anchor).withColumnRenamed("vec_id", "id")

    def blocks(of: DataFrame) -> Column:
        return F.lit(-(-of.count() // BLOCK) or 1).cast("bigint")

    counts = {"row_blocks": blocks(rows), "anchor_blocks": blocks(asked)}
    rows, asked = rows.withColumns(counts), asked.withColumns(counts)
    everything = F.array(F.struct(F.lit(-2 ** 63).alias("least"), F.lit(2 ** 63 - 1).alias("most")))
    positives = saved(searched(asked.withColumn("ranges", everything), rows, True, k).select(
        "anchor_id", (F.col("rank") - 1).cast("bigint").alias("range"), F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    # The smallest whole number that is at least ``least`` percent of the score.
    floor = F.expr(f"-((-{least} * positive_score - pmod(-{least} * positive_score, 100)) div 100)")
    ranges = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("range", floor.alias("least"), F.col("positive_score").alias("most")))),
        lambda x: F.struct(x["least"].alias("least"), x["most"].alias("most"))).alias("ranges"))
    found = searched(asked.join(ranges, "id"), rows, False, k)
    return found.join(positives, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
