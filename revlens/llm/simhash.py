"""SimHash near-duplicates, found with vantage-point trees over Hamming space.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form groups. A small tree, fitted on a
bounded sample, deals the distinct fingerprints to shards. One that lies within
reach of a boundary also visits the shard beyond it. Each shard builds its own
tree, prunes by the triangle inequality and compares what is left exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.storage import saved

LEAF = 512
SAMPLE = 20_000


def simhash(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Majority of the bits of the XXH64 hashes of all word shingles; 0 without words.

    Words are lower-cased in A-Z and split at ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    digests = map(partial(xxhash.xxh64_digest, seed=seed),
                  map(b" ".join, zip(*[words[i:] for i in range(size)], strict=False)))
    counts, n = np.zeros(64, np.int64), 0
    while part := b"".join(islice(digests, 1 << 16)):
        bits = np.unpackbits(np.frombuffer(part, np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int64)
        n += len(bits)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of a text as a signed 64-bit integer; NULL counts as empty."""
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or "", shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


@dataclass(frozen=True)
class Node:
    """A vantage point; members within ``radius`` of it belong to ``inside``."""

    point: np.uint64
    radius: int
    inside: Node | None
    outside: Node | None


def distances(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def split_at(members: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point for distinct ``members`` and the radius that halves them best."""
    point = members[len(members) // 2]
    away = distances(members, point)
    return point, int(min(np.median(away), away.max() - 1))


def grow(sample: np.ndarray, depth: int) -> Node | None:
    """A tree of at most ``depth`` levels over a sample of distinct fingerprints."""
    if depth == 0 or len(sample) < 2:
        return None
    point, radius = split_at(sample)
    near = distances(sample, point) <= radius
    return Node(point, radius, grow(sample[near], depth - 1), grow(sample[~near], depth - 1))


def parted(node_point: np.uint64, radius: int, members: np.ndarray, visitors: np.ndarray,
           reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members and visitors of the inner, then the outer side.

    Inner members near the boundary visit the outer side, so every close pair
    meets once. Visitors go wherever a member within reach could be.
    """
    away, theirs = distances(members, node_point), distances(visitors, node_point)
    near = away <= radius
    yield members[near], visitors[theirs <= radius + reach]
    yield members[~near], np.concatenate([members[near & (away + reach > radius)],
                                          visitors[theirs + reach > radius]])


def dealt(tree: Node | None, members: np.ndarray, visitors: np.ndarray, reach: int,
          path: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, members, visitors) for every shard of ``tree`` that gets any."""
    if not len(members) and not len(visitors):
        return
    if tree is None:
        yield path, members, visitors
        return
    sides = parted(tree.point, tree.radius, members, visitors, reach)
    for way, (branch, (own, guests)) in enumerate(zip((tree.inside, tree.outside), sides, strict=True)):
        yield from dealt(branch, own, guests, reach, 2 * path + way)


def stars(members: np.ndarray, visitors: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Links that join all close fingerprints of a shard, as rows (one, smallest of its group).

    Compares members with members and visitors. Each leaf of the tree yields at
    most one row for each of its fingerprints, however many are alike.
    """
    if not len(members):
        return
    if len(members) > LEAF:
        for own, guests in parted(*split_at(members), members, visitors, reach):
            yield from stars(own, guests, reach)
        return
    for start in range(0, max(1, len(visitors)), 8 * LEAF):
        points = np.concatenate([members, visitors[start:start + 8 * LEAF]])
        a, b = np.nonzero(np.bitwise_count(members[:, None] ^ points[None, :]) <= reach)
        a, b = a[a != b], b[a != b]
        if not len(a):
            continue
        labels = np.arange(len(points))
        while True:
            lower = labels.copy()
            np.minimum.at(lower, a, labels[b])
            np.minimum.at(lower, b, labels[a])
            lower = lower[lower]
            if (lower == labels).all():
                break
            labels = lower
        linked = np.nonzero(labels != np.arange(len(points)))[0]
        yield np.stack([points[linked], points[labels[linked]]], 1)


def close_links(prints: DataFrame, reach: int = 2, shard_size: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in ``reach`` bits or fewer.

    ``prints`` has distinct values in its column ``fingerprint`` and is read
    more than once. Chains of links join every close pair; pairs within a large
    group are not listed one by one.
    """
    spark = prints.sparkSession
    shards = max(prints.count() / shard_size, spark.sparkContext.defaultParallelism)
    sample = [r[0] for r in prints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()]
    tree = grow(np.array(sample, np.int64).view(np.uint64), int(np.ceil(np.log2(shards))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for shard, own, guests in dealt(tree, points, points[:0], reach):
                yield pa.record_batch({
                    "shard": np.full(len(own) + len(guests), shard, np.int64),
                    "fingerprint": np.concatenate([own, guests]).view(np.int64),
                    "member": np.arange(len(own) + len(guests)) < len(own)})

    def link(shard: pa.Table) -> pa.Table:
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        own = shard["member"].to_numpy().astype(bool)
        links = np.concatenate([np.empty((0, 2), np.uint64), *stars(points[own], points[~own], reach)])
        return pa.table({"a": links[:, 0].view(np.int64), "b": links[:, 1].view(np.int64)})

    return (prints.select("fingerprint")
            .mapInArrow(deal, "shard bigint, fingerprint bigint, member boolean")
            .groupBy("shard").applyInArrow(link, "a bigint, b bigint"))


def grouped(rows: DataFrame, reach: int = 2) -> DataFrame:
    """One row for each fingerprint of ``rows``, with its group's ``component_id`` and ``keeper``.

    ``rows`` is a saved table of doc_id, fingerprint and a unique ``row``. The
    component is the group's smallest doc_id (NULL if none has one); the keeper
    is the row of that document.
    """
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    prints = saved(rows.groupBy("fingerprint").agg(F.min(place).alias("first")), "fingerprints")
    labels = connected_components(close_links(prints, reach))
    groups = saved(prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .withColumn("component", F.coalesce("component", "fingerprint")), "groups")
    firsts = groups.groupBy("component").agg(F.min("first").alias("first"))
    return groups.drop("first").join(firsts, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("keeper"))


def one_of_each(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates: that of the smallest doc_id.

    Rows are told apart even if their doc_id is NULL or repeated.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.col("doc_id"),
                             fingerprint("text", shingle).alias("fingerprint"),
                             F.monotonically_increasing_id().alias("row")), "fingerprinted")
    keepers = grouped(rows.drop("doc"), reach).select(F.col("keeper").alias("row")).distinct()
    return rows.join(keepers, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document, at 3-word shingles and 2 bits."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = saved(docs.select("doc_id", fingerprint("text").alias("fingerprint"),
                             F.monotonically_increasing_id().alias("row")), "fingerprinted")
    return rows.join(grouped(rows), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
