"""Long repeated passages, found by sorting suffixes in a distributed merge.

A byte is removed if a string of LENGTH bytes around it also starts earlier in
the corpus. Not all suffixes need sorting. Each stretch of LENGTH bytes names an
anchor: the place in it where WORD bytes have the smallest hash. Equal stretches
name equal anchors, so it is enough to sort the suffixes at anchors whose WORD
bytes occur twice or more.

1. Hashes of anchors meet by value; those that repeat are told to their chunk of
   the documents.
2. Each chunk sorts the suffixes at its repeated anchors, writes them
   front-coded (common prefix length, then the rest) and sends them out.
3. Sorted runs are merged with a loser tree that uses the known prefix lengths
   and never compares a known prefix again. Neighbours in the merged order show
   which stretches have occurred before.
4. Each chunk removes the bytes that these stretches cover.

All suffixes of an anchor meet in one task. For anchors in very many documents
that would be too much for it: their stretches are sent out one by one instead,
by a hash of all their bytes, so that only equal stretches meet. A chunk sends
each of them once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 100
WORD = 40
REACH = LENGTH - WORD + 1
CHUNK = 16 << 20
PART = 1 << 20
OFTEN = 10_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD], np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of the WORD bytes at every place where there are so many."""
    eights = np.empty((len(text) - 7 + 7) // 8 * 8, np.uint64)
    padded = text + bytes(16)
    for i in range(8):
        eights[i::8] = np.frombuffer(padded, np.uint64, len(eights) // 8, i)
    n = len(text) - WORD + 1
    found = np.zeros(n, np.uint64)
    for i, factor in enumerate(_MIX):
        found = (found ^ eights[8 * i:8 * i + n]) * factor
        found ^= found >> np.uint64(29)
    return found


def anchors(texts: Sequence[bytes]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Anchors of all stretches within each text, a part of the texts at a time.

    Yields the number of the part's first text, the joined texts, and columns
    (text, start of the text, anchor, first stretch, last stretch, hash) with
    places in the joined texts.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size == 0 or size < PART):
            size += len(texts[last])
            last += 1
        part = texts[first:last]
        joined = b"".join(part)
        if len(joined) >= LENGTH:
            found = word_hashes(joined)
            ends = np.cumsum([len(t) for t in part])
            # The smallest hash of each stretch, with its place: the first, if several are equal.
            least = found & np.uint64(0xFFFFFFFF00000000) | np.arange(len(found), dtype=np.uint64)
            width = 1
            while 2 * width <= REACH:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            n = len(joined) - LENGTH + 1
            least = np.minimum(least[:n], least[REACH - width:REACH - width + n])
            own = np.repeat(np.arange(len(part)), [len(t) for t in part])
            inside = np.nonzero(own[:n] == own[LENGTH - 1:])[0]
            if len(inside):
                at = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                new = np.concatenate([[True], (at[1:] != at[:-1])])
                begin = np.nonzero(new)[0]
                end = np.append(begin[1:], len(at)) - 1
                text = own[at[begin]]
                yield first, joined, np.stack([
                    text, ends[text] - [len(part[t]) for t in text], at[begin], inside[begin], inside[end],
                    found[at[begin]].view(np.int64)])
        first = last


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    x, y = a[known:], b[known:]
    n = min(len(x), len(y))
    differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
    return known + n - (differ.bit_length() + 7) // 8


def merged(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings, given with each string's common prefix with the one before.

    Yields (run, place in it, common prefix with the string yielded before). In
    the tree, each loser keeps its common prefix with the winner that beat it,
    so only bytes after that are ever compared.
    """
    width = 1 << max(0, (len(runs) - 1).bit_length())
    heads: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (width - len(runs))
    known, places, losers = [0] * width, [0] * width, [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs whose heads are known relative to the same string."""
        if heads[a] is None or heads[b] is None:
            return (a, b) if heads[b] is None else (b, a)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        shared = common(heads[a], heads[b], known[a])
        winner, loser = (a, b) if heads[a][shared:] <= heads[b][shared:] else (b, a)
        known[loser] = shared
        return winner, loser

    level = list(range(width))
    for node in range(width - 1, 0, -1):
        # Node i has the children 2i and 2i + 1; leaves follow the inner nodes.
        if node == width - 1:
            level = [0] * width + level
        level[node], losers[node] = play(level[2 * node], level[2 * node + 1])
    winner = level[1] if width > 1 else 0
    while heads[winner] is not None:
        yield winner, places[winner], known[winner]
        strings, prefixes = runs[winner]
        places[winner] += 1
        at = places[winner]
        heads[winner], known[winner] = (strings[at], prefixes[at]) if at < len(strings) else (None, 0)
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_stretches(prefix: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray,
                       order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which stretches around sorted anchors have occurred earlier.

    ``prefix`` has each suffix's common prefix with the one before, ``before``
    the bytes before its anchor, nearest first. Its stretches start from ``low``
    to ``high`` bytes before the anchor. ``order`` sorts the anchors by place in
    the corpus. Returns (anchor, first, last) in bytes before the anchor.
    """
    low, high, before = low[order], high[order], before[order]
    seen = np.zeros((len(order), REACH + 2), bool)
    left = np.zeros(len(order), np.uint64)
    for back in range(REACH):
        if back:
            left = (left ^ (before[:, back - 1] + np.uint64(1))) * _MIX[0]
            left ^= left >> np.uint64(32)
        chosen = np.nonzero((low <= back) & (back <= high))[0]
        if not len(chosen):
            continue
        alike = np.cumsum(prefix < LENGTH - back).astype(np.uint64)[order]
        keys = (left[chosen] ^ alike[chosen] * _MIX[1]) * _MIX[2]
        again = np.ones(len(chosen), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        seen[chosen[again], back + 1] = True
    change = seen[:, 1:] != seen[:, :-1]
    anchor, edge = np.nonzero(change)
    return order[anchor[::2]], edge[::2], edge[1::2] - 1


def by_chunk(chunk: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each chunk, in the order they came in."""
    order = np.argsort(chunk, kind="stable")
    kinds, first = np.unique(chunk[order], return_index=True)
    yield from zip(kinds.tolist(), np.split(rows[order], first[1:]), strict=False)


def _bytes(values: Sequence | np.ndarray, kind: type) -> bytes:
    return np.asarray(values, kind).tobytes()


RUN = ("shard int, chunk int, prefix binary, sizes binary, rest binary, left_sizes binary, left binary, "
       "doc binary, text binary, anchor binary, marks binary, stretches binary")


def hashed_rows(chunk: int, ids: list[int], stretches: dict[bytes, tuple[int, int]], shards: int) -> list[tuple]:
    """A row of RUN for each shard, with the hashes of a chunk's stretches and their places."""
    if not stretches:
        return []
    hashes = np.frombuffer(b"".join(stretches), np.uint64).reshape(-1, 2)
    text, begin = np.array(list(stretches.values()), np.int32).T
    doc = np.array(ids, np.int64)[text]
    shard = (hashes[:, 0] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    kinds, first = np.unique(shard[order], return_index=True)
    return [(int(kind), chunk, *[b""] * 5, doc[own].tobytes(), text[own].tobytes(), begin[own].tobytes(), b"",
             hashes[own].tobytes()) for kind, own in zip(kinds, np.split(order, first[1:]), strict=True)]


def hashed_marks(rows: list[dict]) -> list[tuple[int, bytes]]:
    """(chunk, marks) of the hashed stretches that have occurred earlier."""
    hashes = np.frombuffer(b"".join(r["stretches"] for r in rows), np.uint64).reshape(-1, 2)
    doc = np.frombuffer(b"".join(r["doc"] for r in rows), np.int64)
    text, begin = (np.frombuffer(b"".join(r[name] for r in rows), np.int32) for name in ("text", "anchor"))
    chunk = np.repeat([r["chunk"] for r in rows], [len(r["text"]) // 4 for r in rows])
    order = np.lexsort([begin, text, chunk, doc, hashes[:, 1], hashes[:, 0]])
    again = order[1:][(hashes[order[1:]] == hashes[order[:-1]]).all(axis=1)]
    found = np.stack([text[again], begin[again], begin[again]], 1)
    return [(c, own.tobytes()) for c, own in by_chunk(chunk[again], found)]


def sorted_runs(chunk: int, ids: list[int], texts: list[bytes], repeated: np.ndarray, often: np.ndarray,
                shards: int) -> pa.Table:
    """The front-coded suffixes of a chunk at its repeated anchors, one run for each shard.

    Those of ``often`` repeated anchors are sent as hashed stretches.

    Of suffixes with equal surroundings only the earliest is sent; the others
    are marked at once, so that a passage with very many copies stays small.
    """
    first_seen: dict[tuple[bytes, bytes], tuple] = {}
    stretches: dict[bytes, tuple[int, int]] = {}
    marks = []
    many = set(often.tolist())
    for first, joined, found in anchors(texts):
        found = found[:, np.isin(found[5], repeated)]
        for text, start, at, low, high, value in found.T.tolist():
            around = joined[at:high + LENGTH], joined[low:at]
            if around in first_seen:
                marks.append((first + text, low - start, high - start))
                continue
            first_seen[around] = value % shards, first + text, at - start, value in many
            if value in many:
                for begin in range(low, high + 1):
                    place = first + text, begin - start
                    if stretches.setdefault(xxhash.xxh3_128_digest(joined[begin:begin + LENGTH]), place) != place:
                        marks.append((*place, begin - start))
    entries = sorted((shard, right, left, text, at)
                     for (right, left), (shard, text, at, hashed) in first_seen.items() if not hashed)
    rows = hashed_rows(chunk, ids, stretches, shards)
    begin = 0
    while begin < len(entries):
        shard = entries[begin][0]
        end = begin
        while end < len(entries) and entries[end][0] == shard:
            end += 1
        run = entries[begin:end]
        rights = [x[1] for x in run]
        prefix = [0, *(common(a, b, 0) for a, b in zip(rights, rights[1:], strict=False))]
        rows.append((
            shard, chunk, _bytes(prefix, np.uint8), _bytes([len(r) for r in rights], np.uint8),
            b"".join(r[n:] for r, n in zip(rights, prefix, strict=True)),
            _bytes([len(x[2]) for x in run], np.uint8), b"".join(x[2] for x in run),
            _bytes([ids[x[3]] for x in run], np.int64), _bytes([x[3] for x in run], np.int32),
            _bytes([x[4] for x in run], np.int32), b"", b""))
        begin = end
    if marks:
        rows.append((chunk % shards, chunk, *[b""] * 8, _bytes(marks, np.int32), b""))
    names = [x.split()[0] for x in RUN.split(", ")]
    kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 10
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def decoded_run(row: dict) -> tuple[list[bytes], list[int]]:
    """The strings of a front-coded run, with their common prefixes."""
    prefix = np.frombuffer(row["prefix"], np.uint8).tolist()
    sizes = np.frombuffer(row["sizes"], np.uint8).tolist()
    strings, last, at = [], b"", 0
    for known, size in zip(prefix, sizes, strict=True):
        last = last[:known] + row["rest"][at:at + size - known]
        at += size - known
        strings.append(last)
    return strings, prefix


def marks_of(shard: pa.Table) -> pa.Table:
    """Merge the runs of a shard; (chunk, marks) with the repeated stretches of each text."""
    rows = shard.to_pylist()
    marks = [(r["chunk"], r["marks"]) for r in rows if r["marks"]]
    if hashed := [r for r in rows if r["stretches"]]:
        marks += hashed_marks(hashed)
    runs = [r for r in rows if r["sizes"]]
    if runs:
        strings = [decoded_run(r) for r in runs]
        place = np.array(list(merged(strings)), np.int64)
        starts = np.array([0, *accumulate(len(s) for s, _ in strings)])
        at = starts[place[:, 0]] + place[:, 1]

        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(r[name] for r in runs), kind)[at]

        high = column("left_sizes", np.uint8).astype(np.int64)
        low = LENGTH - column("sizes", np.uint8).astype(np.int64)
        lefts = np.frombuffer(b"".join(r["left"] for r in runs) + b"\0", np.uint8)
        sizes = np.frombuffer(b"".join(r["left_sizes"] for r in runs), np.uint8).astype(np.int64)
        ends = np.cumsum(sizes)[at]
        reach = np.arange(REACH)
        before = np.where(reach < high[:, None], lefts[np.maximum(0, ends[:, None] - 1 - reach)], 0).astype(np.uint64)
        chunk = np.array([r["chunk"] for r in runs])[place[:, 0]]
        text, anchor = column("text", np.int32), column("anchor", np.int32)
        order = np.lexsort([anchor, text, chunk, column("doc", np.int64)])
        which, near, far = repeated_stretches(place[:, 2], before, low, high, order)
        found = np.stack([text[which], anchor[which] - far, anchor[which] - near], 1).astype(np.int32)
        marks += [(c, own.tobytes()) for c, own in by_chunk(chunk[which], found)]
    return pa.table({"chunk": pa.array([m[0] for m in marks], pa.int32()),
                     "marks": pa.array([m[1] for m in marks], pa.binary())})


def removed(texts: list[bytes], marks: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
    """For each text: what is left, how many bytes went, and in how many runs."""
    marks = marks[np.argsort(marks[:, 0], kind="stable")]
    bounds = np.searchsorted(marks[:, 0], np.arange(len(texts) + 1))
    for i, text in enumerate(texts):
        own = marks[bounds[i]:bounds[i + 1]]
        if not len(own):
            yield text, 0, 0
            continue
        cover = np.zeros(len(text) + 1, np.int64)
        np.add.at(cover, own[:, 1], 1)
        np.add.at(cover, own[:, 2] + LENGTH, -1)
        gone = np.cumsum(cover)[:-1] > 0
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        yield np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def without_repeats(docs: DataFrame, often: int = OFTEN) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every text without its repeated passages.

    ``doc_id`` is a whole number and gives the order of the corpus; rows with a
    NULL id come first, and rows with the same id in a fixed order of their own.
    A NULL text is empty. ``kept`` is binary: what is left of UTF-8 text may
    start or end within a character. Anchors that occur ``often`` are spread over
    the tasks; this doesn't change the result.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(total // CHUNK, docs.sparkSession.sparkContext.defaultParallelism)
    rows = rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("chunk"), "*")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, values = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
            own = batch["chunk"].to_numpy()
            for first, _, found in anchors([t.encode() for t in batch["text"].to_pylist()]):
                chunks.append(own[first + found[0]])
                values.append(found[5])
            chunk, value = np.concatenate(chunks), np.concatenate(values)
            if not len(value):
                continue
            order = np.argsort(value % shards, kind="stable")
            chunk, value = chunk[order], value[order]
            shard, begin = np.unique(value % shards, return_index=True)
            end = np.append(begin[1:], len(value))
            yield pa.record_batch({
                "shard": pa.array(shard.astype(np.int32)),
                "chunks": pa.array([chunk[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary()),
                "hashes": pa.array([value[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary())})

    def meet(shard: pa.Table) -> pa.Table:
        chunk = np.frombuffer(b"".join(shard["chunks"].to_pylist()), np.int32)
        value = np.frombuffer(b"".join(shard["hashes"].to_pylist()), np.int64)
        order = np.argsort(value, kind="stable")
        chunk, value = chunk[order], value[order]
        same = value[1:] == value[:-1]
        again = np.append(same, False) | np.insert(same, 0, False) if len(value) else np.empty(0, bool)
        chunk, value = chunk[again], value[again]
        kinds, count = np.unique(value, return_counts=True)
        order = np.lexsort([value, chunk])
        chunk, value = chunk[order], value[order]
        new = np.insert((chunk[1:] != chunk[:-1]) | (value[1:] != value[:-1]), 0, True)[:len(value)]
        chunk, value = chunk[new], value[new]
        told = list(by_chunk(chunk, np.stack([value, np.isin(value, kinds[count >= often])], 1)))
        return pa.table({
            "chunk": pa.array([c for c, _ in told], pa.int32()),
            "hashes": pa.array([own[:, 0].tobytes() for _, own in told], pa.binary()),
            "often": pa.array([own[own[:, 1] == 1, 0].tobytes() for _, own in told], pa.binary())})

    def in_order(chunk: pa.Table) -> pa.Table:
        return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def sort(chunk: pa.Table, told: pa.Table) -> pa.Table:
        if not len(chunk):
            return sorted_runs(0, [], [], np.empty(0, np.int64), np.empty(0, np.int64), shards)
        chunk = in_order(chunk)
        ids = [np.iinfo(np.int64).min if i is None else i for i in chunk["doc_id"].to_pylist()]
        repeated, many = (np.frombuffer(b"".join(told[x].to_pylist()), np.int64) for x in ("hashes", "often"))
        return sorted_runs(chunk["chunk"][0].as_py(), ids, [t.encode() for t in chunk["text"].to_pylist()],
                           repeated, many, shards)

    def cut(chunk: pa.Table, told: pa.Table) -> pa.Table:
        chunk = in_order(chunk)
        texts = [t.encode() for t in chunk["text"].to_pylist()]
        marks = np.frombuffer(b"".join(told["marks"].to_pylist()), np.int32).reshape(-1, 3)
        left = list(removed(texts, marks))
        return pa.table({
            "doc_id": chunk["doc_id"], "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
            "n_removed": pa.array([x[1] for x in left], pa.int64()),
            "n_spans": pa.array([x[2] for x in left], pa.int64()), "kept": pa.array([x[0] for x in left], pa.binary())})

    repeated = (rows.select("chunk", "text").mapInArrow(send, "shard int, chunks binary, hashes binary")
                .groupBy("shard").applyInArrow(meet, "chunk int, hashes binary, often binary"))
    chunks = rows.groupBy("chunk")
    runs = chunks.cogroup(repeated.groupBy("chunk")).applyInArrow(sort, RUN)
    marks = runs.groupBy("shard").applyInArrow(marks_of, "chunk int, marks binary")
    return chunks.cogroup(marks.groupBy("chunk")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
