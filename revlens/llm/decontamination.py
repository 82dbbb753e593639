"""Benchmark decontamination: items whose text turns up in documents, small edits included.

Edits leave runs of an item whole. The shorter the run looked for, the surer an
edited copy has one: each item gets the longest run that copies at the limit of
edits still hold with the chance RECALL. Every place of a document that shares
such a run with an item is a candidate. Edits next to the run, counted for many
candidates at once, sort out chance hits, and an exact edit distance between the
item and the text around the run decides. Items under PHRASE bytes must also
stand as whole words: "yes" isn't in "yesterday".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import saved

RECALL = 0.995
LONGEST = 16
# How far to read on each side of a run, and how far item and text may drift apart by then.
REACHES = ((32, 6), (128, 16))
PAIRS = 1 << 15
PHRASE = 20
BLOCK = 20_000
PART = 1 << 20
# Bytes that UTF-8 never has. Gaps of items and documents differ, so that no run goes on into them.
_ITEM_GAP, _TEXT_GAP = b"\xfe", b"\xff"
_MARGIN = sum(REACHES[-1]) + 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(text: str) -> bytes:
    """UTF-8 of a text in lower case (A-Z) with single blanks."""
    return b" ".join(text.encode().lower().split())


@lru_cache(maxsize=1 << 16)
def run_size(size: int, most: int) -> int:
    """The longest run, up to LONGEST bytes, that ``most`` edits at random places leave whole with the chance RECALL."""
    if size > 500:
        # Longer items only have better chances.
        return run_size(500, -(-500 * most // size))
    for run in range(min(size, LONGEST), 1, -1):
        # Ways to place the edits so that all stretches between them are shorter than the run.
        missed = sum((-1) ** j * comb(most + 1, j) * comb(size - j * run, most)
                     for j in range(min(most + 1, (size - most) // run) + 1))
        if missed <= (1 - RECALL) * comb(size, most):
            return run
    return 1


def eights(text: bytes) -> np.ndarray:
    """The 8 bytes from every place of a text, as numbers; the last 7 places have none."""
    found = np.empty(len(text) // 8 * 8, np.uint64)
    padded = text + bytes(8)
    for i in range(8):
        found[i::8] = np.frombuffer(padded, np.uint64, len(found) // 8, i)
    return found[:len(text) - 7]


def run_ends(keys: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last 8 bytes of the run from every place; for a shorter run all its bytes, twice."""
    if run < 8:
        short = keys << np.uint64(64 - 8 * run)
        return short, short
    return keys[:len(keys) - run + 8], keys[run - 8:]


def slots(first: np.ndarray, last: np.ndarray, bits: int) -> np.ndarray:
    """Where runs with these ends belong in a table of 2 ** ``bits``."""
    return ((first * _MIX ^ last) * _MIX >> np.uint64(64 - bits)).astype(np.int32)


def edits_beside(items: np.ndarray, at: np.ndarray, text: np.ndarray, place: np.ndarray, way: int,
                 side: int, drift: int) -> np.ndarray:
    """Edits between ``side`` bytes of text and the item, from a common place on; none after the item's end.

    ``way`` is 1 to read on and -1 to read back. Item and text may drift apart by ``drift`` bytes.
    """
    width = 2 * drift + 1
    item = items[at + way * np.arange(-drift, side + drift)[:, None]]
    after = item == _ITEM_GAP[0]
    shift = np.arange(width, dtype=np.int16)[:, None]
    cost = np.repeat(np.where(shift < drift, 2 * side, shift - drift).astype(np.int16), len(at), 1)
    for step in range(side):
        differ = item[step:step + width] != text[place + way * step]
        differ &= ~after[step:step + width]
        new = cost + differ
        np.minimum(new[:-1], cost[1:] + np.int16(1), out=new[:-1])
        new -= shift
        np.minimum.accumulate(new, axis=0, out=new)
        cost = new + shift
    return cost.min(axis=0)


def edit_distance(item: bytes, text: bytes, most: int) -> int | None:
    """Edits that turn ``item`` into the closest part of ``text``; None if over ``most``.

    Works on bit vectors over the item. Each byte of text lowers the distance by
    one at best, so it stops once the rest of the text can't bring it to ``most``.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = {}
    for i, byte in enumerate(item):
        where[byte] = where.get(byte, 0) | 1 << i
    up, down, distance, best = full, 0, size, size
    for begin in range(0, len(text), 16):
        if distance - (len(text) - begin) > most and best > most:
            return None
        for byte in text[begin:begin + 16]:
            match = where.get(byte, 0)
            zero = (((match & up) + up) ^ up) | match | down
            more, less = down | (full & ~(zero | up)), up & zero
            if more & top:
                distance += 1
            elif less & top:
                distance -= 1
                if distance < best:
                    best = distance
            more, less = more << 1 & full, less << 1 & full
            up, down = less | (full & ~(zero | more)), more & zero
    return best if best <= most else None


def inside_word(text: bytes, at: int) -> bool:
    """Whether a place parts two letters or digits, in scripts with blanks between words.

    Those have letters of one or two bytes. Longer ones count as words of their own.
    """
    return ((text[at - 1:at].isalnum() or 0xC3 <= text[at - 2] < 0xE0)
            and (text[at:at + 1].isalnum() or 0xC3 <= text[at] < 0xE0))


def whole_words(item: bytes, text: bytes, begin: int, end: int, edits: int) -> bool:
    """Whether a part of ``text[begin:end]`` that is ``edits`` from the item isn't cut out of a longer word."""
    edges = [i for i in range(begin, end + 1) if not inside_word(text, i)]
    # The same bytes around both make the distance count the whole part.
    around = _TEXT_GAP * (edits + 1)
    return any(edit_distance(around + item + around, around + text[a:b] + around, edits) is not None
               for a in edges for b in edges if abs(b - a - len(item)) <= edits)


@dataclass(frozen=True)
class Found:
    """An item in a document, by its place in the block, and how many edits apart."""

    item: int
    distance: int


class ItemIndex:
    """The runs of a block of items, by size."""

    def __init__(self, items: list[bytes], least: float):
        self.items = items
        gap = _ITEM_GAP * _MARGIN
        joined = gap + gap.join(items) + gap
        self.joined, self.keys = np.frombuffer(joined, np.uint8), eights(joined)
        self.sizes = np.array([len(x) for x in items], np.int64)
        self.starts = np.cumsum(self.sizes + _MARGIN) - self.sizes
        self.most = ((1 - least) * self.sizes + 1e-9).astype(np.int64)
        # Edits among so many bytes next to a run: three standard deviations over the mean of a copy at the limit.
        beside = np.arange(2 * REACHES[-1][0] + 1)
        self.usual = (1 - least) * beside + 3 * np.sqrt((1 - least) * least * beside)
        runs = np.array([run_size(*x) for x in zip(self.sizes.tolist(), self.most.tolist(), strict=True)])
        # Sizes go in steps of two: every text is looked up once for each.
        runs -= np.where(runs > 8, runs % 2, 0)
        self.tables = []
        for run in np.unique(runs).tolist():
            places = np.concatenate([np.arange(self.starts[i], self.starts[i] + self.sizes[i] - run + 1)
                                     for i in np.nonzero(runs == run)[0]])
            bits = min(len(places).bit_length() + 3, 24)
            first, last = run_ends(self.keys, run)
            slot = slots(first[places], last[places], bits)
            count = np.bincount(slot, minlength=1 << bits)
            first = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            self.tables.append((run, bits, count > 0, first, places[np.argsort(slot, kind="stable")]))

    def shared_runs(self, text: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Where runs that a text shares with items start in the text and in the items, and their least size."""
        for run, bits, used, first, places in self.tables:
            (begins, ends), (known_begins, known_ends) = run_ends(keys, run), run_ends(self.keys, run)
            slot = slots(begins, ends, bits)
            hit = np.nonzero(used[slot])[0]
            slot = slot[hit]
            count = first[slot + 1] - first[slot]
            total = np.cumsum(count, dtype=np.int64)
            cuts = np.searchsorted(total, np.arange(PAIRS, total[-1] if len(total) else 0, PAIRS))
            for part, begin, n in zip(*(np.split(x, cuts) for x in (hit, first[slot], count)), strict=True):
                place = np.repeat(part, n)
                at = places[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(len(place))]
                same = (begins[place] == known_begins[at]) & (ends[place] == known_ends[at])
                # A run that starts further left has been met there.
                same &= text[place - 1] != self.joined[at - 1]
                yield place[same], at[same], run

    def near(self, text: np.ndarray, place: np.ndarray, at: np.ndarray, run: np.ndarray,
             side: int, drift: int) -> np.ndarray:
        """Which shared runs have no more edits on both sides than an edited copy."""
        item = np.searchsorted(self.starts, at, "right") - 1
        beside = np.minimum(side, self.sizes[item] + self.starts[item] - at - run)
        edits = edits_beside(self.joined, at + run, text, place + run, 1, side, drift)
        left = np.nonzero(edits <= np.minimum(self.most[item], self.usual[beside]))[0]
        place, at, item = place[left], at[left], item[left]
        edits = edits[left] + edits_beside(self.joined, at - 1, text, place - 1, -1, side, drift)
        beside = beside[left] + np.minimum(side, at - self.starts[item])
        return left[edits <= np.minimum(self.most[item], self.usual[beside])]

    def candidates(self, text: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(place in the text, item, place in the item) of shared runs with few edits around them."""
        found = [np.empty((3, 0), np.int64)]
        for place, at, run in self.shared_runs(text, keys):
            runs = np.stack([place, at, np.full(len(at), run)])
            found.append(runs[:, self.near(text, *runs, *REACHES[0])])
        runs = np.concatenate(found, 1)
        place, at, _ = runs[:, self.near(text, *runs, *REACHES[1])]
        item = np.searchsorted(self.starts, at, "right") - 1
        yield from zip(place.tolist(), item.tolist(), (at - self.starts[item]).tolist(), strict=True)

    def search(self, texts: list[bytes]) -> list[list[Found]]:
        """The items found in each text, each once, at its smallest distance."""
        gap = _TEXT_GAP * _MARGIN
        joined = gap + _TEXT_GAP.join(texts) + gap
        ends = _MARGIN + np.cumsum([len(x) + 1 for x in texts]) - 1
        best: list[dict[int, int]] = [{} for _ in texts]
        tried = set()
        for at, i, offset in self.candidates(np.frombuffer(joined, np.uint8), eights(joined)):
            doc, item, most = int(np.searchsorted(ends, at)), self.items[i], int(self.most[i])
            start, step = at - offset, most // 4 + 1
            place = (doc, i, start // step)
            if place in tried:
                continue
            tried.add(place)
            # Edits shift either end of the item by ``most`` bytes, other runs of this place by a step.
            end, reach = int(ends[doc]), most + step
            begin, end = max(end - len(texts[doc]), start - reach), min(end, start + len(item) + reach)
            edits = edit_distance(item, joined[begin:end], most)
            if edits is not None and (len(item) >= PHRASE or whole_words(item, joined, begin, end, edits)):
                best[doc][i] = min(edits, best[doc].get(i, edits))
        return [[Found(*x) for x in sorted(own.items())] for own in best]


@lru_cache(maxsize=1)
def item_index(items: tuple[bytes, ...], least: float) -> ItemIndex:
    return ItemIndex(list(items), least)


def found_items(text: Column | str, items: tuple[bytes, ...], least: float) -> Column:
    """Which of ``items`` (plain texts) a text holds, as (item, distance); none for NULL."""
    @F.arrow_udf("array<struct<item:int,distance:int>>")
    def searched(texts: pa.Array) -> pa.Array:
        index, rows, part, size = item_index(items, least), [], [], 0
        for text in texts:
            part.append(plain(text.as_py() or ""))
            size += len(part[-1])
            if size > PART:
                rows, part, size = rows + index.search(part), [], 0
        rows += index.search(part) if part else []
        return pa.array([[{"item": x.item, "distance": x.distance} for x in row] for row in rows],
                        pa.list_(pa.struct([("item", pa.int32()), ("distance", pa.int32())])))

    return searched(text)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The items that have text, as lists of (item_id, plain text) of at most BLOCK items."""
    block = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if text := plain(row.text or ""):
            block.append((row.item_id, text))
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, distance, similarity): a row for each item in each document.

    Similarity is 1 less the edits per byte of the item; ``least`` is the
    smallest that counts. Case and the kind of white space don't matter. Items
    without text are in no document. Each block of items takes a pass over the
    documents, saved before the next block is read.
    """
    spark = docs.sparkSession
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame(
        [], f"doc_id {doc_kind}, item_id {item_kind}, distance int, similarity double")
    for block in item_blocks(benchmark):
        items = tuple(text for _, text in block)
        known = spark.createDataFrame([(i, item_id, len(text)) for i, (item_id, text) in enumerate(block)],
                                      f"item int, item_id {item_kind}, size int")
        found = docs.select("doc_id", found_items("text", items, least).alias("found")).select(
            "doc_id", F.inline("found"))
        result = result.union(saved(found.join(F.broadcast(known), "item").select(
            "doc_id", "item_id", "distance", (1 - F.col("distance") / F.col("size")).alias("similarity")), "leaks"))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item.

    Each block of items takes a pass; what one leaves is saved before the next.
    """
    for i, block in enumerate(item_blocks(benchmark)):
        left = saved(docs, "without-leaks") if i else docs
        docs = left.filter(F.size(found_items("text", tuple(text for _, text in block), least)) == 0)
    return docs


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, whole or with up to a fifth of their text edited."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
