"""Finds stretches of text that repeat themselves, such as loops of a few words or lines.

A run is a stretch of words with period q that lasts four periods or more. Its
words agree with those q places on over three periods at least, so runs of
every length within a range share k-grams of a known size at their own lag.
Equal k-grams of the same document are seeds; a seed is extended along its lag
as far as the words agree. For each lag the furthest place covered is
remembered, so a stretch is extended once, however many seeds it has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = 4
SHORTEST = 6
PART_BYTES = 4_000_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of 64-bit values."""
    x = (a ^ (a >> np.uint64(31))) * FACTOR + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


class Grams:
    """Hashes of the k-grams at every place of a sequence, built from those of half the size."""

    def __init__(self, words: np.ndarray):
        self.size, self.hashes = 1, words.astype(np.uint64)

    def of(self, k: int) -> np.ndarray:
        """Sizes must grow from call to call."""
        while 2 * self.size <= k:
            self.hashes = mixed(self.hashes[:-self.size], self.hashes[self.size:])
            self.size *= 2
        ahead = k - self.size
        return mixed(self.hashes[:-ahead], self.hashes[ahead:]) if ahead else self.hashes


def agreeing(words: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many words from ``place`` on, in direction ``step``, equal those ``lag`` places later."""
    done, size = 0, 64
    while True:
        if step > 0:
            here = words[place + done:place + done + size]
            there = words[place + done + lag:place + done + lag + size]
            here = here[:len(there)]
        else:
            low = max(0, place - done - size + 1)
            high = max(0, place - done + 1)
            here, there = words[low:high][::-1], words[low + lag:high + lag][::-1]
        differ = np.nonzero(here != there)[0]
        if len(differ):
            return done + int(differ[0])
        done += len(here)
        if len(here) < size:
            return done
        size *= 2


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence of word numbers, by start, then period.

    Documents may follow each other if words that occur nowhere else part them;
    ``longest`` is the length of the longest one.
    """
    found = []
    grams, places = Grams(words), None
    least = 1
    while max(SHORTEST, PERIODS * least) <= longest:
        # What a run of period ``least`` shares with itself one period on; those of longer periods share more.
        k = max(SHORTEST, PERIODS * least) - least
        if k > len(words):
            break
        hashes = grams.of(k)
        places = np.arange(len(hashes)) if places is None else places[places < len(hashes)]
        order = places[np.argsort(hashes[places], kind="stable")]
        same = hashes[order[1:]] == hashes[order[:-1]]
        first, lag = order[:-1][same], (order[1:] - order[:-1])[same]
        # Longer k-grams can only repeat where these do.
        places = np.unique(np.concatenate([first, order[1:][same]]))
        near = (lag >= least) & (lag <= k)
        first, lag = first[near], lag[near]
        by_lag = np.lexsort((first, lag))
        first, lag = first[by_lag], lag[by_lag]
        # Seeds at neighbouring places with the same lag are one stretch; short ones can't hold a run.
        starts = np.nonzero(np.r_[True, (np.diff(lag) != 0) | (np.diff(first) != 1)])[0] if len(first) else first
        seeds = np.diff(np.r_[starts, len(first)])
        enough = seeds + k - 1 + lag[starts] >= np.maximum(SHORTEST, PERIODS * lag[starts])
        covered = defaultdict(int)
        for place, period in zip(first[starts[enough]].tolist(), lag[starts[enough]].tolist(), strict=True):
            if place < covered[period]:
                continue
            start = place - agreeing(words, place - 1, period, -1)
            end = place + agreeing(words, place, period, 1)
            covered[period] = end
            if end + period - start >= max(SHORTEST, PERIODS * period):
                found.append((start, end + period - start, period))
        least = k + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def parts(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a batch as bytes, some megabytes at a time."""
    part, size = [], 0
    for text in texts.cast(pa.binary()):
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size > PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def collapse(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text its runs, and its words without the repetitions, joined by spaces."""
    rows = [text.split() for text in texts]
    numbers: defaultdict[bytes | int, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    # An integer after each text parts it from the next: no word equals it.
    words = np.fromiter((numbers[w] for i, row in enumerate(rows) for w in (*row, i)), np.int64,
                        sum(map(len, rows)) + len(rows))
    runs = find_runs(words, max(map(len, rows), default=0))
    at, offset = 0, 0
    for row in rows:
        own, n_words = [], len(row)
        while at < len(runs) and runs[at][0] < offset + n_words:
            own.append((runs[at][0] - offset, *runs[at][1:]))
            at += 1
        if own:
            kept = np.ones(n_words, bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            row = [row[i] for i in np.nonzero(kept)[0]]
        yield own, b" ".join(row)
        offset += n_words + 1


def repetition(text: Column | str) -> Column:
    """The ``runs`` of a text and the text ``collapsed`` to the first period of each.

    Words are what stands between ASCII white space, compared exactly and
    numbered from 0. A run has the smallest period q of its words, at least
    max(6, 4 q) words, and can't be extended. ``runs`` come by start, then
    period. A word goes if any run holds it beyond that run's first q words.
    NULL and empty texts have no runs and collapse to an empty text.
    """
    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for part in parts(texts):
            for own, left in collapse(part):
                runs.append(own)
                collapsed.append(left)
        ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
        flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), fields), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["runs", "collapsed"])

    return found(text)


def strongest(runs: str) -> Column:
    """The run with the most periods; the first of equals, NULL if there is none."""
    return F.aggregate(
        runs, F.lit(None).cast(RUNS[6:-1]),
        lambda best, x: F.when(best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"]), x)
        .otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of what is left."""
    rows = docs.select("doc_id", repetition("text").alias("found")).select("doc_id", "found.*")
    rows = rows.withColumn("best", strongest("runs"))
    listed = F.array_join(F.transform("runs", lambda x: F.concat(
        F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
