"""Near-duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from revlens.llm.components import connected_components
from revlens.llm.repeats import LENGTH, OFTEN, anchors, marks_of, merged, sorted_runs, without_repeats
from revlens.llm.simhash import LEAF, one_of_each, simhash, stars


def groups(pairs):
    """Smallest member of each node's component."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_vantage_tree_links_every_close_pair():
    numbers = np.random.default_rng(5)
    seeds = numbers.integers(0, 2**63, 700, np.uint64)
    near = [seeds ^ (np.uint64(1) << numbers.integers(0, 64, len(seeds), np.uint64)) for _ in range(4)]
    points = np.unique(np.concatenate([seeds, *near]))
    assert len(points) > 4 * LEAF
    close = [(int(a), int(b)) for a in points for b in points[np.bitwise_count(points ^ a) <= 2] if a != b]
    found = [tuple(map(int, row)) for part in stars(points, points[:0], 2) for row in part]
    assert groups(found) == groups(close)


def counted_bits(text, seed=42):
    """The fingerprint, one bit of one shingle at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2)


def test_fingerprints_match_counting_each_bit():
    # Texts made up for the test: few words, repeats, other alphabets and odd white space.
    pick = random.Random(8)
    words = ["The", "cat", "\u00c9T\u00c9", "\u4e2d\u6587", "a\u00a0b", "\x1c", "x\u2028y", "SAT", "7"]
    texts = ["", " \t\n", "one", "One two", "a a a a a"] + [
        pick.choice([" ", "\x0b", "\r\n"]).join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(200)]
    assert [simhash(t) for t in texts] == [counted_bits(t) for t in texts]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (1, 0), (1, 0)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == groups([x for x in links if x[0] != x[1]])


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text, "x"), (1, text, "y"), (1, text, "y"), (2, text.upper(), "x"), (None, "other words here", "z"),
            (4, None, "x"), (5, "", "x"), (6, "  ", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "other words here"), (1, text), (4, None)]
    assert one_of_each(docs.limit(0)).count() == 0
    assert simhash("") == 0


def test_loser_tree_merges_with_common_prefixes():
    pick = random.Random(2)
    for n_runs in (1, 2, 3, 5, 9):
        runs = []
        for _ in range(n_runs):
            strings = sorted(bytes(pick.choices(b"ab", k=pick.randint(0, 9))) for _ in range(pick.randint(0, 30)))
            runs.append((strings, [0, *(prefix(a, b) for a, b in zip(strings, strings[1:], strict=False))]))
        found = [(runs[r][0][i], known) for r, i, known in merged(runs)]
        strings = sorted(s for run, _ in runs for s in run)
        assert [s for s, _ in found] == strings
        assert [k for _, k in found[1:]] == [prefix(a, b) for a, b in zip(strings, strings[1:], strict=False)]


def prefix(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def brute_removed(texts):
    """Bytes left of each text, by looking at every string of LENGTH bytes in order."""
    seen, left = set(), []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - LENGTH + 1):
            part = text[i:i + LENGTH]
            if part in seen:
                gone[i:i + LENGTH] = [True] * LENGTH
            seen.add(part)
        left.append(bytes(x for x, g in zip(text, gone, strict=True) if not g))
    return left


@pytest.mark.parametrize(("seed", "often"), [(1, OFTEN), (2, OFTEN), (1, 2), (2, 9)])
def test_repeats_match_brute_force(spark, seed, often):
    pick = random.Random(seed)
    words = ["alpha", "béta", "gamma", "δ", "epsilon", "of", "the", "x" * 30]
    passages = [" ".join(pick.choices(words, k=pick.randint(10, 60))) for _ in range(12)]
    texts = [None, "", "short", "z" * 99, "z" * 100, "z" * 350, "ab" * 200]
    for _ in range(120):
        own = [" ".join(pick.choices(words, k=pick.randint(0, 40))) for _ in range(3)]
        texts.append(pick.choice(passages).join(own) + pick.choice(passages)[pick.randint(0, 9):])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    found = {r.doc_id: r for r in without_repeats(docs.repartition(5), often).collect()}
    expected = brute_removed([(t or "").encode() for t in texts])
    assert [bytes(found[i].kept) for i in range(len(texts))] == expected
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found.values())


def test_passage_in_very_many_texts_is_spread_over_shards():
    pick = random.Random(8)
    passage = bytes(pick.choices(b"abcdefgh ", k=300))
    texts = [bytes(pick.choices(b"ijklmnop ", k=120)) + passage + bytes(pick.choices(b"qrstuvwx ", k=120)) for _ in range(400)]
    values = np.concatenate([found[5] for _, _, found in anchors(texts)])
    kinds, count = np.unique(values, return_counts=True)
    sent = sorted_runs(0, list(range(400)), texts, kinds[count > 1], kinds[count > 99], 16)
    places = np.bincount(sent["shard"].to_numpy(), [len(x) for x in sent["text"].to_pylist()])
    assert len(places) == 16 and places.max() < 2 * places.mean()
    marked = [np.frombuffer(x, np.int32).reshape(-1, 3) for x in marks_of(sent)["marks"].to_pylist()]
    assert {t for x in marked for t in x[:, 0].tolist()} == set(range(1, 400))


def test_repeats_without_rows_and_with_equal_ids(spark):
    docs = spark.createDataFrame([(None, "q" * 40 + "w" * 90), (1, "e" * 10), (1, "e" * 10)], "doc_id bigint, text string")
    assert without_repeats(docs.limit(0)).count() == 0
    assert sorted(r.n_removed for r in without_repeats(docs).collect()) == [0, 0, 0]
