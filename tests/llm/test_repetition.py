"""Periodic runs and shared lines against brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from revlens.llm import periodic_runs, shared_lines

WORD = r"[^\x20\x09-\x0D]+"


def brute_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q) and not any(
                    s <= start and end + q <= s + length for s, length, p in found if p < q):
                found[start, end + q - start, q] = True
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def brute_collapsed(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looped(pick):
    """Words with loops of all sizes, some within each other, some cut or disturbed."""
    words = []
    for _ in range(pick.randint(1, 4)):
        unit = pick.choices("abc", k=pick.randint(1, 30))
        if pick.random() < 0.4:
            unit = unit[:5] * pick.randint(2, 6) + unit
        words += (unit * pick.randint(1, 9))[:pick.randint(1, 200)]
        if pick.random() < 0.3:
            words[pick.randrange(len(words))] = "z"
    return words


def test_runs_match_brute_force():
    pick = random.Random(5)
    texts = [looped(pick) for _ in range(400)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, list("abcabcabcabc")]
    results = list(periodic_runs.collapse([" ".join(t).encode() for t in texts]))
    assert sum(len(runs) for runs, _ in results) > 200
    for words, (runs, left) in zip(texts, results, strict=True):
        assert runs == brute_runs(words), words
        assert left.decode() == brute_collapsed(words, runs)


def test_run_report(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PART_BYTES", 50)
    texts = [None, "", " \n", "one two", "é\x85 " * 8, "x " + "a b " * 5 + "c c c c c c c", "a\tb\na  b a b a b"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    rows = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (0, None, None, None, None)] * 4 + [(1, 0, 8, 1, 8000), (2, 11, 7, 1, 7000), (1, 0, 8, 2, 4000)]
    assert len({r.collapsed_sha256 for r in rows[:3]}) == 1
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def brute_lines(rows, min_length, min_documents):
    blanks = " \t\n\x0b\f\r"

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(blanks))

    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for x in lines:
            own = holders[key(x)]
            shared = len(key(x)) >= min_length and len(own) >= min_documents
            if not shared or i == max((o for o in own if o is not None), default=None):
                kept.append(x)
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_shared_lines_match_brute_force(spark):
    pick = random.Random(3)
    common = ["All Rights Reserved", "  all rights reserved\t", "ÉCOLE normale", "école normale", "Home | Menu", "", " ", "ok", "\r",
              "subscribe to our newsletter", "SUBSCRIBE to our newsletter \x0b", "\x85subscribe to our newsletter"]
    rows = [(i, "\n".join(pick.choices(common, k=pick.randint(1, 9)) + [str(i)] * pick.randint(0, 1))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n"), (62, "ok\nHome | Menu"), (3, rows[3][1]), (5, "Home | Menu\nHome | Menu"),
             (None, "Home | Menu\nx"), (None, None), (None, "only here, without id"), (63, "é" * 9 + "\n" + "long " * 9000)]
    rows += [(None, "kept where no document has an id")] * 7
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], "doc_id int, text string, `x.y` string, lines string")
    report = shared_lines.line_report(docs, 10, 5).selectExpr("doc.doc_id", "n_lines", "n_dropped", "kept")
    want = brute_lines(rows, 10, 5)
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(want, key=repr)
    clean = shared_lines.without_shared_lines(docs, 10, 5)
    assert clean.columns == docs.columns
    assert sorted(r.text or "" for r in clean.collect()) == sorted(w[3] for w in want)
    assert shared_lines.line_report(docs.limit(0)).count() == 0
