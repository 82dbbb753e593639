"""A plain-Python key phrase scorer used as the brute-force check of the Spark job."""

from __future__ import annotations

from collections import Counter, defaultdict

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]+")
WORD = regex.compile(r"^[\p{L}\p{N}_]+$")


def phrases(text: str, stop: set[str]) -> list[list[str]]:
    out, current = [], []
    for tok in TOKEN.findall(text.lower()):
        if WORD.match(tok) and tok not in stop:
            current.append(tok)
        else:
            if current:
                out.append(current)
            current = []
    if current:
        out.append(current)
    return out


def key_words(text: str, stop: set[str]) -> list[tuple[float, str]]:
    found = phrases(text, stop)
    freq: Counter = Counter()
    deg: defaultdict = defaultdict(int)
    for p in found:
        for w in p:
            freq[w] += 1
            deg[w] += len(p)
    scored = [(round(sum(deg[w] / freq[w] for w in p), 9), " ".join(p)) for p in found]
    return sorted(scored, key=lambda x: (-x[0], x[1]))
