"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Text is folded first: letters that look like Latin ones, and digits and signs
that stand for letters, become those letters. The lexicon, its weights and the
harmless phrases that cancel a match are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import nsmallest
from json import dumps, loads

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.training import fold, labelled_sample

SAMPLE = 16_000
MAX_TERMS = 5_000
PREFIXES = range(3, 9)
#: Cyrillic and Greek letters that look like Latin ones, and digits and signs used for letters.
LOOKALIKES = str.maketrans({
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s",
    "у": "y", "х": "x", "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})
_WORDS = re.compile(r"\w+")
_AFTER = re.compile(r"(\S*)\s*(\S*)")


def folded(text: str) -> str:
    return text.lower().translate(LOOKALIKES)


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms, phrases that cancel a term, and the odds for a weight per length.

    A term ending in ``*`` matches words that begin with it.
    """

    terms: dict[str, float]
    harmless: frozenset[str]
    slope: float
    offset: float

    def to_json(self) -> str:
        return dumps([self.terms, sorted(self.harmless), self.slope, self.offset])


class Matcher:
    """A lexicon with its automaton."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.terms.items():
            word = term.rstrip("*")
            others = self.automaton.get(word, ())
            self.automaton.add_word(word, (*others, (len(word), term.endswith("*"), weight)))
        self.automaton.make_automaton()

    def weight(self, text: str) -> float:
        """Summed weight of the terms in a folded text over the root of its length, 0 without any."""
        if not self.lexicon.terms:
            return 0.0
        total = sum(weight for start, end, weight in self.found(text)
                    if not self.lexicon.harmless or self.lexicon.harmless.isdisjoint(phrases(text, start, end)))
        return total / math.sqrt(1 + len(text) / 100)

    def found(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and weight of each term in a folded text, at word boundaries only."""
        size = len(text)
        for last, terms in self.automaton.iter(text):
            for length, prefix, weight in terms:
                start, end = last - length + 1, last + 1
                if not (start and text[start - 1].isalnum()) and (prefix or end == size or not text[end].isalnum()):
                    yield start, end, weight

    def score(self, text: str) -> float:
        odds = self.lexicon.offset + self.lexicon.slope * self.weight(folded(text))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def phrases(text: str, start: int, end: int) -> list[str]:
    """The word at ``start`` to ``end`` with the word before it, and with the one after it."""
    stop = start
    while stop and text[stop - 1].isspace():
        stop -= 1
    begin = stop
    while begin and not text[begin - 1].isspace():
        begin -= 1
    own, after = _AFTER.match(text, end).groups()
    word = text[start:end] + own
    return [f"{text[begin:stop]} {word}".strip(), f"{word} {after}".strip()]


def terms_of(word: str) -> list[str]:
    """A folded word and its beginnings, the latter marked ``*``."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def presence(texts: list[str], labels: list[int], support: float) -> dict[str, tuple[int, int]]:
    """For each term in ``support`` toxic texts or more: how many clean and toxic texts have it."""
    words = [set(_WORDS.findall(t)) for t in texts]
    toxic = Counter(term for own, x in zip(words, labels, strict=True) if x
                    for term in {t for w in own for t in terms_of(w)})
    toxic = {term: n for term, n in toxic.items() if n >= support}
    known: dict[str, list[str]] = {}
    clean = Counter()
    for own, x in zip(words, labels, strict=True):
        if not x:
            for w in own:
                if w not in known:
                    known[w] = [t for t in terms_of(w) if t in toxic]
            clean.update({t for w in own for t in known[w]})
    return {term: (clean[term], n) for term, n in toxic.items()}


def longest(text: str) -> list[str]:
    """The three longest words of a folded text, which its near-copies mostly share."""
    return nsmallest(3, set(_WORDS.findall(text)), key=lambda w: (-len(w), w))


def learn(texts: list[str], toxic: list[int]) -> Lexicon:
    """A lexicon from labelled texts.

    Copies and near-copies count once. A term is kept if it is more than twice
    as likely in toxic texts even with both counts two deviations off, and
    weighs the logarithm of how much likelier it is. Of a word and its
    beginnings, the one that tells most about most texts stands for all.
    Phrases around a term that three clean texts share, and no toxic one, are
    harmless.
    """
    distinct = {(x, *longest(t)): (t, x) for t, x in sorted(zip(map(folded, texts), toxic, strict=True))}
    texts, toxic = [t for t, _ in distinct.values()], [x for _, x in distinct.values()]
    n_toxic = sum(toxic)
    ratio, told = {}, {}
    for term, (clean, bad) in presence(texts, toxic, max(4, n_toxic / 200)).items():
        ratio[term] = math.log((bad + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (len(texts) - n_toxic + 1))
        least, most = (bad - 2 * math.sqrt(bad)) / n_toxic, (clean + 2 * math.sqrt(clean) + 2) / (len(texts) - n_toxic + 1)
        if least > 2 * most:
            told[term] = bad * math.sqrt(math.log(least / most))
    terms: dict[str, float] = {}
    stems: set[str] = set()
    for term in sorted(told, key=lambda t: (-told[t], -len(t), t)):
        word = term.rstrip("*")
        if len(terms) < MAX_TERMS and word not in stems and not any(word[:n] + "*" in terms for n in PREFIXES):
            terms[term] = ratio[term]
            stems.update(word[:n] for n in range(1, len(word) + 1))
    around = defaultdict(lambda: [0, 0])
    matcher = Matcher(Lexicon(terms, frozenset(), 1.0, 0.0))
    for text, x in zip(texts, toxic, strict=True):
        for start, end, _ in matcher.found(text) if terms else ():
            for phrase in phrases(text, start, end):
                around[phrase][x] += 1
    harmless = frozenset(p for p, (clean, bad) in around.items() if clean >= 3 and not bad)
    matcher = Matcher(Lexicon(terms, harmless, 1.0, 0.0))
    return Lexicon(terms, harmless, *logistic([matcher.weight(t) for t in texts], toxic))


def logistic(weights: list[float], labels: list[int], steps: int = 30, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and offset of the label's log-odds over one number, by Newton's method with halved steps."""
    x, y = np.array(weights, float), np.array(labels, float)

    def loss(slope: float, offset: float) -> float:
        odds = offset + slope * x
        return float((np.logaddexp(0, odds) - y * odds).sum() + ridge / 2 * (slope ** 2 + (offset + 3) ** 2))

    at = np.array([0.0, -3.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(at[1] + at[0] * x, -50, 50)))
        v = p * (1 - p)
        gradient = np.array([((p - y) * x).sum() + ridge * at[0], (p - y).sum() + ridge * (at[1] + 3)])
        curve = np.array([[(v * x * x).sum() + ridge, (v * x).sum()], [(v * x).sum(), v.sum() + ridge]])
        step, before = np.linalg.solve(curve, gradient), loss(*at)
        while loss(*(at - step)) > before and abs(step).max() > 1e-9:
            step = step / 2
        at = at - step
    return float(at[0]), float(at[1])


def learned(sample: DataFrame) -> str:
    """The lexicon learned from a bounded sample of (text, label), as JSON; empty without rows."""
    def fit(rows: pa.Table) -> pa.Table:
        return pa.table({"lexicon": [learn(rows["text"].to_pylist(), rows["label"].to_pylist()).to_json()]})

    found = (sample.select("text", (F.col("label") > 0).cast("int").alias("label"), F.lit(0).alias("one"))
             .groupBy("one").applyInArrow(fit, "lexicon string").collect())
    return found[0][0] if found else Lexicon({}, frozenset(), 0.0, -3.0).to_json()


@lru_cache(maxsize=1)
def matcher(lexicon: str) -> Matcher:
    terms, harmless, slope, offset = loads(lexicon)
    return Matcher(Lexicon(terms, frozenset(harmless), slope, offset))


def toxicity(text: Column | str, lexicon: str) -> Column:
    """Probability that a text is toxic; NULL counts as empty."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        own = matcher(lexicon)
        return pa.array([own.score(t.as_py() or "") for t in texts], pa.float64())

    return scored(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(fold("doc_id", 3) != 1)
    lexicon = learned(labelled_sample(docs, labels, "toxic", SAMPLE))
    return (docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                        toxicity("text", lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
