"""Similar titles, linked accounts and customers of similar taste, against brute force and planted groups."""

from __future__ import annotations

import random
import sys
import unicodedata
from itertools import combinations

import pytest
import regex

from revlens.operators import pairs
from revlens.operators.linked_reviewers import linked_reviewers
from revlens.operators.same_titles import same_product_titles
from revlens.operators.similar_customers import similar_customer_recommendations


def words(title):
    title = unicodedata.normalize("NFC", unicodedata.normalize("NFD", title).casefold())
    return set(regex.findall(r"(?:\p{L}\p{M}*|\p{Nd})+", title))


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_titles_match_brute_force(spark, monkeypatch, least):
    monkeypatch.setattr(pairs, "BLOCK", 5)
    pick = random.Random(7)
    vocabulary = ["the", "a", "Pen", "PEN", "blue", "Café", "Café", "CAFÉ", "2", "x9", "筆", "٣", "Straße", "STRASSE", "leather"]
    # Titles made up for the test.
    titles = [pick.choice([" ", "-", ", "]).join(pick.choices(vocabulary, k=pick.randint(1, 12))) for _ in range(250)]
    titles += ["", "!!", None, "a b c d e", "a b c d", "e d c b a", "A B C D E F"]
    rows = [(f"p{pick.randrange(150)}", pick.choice(["office", "movies"]), t) for t in titles for _ in range(2)]
    rows += rows[:20]
    want = set()
    for category in ("office", "movies"):
        listed = {}
        for asin, c, title in rows:
            if c == category and title is not None and words(title):
                listed.setdefault(title, set()).add(asin)
        for a, b in combinations(sorted(listed), 2):
            both, either = len(words(a) & words(b)), len(words(a) | words(b))
            if both / either >= least:
                want.add((category, a, b, round(both / either, 9), len(listed[a] | listed[b])))
    got = same_product_titles(spark.createDataFrame(rows, "asin string, category string, title string"), least).collect()
    assert len(got) == len(want) and {(*r[:3], round(r[3], 9), r[4]) for r in got} == want


def test_titles_of_common_words_are_not_all_compared(spark, monkeypatch):
    # Made-up titles from few words: all share some, few share enough.
    vocabulary = [f"w{i}" for i in range(16)]
    titles = [" ".join(t) for t in combinations(vocabulary, 4)][::9] + ["w0 w1 w2 w3 new"]
    module, compared = sys.modules[same_product_titles.__module__], []

    def counted(rows, keys, item, condition=None):
        met = pairs.pairs_within(rows, keys, item)
        compared.append(met.count())
        return met if condition is None else met.where(condition)

    monkeypatch.setattr(module, "pairs_within", counted)
    table = spark.createDataFrame([(f"p{i}", "office", t) for i, t in enumerate(titles)],
                                  "asin string, category string, title string")
    assert [tuple(r) for r in same_product_titles(table).collect()] == [
        ("office", "w0 w1 w2 w3", "w0 w1 w2 w3 new", 0.8, 2)]
    assert sum(compared) == 0


def test_linked_reviewers_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK", 4)
    pick = random.Random(8)
    rows = [(pick.choice([None, *[f"u{pick.randrange(25)}"] * 20]), pick.choice(["office", "movies"]),
             f"p{int(pick.paretovariate(0.5)) % 25}", pick.randrange(200) * 86400 + pick.randrange(86400)) for _ in range(700)]
    own = {}
    for user, category, asin, time in rows:
        if user:
            own.setdefault(user, {}).setdefault((category, asin), set()).add(time // 86400)
    want = set()
    for a, b in combinations(sorted(own), 2):
        shared = sum(any(abs(x - y) <= 30 for x in own[a][p] for y in own[b][p]) for p in own[a].keys() & own[b].keys())
        if shared >= 3:
            want.add((a, b, shared, len(own[a]), len(own[b])))
    table = spark.createDataFrame(rows, "reviewerID string, category string, asin string, unixReviewTime bigint")
    got = linked_reviewers(table).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("least", [1, 2, 4])
def test_links_by_other_numbers_of_products(spark, least):
    pick = random.Random(least)
    rows = [(f"u{pick.randrange(20)}", "office", f"p{int(pick.paretovariate(0.6)) % 12}", pick.randrange(150) * 86400)
            for _ in range(300)]
    close = {}
    for a, _, p, x in rows:
        for b, _, q, y in rows:
            if a < b and p == q and abs(x - y) <= 10 * 86400:
                close.setdefault((a, b), set()).add(p)
    want = {(*pair, len(shared)) for pair, shared in close.items() if len(shared) >= least}
    table = spark.createDataFrame(rows, "reviewerID string, category string, asin string, unixReviewTime bigint")
    got = linked_reviewers(table, 10, least).collect()
    assert want and len(got) == len(want) and {tuple(r[:3]) for r in got} == want


def test_customers_of_one_popular_product_are_not_paired(spark, monkeypatch):
    # Everybody bought p0 on the same day; only u0 and u1 share more.
    rows = [(f"u{u}", "office", "p0", 0) for u in range(300)]
    rows += [(f"u{u}", "office", f"own{u}-{i}", 0) for u in range(300) for i in range(2)]
    rows += [(f"u{u}", "office", f"p{p}", 0) for u in range(2) for p in (1, 2)]
    listed = []
    module = sys.modules[linked_reviewers.__module__]
    save = module.saved

    def counted(table, name):
        out = save(table, name)
        listed.append((name, out.count()))
        return out

    monkeypatch.setattr(module, "saved", counted)
    table = spark.createDataFrame(rows, "reviewerID string, category string, asin string, unixReviewTime bigint")
    assert [tuple(r) for r in linked_reviewers(table).collect()] == [("u0", "u1", 3, 5, 5)]
    assert dict(listed)["shared-products"] == 2


def test_groups_of_taste_are_found(spark):
    # Two groups of made-up customers: each likes its own products and dislikes what little it knows of the others.
    pick, rows = random.Random(9), []
    for u in range(60):
        rows += [(f"u{u}", "office", f"p{p}", 5.0 if p % 2 == u % 2 else 1.0) for p in range(24)
                 if pick.random() < (0.6 if p % 2 == u % 2 else 0.15)]
    rows += [(None, "office", "p1", 5.0), ("u1", "office", "p1", None), ("alone", "movies", "m", 5.0)]
    got = similar_customer_recommendations(
        spark.createDataFrame(rows, "reviewerID string, category string, asin string, overall double"), k=3).collect()
    known = {(r[0], r[2]) for r in rows if r[3] is not None}
    right = [int(r.asin[1:]) % 2 == int(r.reviewerID[1:]) % 2 for r in got]
    assert len(got) > 150 and sum(right) > 0.95 * len(right)
    assert not any((r.reviewerID, r.asin) in known for r in got) and max(r["rank"] for r in got) == 3
