"""Purchase forecasts: what counts on which side of a cut day, and the fit itself."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from revlens.operators.forecast import as_of, next_year_purchases

SCHEMA = "category string, asin string, overall double, verified boolean, vote string, image array<string>, unixReviewTime bigint"
DAY = 86400


def table(spark, rows):
    """Reviews made up for the test: (asin, day, overall, verified), with the category before them if not office."""
    rows = [r if len(r) == 5 else ("office", *r) for r in rows]
    return spark.createDataFrame([(c, a, o, v, None, None, d * DAY + DAY - 1) for c, a, d, o, v in rows], SCHEMA)


def test_each_purchase_counts_on_its_side_of_the_cut(spark):
    rows = [("A", 999, 5.0, True), ("A", 1000, 1.0, True), ("A", 1364, 1.0, True), ("A", 1365, 1.0, True),
            ("A", 635, 3.0, True), ("A", 634, None, True), ("A", 990, 1.0, False), ("B", 1000, 4.0, True), ("C", 10, None, True)]
    got = {(r.asin, r.cut): (r.weighted_avg, r.recent, r.older, r.label) for r in as_of(table(spark, rows), [1000, 1365]).collect()}
    assert got == {("A", 1000): (8 / 3, 2, 1, 2), ("A", 1365): (2.0, 2, 3, 1), ("B", 1365): (4.0, 1, 0, 0),
                   ("C", 1000): (0.0, 0, 1, 0), ("C", 1365): (0.0, 0, 1, 0)}


def ridge(rows, asked):
    """Least squares on standardised features and label with penalty 0.5, as a dense system."""
    x, y = np.array([r[:3] for r in rows], float), np.array([r[3] for r in rows], float)
    if not y.std():
        return [y[0]] * len(asked)
    own = x.std(0) > 0
    c = np.cov(x[:, own].T, bias=True).reshape(own.sum(), own.sum())
    cy = ((x[:, own] - x[:, own].mean(0)) * (y - y.mean())[:, None]).mean(0)
    w = np.linalg.solve(c + 0.5 / y.std() * np.diag(np.diag(c)), cy)
    return [y.mean() + (np.array(r[:3], float)[own] - x[:, own].mean(0)) @ w for r in asked]


def test_forecasts_come_from_the_year_before(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["office", "movies"]), f"p{int(pick.paretovariate(0.6)) % 30}", pick.randrange(2000),
             float(pick.randint(1, 5)), True) for _ in range(900)]
    rows += [("office", "new", 1999, 5.0, True), ("late", "L", 1999, 5.0, True), ("office", "x", 2000, 1.0, False)]
    end, reviews = 2001, table(spark, rows)
    known = {}
    for r in as_of(reviews, [end - 730, end - 365, end]).collect():
        known.setdefault((r.category, r.cut), []).append((r.weighted_avg, r.recent, r.older, r.label, r.asin))
    want = {}
    for (category, cut), own in known.items():
        if cut > end - 730:
            past = known.get((category, cut - 365))
            for r, f in zip(own, ridge(past, own) if past else [None] * len(own), strict=True):
                day = dt.date(1970, 1, 1) + dt.timedelta(days=cut)
                want[category, r[4], day] = (r[1], r[3] if cut < end else None, f and pytest.approx(f))
    got = {(r.category, r.asin, r.cut_day): (r.recent, r.actual, r.forecast) for r in next_year_purchases(reviews).collect()}
    assert got == want and got["late", "L", dt.date(1970, 1, 1) + dt.timedelta(days=end)] == (1, None, None)
    assert next_year_purchases(reviews.limit(0)).count() == 0
