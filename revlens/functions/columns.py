"""Column expressions shared by the rating, preference and model jobs.

Every function takes and returns a ``Column``, so the expressions stay inside
Spark's generated code; none of them calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain base-10 integer, optionally signed, with surrounding spaces allowed.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(text: Column | str) -> Column:
    """Text holding a plain integer as INT; anything else (or overflow) is NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast("int"))


def parse_seconds(text: Column | str) -> Column:
    """Seconds since 1970 as BIGINT, from an integer or a number like ``1.4e9``; else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast("bigint")).when(
        t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?[eE][+]?[0-9]+$"), t.try_cast("double").try_cast("bigint"))


def parse_decimal_text(text: Column | str) -> Column:
    """Text holding a plain decimal number as DOUBLE; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast("double"))


def vote_count(vote: Column | str = "vote") -> Column:
    """Helpful votes as an integer; NULL, '1,234' or other text counts 0."""
    return F.coalesce(parse_int_text(vote), F.lit(0))


def image_count(image: Column | str = "image") -> Column:
    """Number of attached images; a NULL list counts 0."""
    return F.coalesce(F.array_size(_col(image)), F.lit(0))


def parse_images(text: Column | str) -> Column:
    """A JSON array held as text, parsed into ARRAY<STRING>; bad JSON is NULL."""
    return F.from_json(_col(text), "array<string>")


def word_count(text: Column | str = "reviewText", null_value: int = -1) -> Column:
    """Pieces of the text after splitting on single spaces.

    Empty pieces count, so empty text is one word and a double space adds one;
    NULL text counts ``null_value``.
    """
    return F.coalesce(F.array_size(F.split(_col(text), " ")), F.lit(null_value))


def engagement_weight(image: Column | str = "image", vote: Column | str = "vote",
                      image_weight: int = 1, vote_weight: int = 1) -> Column:
    """1 + images + votes: the weight of one review in the engagement rating."""
    return (F.lit(1).cast("bigint")
            + F.lit(image_weight) * image_count(image)
            + F.lit(vote_weight) * vote_count(vote))


def text_vote(vote: Column | str = "vote") -> Column:
    """Votes as a decimal number for the text weight: NULL vote is 0, bad text NULL."""
    v = _col(vote)
    return F.when(v.isNull(), F.lit(0.0)).otherwise(parse_decimal_text(v))


def text_weight(text: Column | str = "reviewText", image: Column | str = "image",
                vote: Column | str = "vote") -> Column:
    """words + images + votes, with no base of 1; NULL when the vote is unreadable."""
    return word_count(text) + image_count(image) + text_vote(vote)


def parse_price(price: Column | str = "price") -> Column:
    """The number after the last '$' (a range gives its upper end); else NULL.

    Text without '$' is read whole, so page markup or '$1,299.00' give NULL.
    """
    return parse_decimal_text(F.substring_index(_col(price), "$", -1))


def max_category_count(*counts: Column | str) -> Column:
    """The largest of the count columns."""
    cols = [_col(c) for c in counts]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def argmax_category(names: list[str], counts: list[Column | str] | None = None) -> Column:
    """Name of the first count column equal to the row maximum.

    ``names`` is in tie-breaking order; ``counts`` defaults to columns of the
    same names.
    """
    cols = [_col(c) for c in (counts or names)]
    top = max_category_count(*cols)
    pairs = list(zip(names, cols))
    expr = F.when(pairs[0][1] == top, F.lit(pairs[0][0]))
    for name, c in pairs[1:]:
        expr = expr.when(c == top, F.lit(name))
    return expr


def category_label(name: Column | str, suffix: str = "_count") -> Column:
    """A count column's name without its suffix: 'home_garden_count' -> 'home_garden'."""
    return F.regexp_replace(_col(name), re.escape(suffix) + "$", "")


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A row's values as text that is equal for identical rows only.

    NULL fields are written out, so NULL differs from an empty list and a value
    keeps its place. Times are whole microseconds, whatever the session's time
    zone.
    """
    def plain(name: str) -> Column:
        kind = df.schema[name].dataType.typeName()
        value = F.col(f"`{name}`")
        if kind == "timestamp":
            return F.unix_micros(value).alias(name)
        return (value.cast("string") if kind == "timestamp_ntz" else value).alias(name)

    return F.to_json(F.struct(*[plain(c) for c in columns or df.columns]), {"ignoreNullFields": "false"})


def content_key(df: DataFrame, columns: list[str]) -> list[Column]:
    """A 128-bit key of a row's values: two 64-bit hashes of its text.

    Equal rows always share it. Grouping by it instead of by the values keeps
    long texts out of the shuffle; distinct rows would share it with a chance
    of about 10^-17 at 10^11 rows.
    """
    text = row_text(df, columns)
    return [F.xxhash64(F.lit("k1"), text), F.xxhash64(F.lit("k2"), text)]
