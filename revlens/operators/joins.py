"""Joins that stay balanced when one key holds a large share of the rows.

Review data is skewed: one product can hold a tenth of all reviews. Joining a
per-product result back to every review with a plain shuffle join sends all
of that product's reviews to one task. ``salted_join`` spreads each hot key
over several tasks: rows of a hot key get a deterministic salt, and the
matching row of the other side is copied once per salt. Only the hot keys are
broadcast, and there can be at most ``1 / hot_share`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(counts: DataFrame, keys: list[str], rows_col: str = "rows",
             hot_share: float = 0.0001) -> DataFrame:
    """Keys whose ``rows_col`` is at least ``hot_share`` of the total.

    Since shares sum to at most 1, the result has at most ``1 / hot_share``
    rows, which bounds what a broadcast of it costs.
    """
    total = counts.select(F.sum(rows_col)).scalar()
    return counts.where(F.col(rows_col) >= F.lit(hot_share) * total).select(*keys, rows_col)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], counts: DataFrame,
                how: str = "inner", hot_share: float = 0.0001,
                rows_per_salt: int = 1_000_000) -> DataFrame:
    """Join ``big`` (skewed on ``keys``) with ``small`` (about one row per key).

    ``counts`` gives the number of ``big`` rows per key (column ``rows``); it
    is usually a by-product of the aggregate that built ``small``. Each hot
    key is split into ``ceil(rows / rows_per_salt)`` salts, at least 2. The
    salt of a row is a hash of the whole row, so a retried task sends every row
    to the same place.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = hot_keys(counts, keys, hot_share=hot_share).select(
        *keys,
        F.greatest(F.ceil(F.col("rows") / F.lit(rows_per_salt)), F.lit(2)).cast("int").alias("_salts"))
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (big.join(hot, keys, "left")
                  .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                              .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")))
                  .drop("_salts"))
    salted_small = (small.join(hot, keys, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                    .drop("_salts"))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
