"""Pairs of rows that share a key, however many rows the key has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import salted_join

BLOCK = 1000


def pairs_within(rows: DataFrame, keys: list[str], item: str, condition: Column | None = None,
                 block: int = BLOCK) -> DataFrame:
    """Every pair of rows with the same ``keys``, once: columns ``a_<name>`` and ``b_<name>``.

    ``item`` is never NULL and differs within a key; a_<item> < b_<item>. A
    ``condition`` over these columns filters pairs as they are made; it must not
    depend on which row comes first. The rows of a large key are dealt to parts
    of about ``block`` rows, and every two parts meet under a key of their own,
    so no task gets all pairs of a large key. ``rows`` is read more than once.
    """
    large = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > block)
             .withColumn("_parts", F.ceil(F.col("rows") / block).cast("int")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (salted_join(rows, large.drop("rows"), keys, large, how="left")
             .withColumn("_own", F.pmod(F.xxhash64(item), parts).cast("int")))
    others = [c for c in rows.columns if c not in keys]
    spread = F.sequence(F.lit(0), parts - 1)

    def side(name: str, own: str, met: str, where: Column) -> DataFrame:
        return dealt.select(*keys, F.struct(*others).alias(name), F.col("_own").alias(own),
                            F.explode(F.filter(spread, lambda other: where(other))).alias(met))

    one = side("one", "_low", "_high", lambda other: other >= F.col("_own"))
    two = side("two", "_high", "_low", lambda other: other <= F.col("_own"))
    first = F.col(f"one.{item}") < F.col(f"two.{item}")
    met = one.join(two, [*keys, "_low", "_high"]).where((F.col("_low") < F.col("_high")) | first)
    pairs = met.select(*keys, *[F.when(first, F.col(f"{x}.{c}")).otherwise(F.col(f"{y}.{c}")).alias(f"{name}_{c}")
                                for name, x, y in (("a", "one", "two"), ("b", "two", "one")) for c in others])
    return pairs if condition is None else pairs.where(condition)
