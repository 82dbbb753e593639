"""Result tables kept current by appending batches and merging on read.

A table lives in one folder:

* ``delta/batch_id=<n>/run=<...>/``: the rows of batch ``n``, reduced per key;
* ``base/upto=<n>/run=<...>/``: an optional compacted snapshot of every batch
  up to ``n``.

Merging a batch writes only that batch's folder, so its cost grows with the
batch, not with the table. A replayed batch (after a crash or a streaming
restart) writes a new run of the same batch, and readers take one finished
run per batch, so it changes nothing. Readers combine the newest snapshot
with the later batches using the table's rule; ``compact`` writes a new
snapshot so reads stay cheap. Nothing is deleted: older snapshots, batches and
runs stay until an operator removes them.

Rules:

* ``replace``: the row from the latest batch wins per key (streaming
  aggregates in update mode carry absolute values);
* ``add``: numeric columns are summed per key (per-batch deltas);
* ``latest``: the latest review version per review id, with version counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.latest import LATEST_COLUMNS, latest_versions
from revlens.sources import runs

BATCH = "batch_id"
UPTO = "upto"


def _ids(spark: SparkSession, folder: str, prefix: str, after: int = -1) -> dict[int, str]:
    """``<prefix>=<n>`` sub-folders with n > ``after`` holding a finished run: number -> newest run folder.

    Folders up to ``after`` aren't looked into.
    """
    out = {}
    for name in runs.child_folders(spark, folder, prefix + "="):
        if int(name.split("=", 1)[1]) <= after:
            continue
        finished = runs.committed_children(spark, f"{folder}/{name}", runs.RUN_PREFIX)
        if finished:
            out[int(name.split("=", 1)[1])] = f"{folder}/{name}/{finished[-1]}"
    return dict(sorted(out.items()))


@dataclass
class ResultTable:
    """A keyed result table at ``path`` with merge rule ``rule``."""

    path: str
    keys: list[str]
    rule: str = "replace"
    sums: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        if self.rule not in ("replace", "add", "latest"):
            raise ValueError(f"unknown rule {self.rule}")

    def _delta(self, batch_id: int) -> str:
        return f"{self.path.rstrip('/')}/delta/{BATCH}={batch_id}"

    def _reduce(self, rows: DataFrame) -> DataFrame:
        """Apply the rule to rows that carry ``batch_id``."""
        if self.rule == "add":
            return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])
        if self.rule == "latest":
            return latest_versions(rows.drop(BATCH), LATEST_COLUMNS)
        w = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
        return (rows.withColumn("_pick", F.row_number().over(w))
                .where(F.col("_pick") == 1).drop("_pick", BATCH))

    def merge(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        """Write one batch as a new run of its folder; readers take one run per batch."""
        rows = batch
        if self.rule == "latest":
            rows = latest_versions(batch, LATEST_COLUMNS)
        elif self.rule == "add":
            rows = self._reduce(batch.withColumn(BATCH, F.lit(batch_id)))
        rows.write.parquet(runs.fresh_run(self._delta(batch_id)))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current rows: newest snapshot plus the batches after it, merged by the rule."""
        root = self.path.rstrip("/")
        bases = _ids(spark, f"{root}/base", UPTO)
        upto = max(bases) if bases else -1
        batches = _ids(spark, f"{root}/delta", BATCH, upto)
        parts = []
        if bases:
            parts.append(spark.read.parquet(bases[upto]).withColumn(BATCH, F.lit(upto).cast("long")))
        for batch_id, folder in batches.items():
            parts.append(spark.read.parquet(folder).withColumn(BATCH, F.lit(batch_id).cast("long")))
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self._reduce(rows)

    def compact(self, spark: SparkSession) -> None:
        """Write a snapshot of the current rows, labelled with the last batch it covers."""
        batches = _ids(spark, f"{self.path.rstrip('/')}/delta", BATCH)
        current = self.read(spark)
        if current is None or not batches:
            return
        current.write.parquet(runs.fresh_run(f"{self.path.rstrip('/')}/base/{UPTO}={max(batches)}"))


def replace_rows(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                 batch_id: int) -> None:
    """Merge rows whose values replace earlier rows with the same key."""
    ResultTable(path, keys, "replace").merge(spark, updates, batch_id)


def add_rows(spark: SparkSession, path: str, deltas: DataFrame, keys: list[str],
             sums: list[str], batch_id: int) -> None:
    """Merge rows whose ``sums`` columns add to earlier rows with the same key."""
    ResultTable(path, keys, "add", sums).merge(spark, deltas, batch_id)


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> None:
    """Merge review rows into a table of the latest version per review id."""
    ResultTable(path, ["reviewID"], "latest").merge(spark, batch, batch_id)
