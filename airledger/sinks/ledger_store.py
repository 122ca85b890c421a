"""Ledger versions: full snapshots now and then, and between them only the rows that changed.

``snapshot-000001``, ``changes-000002``, ``changes-000003``, ... lie under one store folder. An
update writes just the rows it changes or adds, so a run of 500 days writes about 500 rows
however long the ledger is. Reading lays the changes since the newest snapshot over it, later
ones winning. Once ``COMPACT_AFTER`` updates have piled up, the merged ledger is written as the
next snapshot.

A version counts once Spark has written its ``_SUCCESS`` marker, and nothing is ever rewritten
or removed: a job that dies in the middle of an update or a compaction leaves the ledger as it
was. Jobs write files first and the ledger second, so a crash only repeats work. Updates of one
store must follow one another; two at once would take the same number, and the second fails.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger.operators.records import join_dimension
from airledger.sinks import folders
from airledger.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA

KEY = ["sensor_nodes_id", "day"]
#: Updates between two snapshots.
COMPACT_AFTER = 20
_VERSION = re.compile(r"/(snapshot|changes)-(\d{6,})(?:/_SUCCESS)?/?$")
_UPDATE = "update_no"
_CHANGES_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField(_UPDATE, T.LongType())])


def lay_over(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """``ledger`` with the rows of ``changes`` added or in place of its own; the highest ``update_no`` wins."""
    newest = changes.groupBy(*KEY).agg(F.max_by(F.struct(*LEDGER_COLUMNS), _UPDATE).alias("row")).select("row.*")
    return ledger.select(*LEDGER_COLUMNS).join(newest.select(*KEY), KEY, "left_anti").select(*LEDGER_COLUMNS).unionByName(newest)


def changed_rows(ledger: DataFrame, days: DataFrame, transition: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``transition`` adds to the ledger or changes in any column.

    It may only touch the location-days in ``days``, so it is applied to these rows alone.
    """
    before = F.struct(*LEDGER_COLUMNS)
    touched = join_dimension(ledger, days.select(*KEY).distinct(), KEY, "left_semi").withColumn("_before", before)
    return transition(touched).filter(~before.eqNullSafe(F.col("_before"))).select(*LEDGER_COLUMNS)


class LedgerStore:
    def __init__(self, spark: SparkSession, path: str, compact_after: int = COMPACT_AFTER):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_after = compact_after

    def _versions(self, kind: str, complete: bool = True) -> list[int]:
        """Numbers of the complete versions of a kind (or of all their folders), oldest first."""
        found = folders.glob_names(self.spark, f"{self.path}/{kind}-*" + ("/_SUCCESS" if complete else ""))
        return sorted(int(m.group(2)) for m in map(_VERSION.search, found) if m)

    def snapshots(self) -> list[int]:
        """Numbers of the complete snapshots, oldest first."""
        return self._versions("snapshot")

    def pending_updates(self) -> list[int]:
        """Numbers of the complete updates since the newest snapshot, oldest first."""
        newest = max(self.snapshots(), default=0)
        return [n for n in self._versions("changes") if n > newest]

    def changes(self, *updates: int) -> DataFrame:
        """The rows that these updates stored, with ``update_no``."""
        if not updates:
            return self.spark.createDataFrame([], _CHANGES_SCHEMA)
        return self.spark.read.schema(_CHANGES_SCHEMA).parquet(*(self._dir("changes", n) for n in updates))

    def current(self, initial: DataFrame) -> DataFrame:
        """The ledger as it is now; ``initial`` stands in for the snapshot until there is one."""
        snapshots, updates = self.snapshots(), self.pending_updates()
        base = self.spark.read.schema(LEDGER_SCHEMA).parquet(self._dir("snapshot", snapshots[-1])) if snapshots else initial
        return lay_over(base, self.changes(*updates)) if updates else base.select(*LEDGER_COLUMNS)

    def latest(self) -> DataFrame | None:
        """The ledger as it is now, or None if the store has no snapshot."""
        return self.current(self.changes()) if self.snapshots() else None

    def update(self, initial: DataFrame, days: DataFrame, transition: Callable[[DataFrame], DataFrame]) -> int:
        """Apply ``transition``, which touches only ``days``, and store the rows it changes; the update's number."""
        rows = changed_rows(self.current(initial), days, transition)
        number = self._next()
        rows.withColumn(_UPDATE, F.lit(number).cast("long")).write.mode("errorifexists").parquet(self._dir("changes", number))
        self._compact_if_due(initial)
        return number

    def update_in_steps(self, initial: DataFrame, days: DataFrame, transition: Callable[[DataFrame], DataFrame], by: str) -> None:
        """Like ``update``, but with an update for each value of ``by``, a whole number in ``days``, in ascending order.

        One job computes all of them, so a day may only belong to one step. Each appears complete, by a rename.
        """
        steps = days.groupBy(*KEY).agg(F.min(by).alias("_step"))
        rows = changed_rows(self.current(initial), days, transition).join(steps, KEY)
        number = (F.col("_step") - F.lit(steps.agg(F.min("_step")).first()[0]) + F.lit(self._next())).cast("long")
        staging = folders.attempt_dir(self.path, "steps")
        rows.select(*LEDGER_COLUMNS, number.alias(_UPDATE), number.alias("_step")).repartition("_step").write.partitionBy(
            "_step").parquet(staging)
        fs, path_cls = folders.hadoop_fs(self.spark, staging)
        found = {int(path.rsplit("=", 1)[1]): path for path in folders.glob_names(self.spark, f"{staging}/_step=*")}
        for n, path in sorted(found.items()):
            fs.create(path_cls(f"{path}/_SUCCESS")).close()
            folders.move_into_place(self.spark, path, self._dir("changes", n))
        folders.remove_own(self.spark, staging)
        self._compact_if_due(initial)

    def _compact_if_due(self, initial: DataFrame) -> None:
        if len(self.pending_updates()) >= self.compact_after:
            self.compact(initial)

    def compact(self, initial: DataFrame) -> DataFrame:
        """Write the current ledger as a snapshot, so that reading has no changes to merge."""
        return self.commit(self.current(initial))

    def commit(self, ledger: DataFrame) -> DataFrame:
        """Write a whole ledger as the next snapshot and return it read back from storage."""
        target = self._dir("snapshot", self._next())
        ledger.select(*LEDGER_COLUMNS).write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(target)

    def _next(self) -> int:
        """A number after every folder, complete or not, so one left by a write that died is never written to."""
        return max(self._versions("*", complete=False), default=0) + 1

    def _dir(self, kind: str, n: int) -> str:
        return f"{self.path}/{kind}-{n:06d}"
