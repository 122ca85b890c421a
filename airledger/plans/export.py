"""Publishing jobs: export location-days as files and record the outcomes in the ledger.

One export is one Spark job per batch, not a query per location-day: the ledger gives the
wanted keys, one scan of the readings is joined to the sensor dimension, a semi join keeps
the wanted days, one shuffle on (sensor_nodes_id, day) brings each day to one writer task,
and the manifest of written files becomes the next ledger update. Files are written
before the ledger, so a crash between the two only repeats work.

A run that claims days keeps each batch under its ``work`` folder: the claims before it
writes, the outcomes before the ledger records them, and a mark once it has. Whoever starts
again with the same folder owns these claims and first finishes the batch that was cut off,
from the step it had reached. Claims of runs that never come back expire.

Every job takes ``as_of`` instead of reading the clock; it stamps ``exported_on`` and decides
which local days are complete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.defaults import AS_OF, CURRENT_VERSION, DEFAULT_FORMAT, DEFAULT_ROOT, EXPORT_LIMIT, FORMATS
from airledger.functions import keys as K
from airledger.functions import localtime as lt
from airledger.operators import ledger as L
from airledger.operators import records as R
from airledger.operators.digests import changed_files, day_digests
from airledger.session import new_run_dir, utc_session
from airledger.sinks import folders
from airledger.sinks.ledger_store import LedgerStore
from airledger.sinks.location_files import write_location_days
from airledger.sources.location_files import stored_columns
from airledger.sources.tables import SourceTables

KEY = L.KEY
OUTCOME_COLUMNS = ["sensor_nodes_id", "day", "format", "key", "records", "has_error"]
#: Most readings that a task of the file writer sorts and writes, on average.
TASK_ROWS = 500_000
#: About so many location-days of successive limited runs are published by one job.
DAYS_TOGETHER = 200_000
BATCH_TABLES = {
    "claims": "sensor_nodes_id long, day date, batch int",
    "outcomes": "sensor_nodes_id long, day date, format string, key string, records long, has_error boolean, msec long, "
                "error string, message string, written_on timestamp, batch int",
    "recorded": "sensor_nodes_id long, day date",
}


@dataclass
class Publisher:
    """Where and how files are published, and where run state is kept.

    ``as_of`` stamps exports and claims; days count as complete at ``complete_at``
    (default ``as_of``). ``root`` is the destination folder or URI (files go under ``{root}/records/...``) and
    ``key_root`` the prefix recorded in the ledger: ``root`` itself when one is given, else
    the public archive URI, for which a fresh folder under ``work`` stands in. ``work``
    holds the ledger snapshots and run manifests.
    """

    spark: SparkSession
    tables: SourceTables
    fmt: str = DEFAULT_FORMAT
    root: str | None = None
    key_root: str | None = None
    work: str | None = None
    as_of: dt.datetime = AS_OF
    complete_at: dt.datetime | None = None
    piece_rows: int = R.PIECE_ROWS
    store: LedgerStore = field(init=False)
    _runs: int = field(default=0, init=False)
    _run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12], init=False)

    def __post_init__(self):
        utc_session(self.spark)
        K.check_format(self.fmt)
        self.work = (self.work or new_run_dir(self.spark, "export")).rstrip("/")
        if self.key_root is None:
            self.key_root = self.root or DEFAULT_ROOT
        self.root = (self.root or f"{self.work}/archive").rstrip("/")
        self.key_root = self.key_root.rstrip("/")
        self.store = LedgerStore(self.spark, f"{self.work}/ledger")

    # -- state

    def ledger(self) -> DataFrame:
        """The current ledger: what the store holds, else the source table."""
        return self.store.current(self.tables.export_logs)

    def commit(self, ledger: DataFrame) -> DataFrame:
        return self.store.commit(ledger)

    def update(self, days: DataFrame, transition: Callable[[DataFrame], DataFrame], by: str | None = None) -> None:
        """Store the ledger rows that ``transition`` changes; it touches only ``days``.

        With ``by``, a column of ``days``, each of its values gives a ledger version of its own, in order.
        """
        if by is None:
            self.store.update(self.tables.export_logs, days, transition)
        else:
            self.store.update_in_steps(self.tables.export_logs, days, transition, by)

    def _persist(self, df: DataFrame, kind: str) -> DataFrame:
        self._runs += 1
        path = f"{self.work}/{kind}/run-{self._run_id}-{self._runs:06d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # -- work

    def dimension(self) -> DataFrame:
        return R.dimension_from(self.spark, self.tables)

    def write_files(self, wanted: DataFrame | None = None, fmt: str | Sequence[str] | None = None,
                    key_root: str | None = None) -> DataFrame:
        """Write the files of the wanted location-days, by default of all that have readings; their persisted manifest.

        Every task writes ``TASK_ROWS`` readings or fewer on average, so its memory does not grow with the archive.
        """
        readings = self.tables.measurements
        if wanted is not None:
            bounds = wanted.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
            if bounds["lo"] is not None:
                readings = R.pushdown_window(readings, bounds["lo"], bounds["hi"])
        dimension = self.dimension()
        located, later = R.located_readings(readings, dimension).filter(F.col("day").isNotNull()), None
        keep = ("sensor_nodes_id", "day", "datetime_utc")
        rows = readings.count()
        # No site-day can be larger than all readings together; only then is it worth counting them by day.
        pieces = self._pieces(readings, dimension, wanted) if rows > self.piece_rows else None
        if wanted is not None:
            if R.fits_broadcast(wanted):
                located = R.restrict_to_days(located, F.broadcast(wanted))
            elif pieces is not None:
                located = R.restrict_to_days(located, wanted)
            else:
                later = wanted
        if pieces is not None:
            located, keep = R.with_pieces(located, pieces), (*keep, "piece", "pieces")
        records = R.export_projection(located.withColumn("datetime_utc", F.col("datetime")), keep=keep)
        cores = self.spark.sparkContext.defaultParallelism
        tasks = cores * -(-rows // (cores * TASK_ROWS)) if rows > TASK_ROWS else None
        return self._persist(
            write_location_days(records, fmt or self.fmt, self.root, key_root or self.key_root, tasks, later), "manifests")

    def _pieces(self, readings: DataFrame, dimension: DataFrame, wanted: DataFrame | None) -> DataFrame | None:
        """How to cut the site-days that are too large for one task; None if there are none."""
        busy = self._persist(R.busy_sites(readings, dimension, self.piece_rows), "busy")
        if busy.isEmpty():
            return None
        theirs = R.located_readings(readings, dimension.join(F.broadcast(busy), "sensor_nodes_id", "left_semi"))
        # Counted by day first: most busy sites have no such day, and then nothing else is needed.
        large = self._persist(R.large_days(theirs, self.piece_rows), "large")
        if wanted is not None:
            large = R.restrict_to_days(large, wanted)
        return None if large.isEmpty() else self._persist(R.large_day_pieces(theirs, self.piece_rows, large), "pieces")

    def write(self, wanted: DataFrame) -> DataFrame:
        """Write the wanted location-days; one outcome row per distinct wanted pair.

        Empty days get no file, a null key and 0 records; failed writes get has_error and
        null key and records. The outcomes are persisted, so the writes happen once.
        """
        wanted = wanted.select(*KEY).distinct()
        manifest = self.write_files(wanted)
        joined = wanted.join(manifest.hint("merge"), KEY, "left")
        failed = F.col("error").isNotNull()
        outcomes = joined.select(
            *KEY,
            F.lit(self.fmt).alias("format"),
            F.when(~failed, F.col("key")).alias("key"),
            F.when(failed, F.lit(None).cast("long")).otherwise(F.coalesce("records", F.lit(0))).alias("records"),
            failed.alias("has_error"),
            F.coalesce("write_ms", F.lit(0)).alias("msec"),
            "error",
            "message",
            lt.instant_lit(self.as_of).alias("written_on"),
        )
        return self._persist(outcomes, "outcomes")

    def record(self, outcomes: DataFrame, as_of: dt.datetime | None = None, by: str | None = None) -> None:
        """Record the outcomes in the ledger: successes marked exported, failures marked in error.

        ``by`` is the column that numbers the runs, if there are several; the ledger then gets a version after each.
        """
        at = as_of or self.as_of
        ok = outcomes.filter(~F.col("has_error"))
        bad = outcomes.filter(F.col("has_error"))
        self.update(outcomes, lambda rows: L.mark_error(L.mark_exported(rows, ok, at, CURRENT_VERSION), bad, at), by)

    def export(self, wanted: DataFrame) -> DataFrame:
        """Write the wanted days, then record them in the ledger; the outcomes."""
        outcomes = self.write(wanted)
        self.record(outcomes)
        return outcomes

    def pending(self, ledger: DataFrame, limit: int | None, done: DataFrame | None = None) -> DataFrame:
        t = self.tables
        if done is not None:
            ledger = ledger.join(done, KEY, "left_anti")
        return L.pending_days(self.spark, ledger, t.sensor_nodes, t.timezones, self.as_of, limit, self.complete_at)

    def export_pending(self, limit: int | None = EXPORT_LIMIT, done: DataFrame | None = None, rounds: int = 1) -> DataFrame:
        """Claim the next pending days (recorded first), publish them, record the outcomes.

        Days listed in ``done`` are passed over. A batch that a stopped run left in the same
        ``work`` folder is finished before anything new is claimed.

        With ``rounds``, the days of so many successive runs, each of ``limit`` days, are claimed and written together
        and then recorded run by run. As the runs have no day in common, this gives what one after the other would.
        """
        newest = max(self._batches("claims"), default=0)
        if newest and newest not in self._batches("recorded"):
            self._finish(newest)
        taken = self._persist(self.pending(self.ledger(), limit and limit * rounds, done).select(*KEY, "position"), "taken")
        if taken.isEmpty():
            return self.spark.createDataFrame([], BATCH_TABLES["outcomes"])
        last = self.batch_rows("claims").agg(F.max("batch")).first()[0] or 0
        turn = F.floor((F.col("position") - 1) / F.lit(limit)) if limit else F.lit(0)
        self._store(newest + 1, "claims", taken.select(*KEY, (turn + last + 1).cast("int").alias("batch")))
        return self._finish(newest + 1)

    # -- claimed batches: what each step left is a table of its own, complete once it has its marker

    def _batches(self, step: str) -> dict[int, str]:
        """Where the batches that completed a step have its table, by their number from 1."""
        done = folders.glob_names(self.spark, f"{self.work}/batches/*/{step}-*/_SUCCESS")
        return {int(path.split("/")[-3]): path.removesuffix("/_SUCCESS") for path in done}

    def _store(self, batch: int, step: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.work}/batches/{batch:06d}/{step}-{uuid.uuid4().hex}")

    def batch_rows(self, step: str, *batches: int) -> DataFrame:
        """The tables of a step, of all batches or the given ones."""
        paths = [path for n, path in self._batches(step).items() if not batches or n in batches]
        schema = BATCH_TABLES[step]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _finish(self, batch: int) -> DataFrame:
        """Publish a claimed batch and record it, going on from the step that was reached; its outcomes.

        Files already written are recorded with the instant of their writing, so readings
        that came in since still make their days pending.
        """
        claims = self.batch_rows("claims", batch)
        if batch not in self._batches("outcomes"):
            self.update(claims, lambda rows: L.mark_queued(rows, claims, self.as_of))
            self._store(batch, "outcomes", self.write(claims).join(claims.groupBy(*KEY).agg(F.min("batch").alias("batch")), KEY))
        outcomes = self.batch_rows("outcomes", batch)
        first, last, written_on = outcomes.agg(F.min("batch"), F.max("batch"), F.min("written_on")).first()
        self.record(outcomes, written_on, "batch" if first < last else None)
        self._store(batch, "recorded", claims.limit(0))
        return outcomes


def outcome_columns(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(*OUTCOME_COLUMNS)


def succeeded(outcomes: DataFrame) -> int:
    """Number of location-days of a run that were published without error."""
    return outcomes.filter(~F.col("has_error")).count()


# ---------------------------------------------------------------- jobs (spark, root, ...)

def export_location_days(spark: SparkSession, root: str, days: DataFrame | None = None,
                         fmt: str = DEFAULT_FORMAT, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Publish the given location-days (default: every ledger location-day)."""
    pub = Publisher(spark, SourceTables(spark, root), fmt=fmt, root=out, as_of=as_of)
    wanted = days if days is not None else pub.ledger().select(*KEY)
    return outcome_columns(pub.export(wanted))


def export_pending(spark: SparkSession, root: str, limit: int = EXPORT_LIMIT, fmt: str = DEFAULT_FORMAT,
                   out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Scheduled run: publish the next ``limit`` pending location-days."""
    pub = Publisher(spark, SourceTables(spark, root), fmt=fmt, root=out, as_of=as_of)
    return outcome_columns(pub.export_pending(limit))


def export_all(spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT, out: str | None = None,
               as_of=AS_OF) -> DataFrame:
    """Full rebuild: reset the ledger from all readings, then publish every complete day."""
    t = SourceTables(spark, root)
    pub = Publisher(spark, t, fmt=fmt, root=out, as_of=as_of)
    days = R.location_days(spark, t)
    pub.commit(L.reset_ledger(pub.ledger(), days))
    outcomes = pub.export_pending(limit=None)
    return outcome_columns(outcomes.filter(F.col("has_error") | (F.col("records") > 0)))


def export_outdated(spark: SparkSession, root: str, version: int = CURRENT_VERSION, limit: int | None = None,
                    fmt: str = DEFAULT_FORMAT, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Rewrite the files of exported location-days written in an older format version."""
    pub = Publisher(spark, SourceTables(spark, root), fmt=fmt, root=out, as_of=as_of)
    selected = L.outdated_days(pub.ledger(), version, limit).select(*KEY)
    return outcome_columns(pub.export(selected))


def drain_export_backlog(spark: SparkSession, root: str, limit: int = EXPORT_LIMIT, fmt: str = DEFAULT_FORMAT,
                         out: str | None = None, work: str | None = None, as_of=AS_OF) -> DataFrame:
    """Repeat limited runs until nothing is pending; ``batch`` is each day's 1-based round.

    A day is published in one round only, also if its data changed after ``as_of`` and it
    therefore stays pending for later runs. A restart with the same ``work`` folder finishes
    the round that was cut off and goes on from there, with the result of an unbroken run.

    Many rounds are written by one job, as the time for each does not depend on its size. The ledger still gets a
    version after every round.
    """
    pub = Publisher(spark, SourceTables(spark, root), fmt=fmt, root=out, work=work, as_of=as_of)
    while not pub.export_pending(limit, pub.batch_rows("claims"), max(1, DAYS_TOGETHER // limit)).isEmpty():
        pass
    return pub.batch_rows("outcomes").select(*KEY, "batch", "key", "records", "has_error")


def late_days(spark: SparkSession, t, ledger: DataFrame) -> DataFrame:
    """Exported location-days with readings that arrived after the export."""
    dim = R.dimension_from(spark, t).select("sensors_id", "sensor_nodes_id", "tz")
    located = R.located_readings(t.measurements.select("sensors_id", "datetime", "added_on"), dim)
    exported = ledger.filter(F.col("exported_on").isNotNull()).select(*KEY, "exported_on")
    return (
        R.join_dimension(located, exported, KEY)
        .groupBy(*KEY)
        .agg(F.count_if(F.col("added_on") > F.col("exported_on")).alias("late_rows"),
             F.count(F.lit(1)).alias("records"))
        .filter(F.col("late_rows") > 0)
    )


def late_data_reexport(spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT, out: str | None = None,
                       as_of=AS_OF) -> DataFrame:
    """Mark late-touched exported days modified and rewrite only their files; the report."""
    t = SourceTables(spark, root)
    pub = Publisher(spark, t, fmt=fmt, root=out, as_of=as_of)
    report = pub._persist(late_days(spark, t, pub.ledger()), "late")
    pub.update(report, lambda rows: L.mark_modified(rows, report, as_of))
    pub.export(report.select(*KEY))
    return report.select(*KEY, "late_rows", "records")


def location_day_file_bytes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bytes of every location-day file written in each published format."""
    t = SourceTables(spark, root)
    target = (out or new_run_dir(spark, "file_bytes")).rstrip("/")
    pub = Publisher(spark, t, root=f"{target}/files", work=f"{target}/work")
    # One scan and one shuffle write every format of each day.
    return pub.write_files(fmt=FORMATS).select(*KEY, "format", "key", "records", "bytes")


def location_day_file_digest(spark: SparkSession, root: str, previous=AS_OF - dt.timedelta(days=6, hours=12),
                             out: str | None = None) -> DataFrame:
    """Which site-day files a publication of all readings changes against one made at ``previous``.

    The digests of both publications are kept under ``out``, which must be a new folder, for later comparisons.
    """
    t = SourceTables(spark, root)
    target = (out or new_run_dir(spark, "digests")).rstrip("/")
    dimension = R.dimension_from(spark, t)

    def publication(name: str, readings: DataFrame) -> DataFrame:
        digests = day_digests(R.export_projection(R.located_readings(readings, dimension)))
        digests.write.parquet(f"{target}/{name}")
        return spark.read.schema(digests.schema).parquet(f"{target}/{name}")

    earlier = publication("earlier", t.measurements.filter(F.col("added_on") <= lt.instant_lit(previous)))
    return changed_files(earlier, publication("later", t.measurements))


def export_parquet_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish every site-day as Parquet and list the columns that each file stores."""
    t = SourceTables(spark, root)
    target = (out or new_run_dir(spark, "parquet")).rstrip("/")
    pub = Publisher(spark, t, root=f"{target}/files", work=f"{target}/work")
    manifest = pub.write_files(fmt="parquet", key_root=pub.root)
    return stored_columns(manifest.select(*KEY, F.col("key").alias("path"))).drop("path")
