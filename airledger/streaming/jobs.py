"""Structured Streaming jobs that keep the archive, the ledger and the rollups current.

Readings arrive as a stream (any streaming DataFrame with the ``measurements`` columns).
Every micro-batch goes through ``foreachBatch``:

1. its rows are landed in ``{work}/landed/epoch=N``, written to a hidden attempt folder and
   renamed into place; an epoch replayed after a restart finds its folder and lands nothing
   again, so input is neither lost nor counted twice;
2. the location-days it touches are marked modified in a ledger update, stamped with
   the batch's processing instant, which is later than any earlier export, so a late
   reading always reopens its day; no watermark is used and no row is dropped;
3. the publish step (``stream_export``) rewrites every pending day whole from the landed
   readings, counting days complete by the data clock (the latest arrival seen, capped at
   the caller's ``as_of``).

Days that complete without new input are published by the next batch or by a scheduled
``export_pending`` run; ``finish`` does that last run once the stream is drained. The
hourly rollup recomputes only the hours a batch touched, and the access report keeps its
frequency table with Spark's own stateful aggregation.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.defaults import AS_OF, DEFAULT_FORMAT
from airledger.functions import localtime as lt
from airledger.operators import access_logs as A
from airledger.operators import ledger as L
from airledger.operators import records as R
from airledger.operators import rollup
from airledger.plans.export import Publisher
from airledger.session import utc_session
from airledger.sinks import folders
from airledger.sinks.ledger_store import LedgerStore
from airledger.sources.tables import SCHEMAS, SourceTables


def wall_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class LandedTables:
    """Source tables with ``measurements`` replaced by the readings landed so far."""

    def __init__(self, tables: SourceTables, work: str):
        self._tables = tables
        self._landed = f"{work.rstrip('/')}/landed"

    @property
    def landed_path(self) -> str:
        return self._landed

    def land(self, batch: DataFrame, epoch: int) -> bool:
        """Land one epoch's rows; False when that epoch was landed before."""
        cols = SCHEMAS["measurements"].fieldNames()
        return folders.write_once(self._tables.spark, lambda path: batch.select(*cols).write.parquet(path),
                                  f"{self._landed}/epoch={epoch}")

    def __getattr__(self, name: str):
        if name == "measurements":
            spark = self._tables.spark
            return spark.read.schema(SCHEMAS["measurements"]).option("basePath", self._landed).parquet(
                f"{self._landed}/epoch=*").select(*SCHEMAS["measurements"].fieldNames())
        return getattr(self._tables, name)


class ArrivalHandler:
    """The per-batch work shared by the streaming jobs."""

    def __init__(self, spark: SparkSession, tables: SourceTables, work: str, fmt: str = DEFAULT_FORMAT,
                 out: str | None = None, as_of=AS_OF, publish: bool = True,
                 clock: Callable[[], dt.datetime] = wall_clock):
        self.spark = spark
        self.work = work.rstrip("/")
        self.tables = LandedTables(tables, self.work)
        self.fmt = fmt
        self.out = out
        self.as_of = lt.as_instant(as_of)
        self.publish = publish
        self.clock = clock
        self.store = LedgerStore(spark, f"{self.work}/ledger")

    def publisher(self, stamp: dt.datetime, complete_at: dt.datetime) -> Publisher:
        return Publisher(self.spark, self.tables, fmt=self.fmt, root=self.out, work=self.work,
                         as_of=stamp, complete_at=complete_at)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        stamp = self.clock()
        self.tables.land(batch, epoch)
        landed = self.spark.read.schema(SCHEMAS["measurements"]).parquet(f"{self.tables.landed_path}/epoch={epoch}")
        latest = landed.agg(F.max("added_on").alias("m")).first()["m"]
        if latest is None:
            return
        dim = R.dimension_from(self.spark, self.tables).select("sensors_id", "sensor_nodes_id", "tz")
        days = R.located_readings(landed.select("sensors_id", "datetime"), dim).select(*L.KEY).distinct()
        # Stored, not cached: Spark keeps all shuffle partitions of a cached table, and the ledger would get a file from each.
        stored = f"{self.work}/touched/{uuid.uuid4().hex}"
        days.write.parquet(stored)
        touched = self.spark.read.schema(days.schema).parquet(stored)
        self.store.update(self.tables.export_logs, touched, lambda rows: L.mark_modified(rows, touched, stamp))
        if self.publish:
            self.publisher(stamp, min(lt.as_instant(latest), self.as_of)).export_pending(limit=None)

    def finish(self) -> DataFrame:
        """A last publishing run at ``as_of`` for days that completed without new input."""
        stamp = self.clock()
        self.publisher(stamp, self.as_of).export_pending(limit=None)
        return self.store.current(self.tables.export_logs)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_export(spark: SparkSession, readings: DataFrame, tables: SourceTables, work: str,
                  fmt: str = DEFAULT_FORMAT, out: str | None = None, as_of=AS_OF,
                  trigger: dict | None = None, clock: Callable[[], dt.datetime] = wall_clock
                  ) -> tuple[StreamingQuery, ArrivalHandler]:
    """Start publishing from a reading stream; returns the query and its handler."""
    utc_session(spark)
    handler = ArrivalHandler(spark, tables, work, fmt, out, as_of, publish=True, clock=clock)
    return _start(readings, handler, f"{work.rstrip('/')}/checkpoint", trigger), handler


def stream_mark_modified(spark: SparkSession, readings: DataFrame, tables: SourceTables, work: str,
                         trigger: dict | None = None, clock: Callable[[], dt.datetime] = wall_clock
                         ) -> tuple[StreamingQuery, ArrivalHandler]:
    """Start keeping ledger modification times current from a reading stream."""
    utc_session(spark)
    handler = ArrivalHandler(spark, tables, work, publish=False, clock=clock)
    return _start(readings, handler, f"{work.rstrip('/')}/checkpoint", trigger), handler


class RollupHandler:
    """Per batch: land the rows, then recompute only the hours they touch."""

    def __init__(self, spark: SparkSession, tables: SourceTables, work: str, table: str):
        self.spark = spark
        self.tables = LandedTables(tables, work)
        self.table = table

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.tables.land(batch, epoch)
        landed = self.spark.read.parquet(f"{self.tables.landed_path}/epoch={epoch}")
        hours = landed.select(rollup.hour_ending(F.col("datetime")).alias("hour")).distinct().persist()
        bounds = hours.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
        if bounds["lo"] is None:
            hours.unpersist()
            return
        readings = self.tables.measurements.filter(
            (F.col("datetime") > lt.instant_lit(bounds["lo"] - dt.timedelta(hours=1)))
            & (F.col("datetime") <= lt.instant_lit(bounds["hi"])))
        # Few hours, however many readings: without the hint, all readings are shuffled by hour first.
        readings = readings.join(F.broadcast(hours), rollup.hour_ending(F.col("datetime")) == hours.hour, "left_semi")
        rollup.replace_hours(self.spark, rollup.hourly_rollup(readings), hours, self.table)
        hours.unpersist()


def stream_hourly_rollup(spark: SparkSession, readings: DataFrame, tables: SourceTables, work: str,
                         table: str, trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining the hourly rollup table from a reading stream."""
    utc_session(spark)
    return _start(readings, RollupHandler(spark, tables, work, table), f"{work.rstrip('/')}/checkpoint", trigger)


def stream_access_report(spark: SparkSession, lines: DataFrame, work: str,
                         trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two queries: parsed request rows appended to ``{work}/requests``, and the
    frequency table kept by a stateful aggregation, each epoch's full table written once to
    ``{work}/counts/epoch=N`` (read the newest with ``read_access_counts``)."""
    utc_session(spark)
    base = work.rstrip("/")
    requests = A.parse_access_log(lines).select(*A.FIELDS, "log", "line_no")
    trig = trigger or {"availableNow": True}
    append = (requests.writeStream.format("parquet").option("path", f"{base}/requests")
              .option("checkpointLocation", f"{base}/checkpoint-requests").trigger(**trig).start())

    def write_counts(batch: DataFrame, epoch: int) -> None:
        folders.write_once(spark, lambda path: batch.write.parquet(path), f"{base}/counts/epoch={epoch:09d}")

    counts = (A.access_counts(requests).writeStream.outputMode("complete").foreachBatch(write_counts)
              .option("checkpointLocation", f"{base}/checkpoint-counts").trigger(**trig).start())
    return append, counts


def read_access_counts(spark: SparkSession, work: str) -> DataFrame:
    """The frequency table of the newest epoch written by ``stream_access_report``."""
    epochs = sorted(folders.glob_names(spark, f"{work.rstrip('/')}/counts/epoch=*"))
    if not epochs:
        return spark.createDataFrame([], "field string, value string, n bigint")
    return spark.read.parquet(epochs[-1]).select("field", "value", "n")


def published_days(ledger: DataFrame, since: dt.datetime) -> DataFrame:
    """Location-days with records exported at or after ``since``."""
    return ledger.filter((F.col("exported_on") >= lt.instant_lit(since)) & (F.col("records") > 0)).select(
        *L.KEY, "key", "records")
