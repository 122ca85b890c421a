"""Ledger jobs over a folder of source tables: selections, health figures and transitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.defaults import AS_OF, CURRENT_VERSION, EXPORT_LIMIT
from airledger.functions import localtime as lt
from airledger.operators import ledger as L
from airledger.operators import records
from airledger.sources.tables import SourceTables

# Default window of arrivals for the ingest hook: the week before AS_OF.
SINCE = AS_OF - dt.timedelta(days=7)


def pending_days(spark: SparkSession, root: str, as_of=AS_OF, limit: int | None = None) -> DataFrame:
    """Location-days due for export at ``as_of``, in the order runs take them."""
    t = SourceTables(spark, root)
    return L.pending_days(spark, t.export_logs, t.sensor_nodes, t.timezones, as_of, limit)


def outdated_days(spark: SparkSession, root: str, version: int = CURRENT_VERSION,
                  limit: int | None = None) -> DataFrame:
    """Exported location-days written in an older format version."""
    return L.outdated_days(SourceTables(spark, root).export_logs, version, limit)


def ledger_progress(spark: SparkSession, root: str) -> DataFrame:
    """Tracked, exported and failed location-days."""
    return L.ledger_progress(SourceTables(spark, root).export_logs)


def reset_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger repopulated from all readings with export marks cleared."""
    t = SourceTables(spark, root)
    return L.reset_ledger(t.export_logs, records.location_days(spark, t))


def touched_days(spark: SparkSession, t, since, as_of) -> DataFrame:
    """Location-days of readings that arrived in (since, as_of]."""
    arrived = t.measurements.filter(
        (F.col("added_on") > lt.instant_lit(since)) & (F.col("added_on") <= lt.instant_lit(as_of))
    )
    return records.location_days(spark, t, arrived).select("sensor_nodes_id", "day")


def mark_modified(spark: SparkSession, root: str, since=SINCE, as_of=AS_OF) -> DataFrame:
    """The ledger after readings that arrived in (since, as_of] made their days dirty."""
    t = SourceTables(spark, root)
    return L.mark_modified(t.export_logs, touched_days(spark, t, since, as_of), as_of)


def mark_queued(spark: SparkSession, root: str, as_of=AS_OF, limit: int = EXPORT_LIMIT) -> DataFrame:
    """The ledger after the next ``limit`` pending location-days were claimed."""
    t = SourceTables(spark, root)
    taken = L.pending_days(spark, t.export_logs, t.sensor_nodes, t.timezones, as_of, limit)
    return L.mark_queued(t.export_logs, taken, as_of)
