"""Storage and ledger maintenance jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.defaults import AS_OF, DEFAULT_FORMAT, DEFAULT_ROOT
from airledger.plans.access import CSV_OPTIONS
from airledger.operators import ledger as L
from airledger.operators import records, storage
from airledger.session import new_run_dir
from airledger.sources.tables import SourceTables

MOVE_LIMIT = 2
CHECK_LIMIT = 10
TOP_DAYS = 10


def move_candidates(spark: SparkSession, root: str, day=None, node=None, limit: int = MOVE_LIMIT) -> DataFrame:
    """Ledger files still in the legacy layout that can be moved, first ``limit``."""
    t = SourceTables(spark, root)
    return storage.positioned(storage.move_candidates(t.export_logs, t.sensor_nodes, day, node), limit, "key")


def check_candidates(spark: SparkSession, root: str, day=None, node=None, limit: int = CHECK_LIMIT,
                     as_of=AS_OF) -> DataFrame:
    """Ledger files due for an existence and permission check, first ``limit``."""
    t = SourceTables(spark, root)
    return storage.positioned(storage.check_candidates(t.export_logs, as_of, day, node), limit, "key")


def check_backlog(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Files awaiting an audit per day, busiest first."""
    return storage.check_backlog(SourceTables(spark, root).export_logs, as_of).orderBy(
        F.desc("files"), "day")


def move_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Legacy-layout files still to move per day."""
    return storage.move_backlog(SourceTables(spark, root).export_logs)


def backlog_day_limits(spark: SparkSession, root: str, as_of=AS_OF, k: int = TOP_DAYS,
                       kind: str = "check") -> DataFrame:
    """Top-k busiest backlog days, running totals and per-run limits."""
    ledger = SourceTables(spark, root).export_logs
    if kind == "check":
        counts = storage.check_backlog(ledger, as_of)
    elif kind == "move":
        counts = storage.move_backlog(ledger)
    else:
        raise ValueError(f"kind must be 'check' or 'move', not {kind!r}")
    return storage.backlog_day_limits(counts, k)


def audit_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger key classified as ok, not_public or missing."""
    t = SourceTables(spark, root)
    return storage.audit_files(t.export_logs, t.archive_objects)


def storage_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Object count, total and mean KB per top-level prefix and overall."""
    return storage.storage_footprint(SourceTables(spark, root).archive_objects)


def backup_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The dump-file catalogue, written as CSV with a header to the new folder ``out`` and read
    back from there."""
    t = SourceTables(spark, root)
    target = out or new_run_dir(spark, "backup_catalog")
    catalog = storage.backup_catalog(t.archive_objects)
    catalog.write.options(**CSV_OPTIONS).csv(target)
    return spark.read.schema(catalog.schema).options(**CSV_OPTIONS).csv(target)


def bytes_per_record(spark: SparkSession, root: str) -> DataFrame:
    """Linear fit of file size on record count per format."""
    t = SourceTables(spark, root)
    return storage.bytes_per_record(t.export_logs, t.archive_objects)


def legacy_files_to_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Legacy-layout listed files matched to their ledger rows."""
    t = SourceTables(spark, root)
    return storage.legacy_files_to_ledger(t.archive_objects, t.export_logs)


def parse_archive_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Kind, node, day and layout of every listed key."""
    return storage.parse_archive_file_names(SourceTables(spark, root).archive_objects)


def leftover_files(spark: SparkSession, root: str) -> DataFrame:
    """Archive files that no ledger row points to, and which of them another file replaces."""
    t = SourceTables(spark, root)
    return storage.leftover_files(t.archive_objects, t.export_logs)


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bucket and object key of every ledger key."""
    return storage.normalize_keys(SourceTables(spark, root).export_logs)


def current_archive_keys(spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT,
                         key_root: str = DEFAULT_ROOT) -> DataFrame:
    """Current-layout key of every ledger location-day."""
    return storage.current_archive_keys(SourceTables(spark, root).export_logs, fmt, key_root)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run summary over the manifest the ledger records."""
    return storage.run_summary(storage.ledger_manifest(SourceTables(spark, root).export_logs))


def archive_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per exported location-day: ledger records, current records, storage status, staleness."""
    t = SourceTables(spark, root)
    exported = t.export_logs.filter(F.col("exported_on").isNotNull())
    sizes = records.location_days(spark, t).select(*L.KEY, F.col("records").alias("current_records"))
    listed = storage.classify_keys(
        exported.filter(F.col("key").isNotNull() & (F.col("key") != storage.EMPTY_DAY_KEY)).select(*L.KEY, "key"),
        t.archive_objects,
    ).select(*L.KEY, F.col("status").alias("object_status"))
    out = exported.join(sizes, L.KEY, "left").join(listed, L.KEY, "left")
    current = F.coalesce(F.col("current_records"), F.lit(0)).cast("long")
    return out.select(
        *L.KEY,
        F.col("records").alias("ledger_records"),
        current.alias("current_records"),
        F.coalesce(F.col("object_status"), F.lit("none")).alias("object_status"),
        ((current != F.coalesce(F.col("records"), F.lit(0)))
         | F.coalesce(F.col("modified_on") > F.col("exported_on"), F.lit(False))).alias("stale"),
    )


def daily_publication_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per ledger day: tracked, exported, failed, pending and exported records."""
    t = SourceTables(spark, root)
    pending = L.pending_rows(spark, t.export_logs, t.sensor_nodes, t.timezones, as_of).select(
        *L.KEY, F.lit(True).alias("_pending"))
    rows = t.export_logs.join(pending, L.KEY, "left")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count("exported_on").alias("exported"),
        F.count_if(F.col("has_error")).alias("failed"),
        F.count("_pending").alias("pending"),
        F.coalesce(F.sum(F.when(F.col("exported_on").isNotNull(), F.col("records"))), F.lit(0)).cast("long")
        .alias("records"),
    )
