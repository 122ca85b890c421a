"""Reconciling the ledger with the archive's storage listing.

The listing (``key, size, last_modified, grants``) is a table like any other: a bucket
inventory, or ``sources.listing.list_files`` over a file system. Every check here is a join
of ledger keys to listed keys, so it scales with both tables and never lists keys one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.defaults import DEFAULT_BUCKET
from airledger.functions import keys as K
from airledger.functions import localtime as lt
from airledger.functions import metadata as md
from airledger.functions.ranking import with_position

KEY = ["sensor_nodes_id", "day"]
ORDER = ["day", "sensor_nodes_id"]
ALL_USERS = "group/AllUsers"
EMPTY_DAY_KEY = "s3://None/None"

# Backup dumps: the v1 name carries whole days, the v0 name full stamps.
DUMP_V1_NAME = r"/measurements_v1_(\d{8})00_\d{8}00\.csv"
DUMP_V0_NAME = r"^testing/measurements_v0_(\d{8})\d{6}_\d{14}\.csv"


def _restrict(rows: DataFrame, day=None, node=None) -> DataFrame:
    if day is not None:
        rows = rows.filter(F.col("day") == F.lit(lt.as_date(day)))
    if node is not None:
        rows = rows.filter(F.col("sensor_nodes_id") == F.lit(node))
    return rows


def _limit(limit: int | None) -> int | None:
    """A negative limit means no limit."""
    return None if limit is None or limit < 0 else limit


def is_legacy_key(key) -> object:
    """The key still names the country-based layout ('/country' in any case)."""
    return key.rlike("(?i)/country")


def move_candidates(ledger: DataFrame, sensor_nodes: DataFrame, day=None, node=None) -> DataFrame:
    """Exported, non-empty, error-free ledger files still in the legacy country layout."""
    rows = ledger.join(sensor_nodes.select("sensor_nodes_id"), "sensor_nodes_id", "left_semi").filter(
        F.col("key").isNotNull()
        & is_legacy_key(F.col("key"))
        & F.col("exported_on").isNotNull()
        & (F.col("records") > 0)
        & md.field(F.col("metadata"), "error").isNull()
    )
    return _restrict(rows, day, node)


def check_due(as_of):
    """Not yet checked, or last checked before 00:00 UTC of the day before ``as_of``'s date."""
    cutoff = F.date_sub(F.to_date(lt.instant_lit(as_of)), 1).cast("timestamp")
    return F.col("checked_on").isNull() | (F.col("checked_on") < cutoff)


def check_candidates(ledger: DataFrame, as_of, day=None, node=None) -> DataFrame:
    """Exported, non-empty files due for an existence and permission check.

    Naming a node checks its files regardless of errors and recent checks.
    """
    rows = ledger.filter(F.col("exported_on").isNotNull() & (F.col("records") > 0) & F.col("key").isNotNull())
    if node is None:
        rows = rows.filter(~F.coalesce(F.col("has_error"), F.lit(False)) & check_due(as_of))
    return _restrict(rows, day, node)


def positioned(rows: DataFrame, limit: int | None, *cols: str) -> DataFrame:
    return with_position(rows.select(*KEY, *cols), ORDER, _limit(limit)).select(*KEY, *cols, "position")


def audit_object_key(key):
    """The bucket-relative key an audit looks up: default bucket stripped, extension completed."""
    return K.with_extension(F.regexp_replace(key, f"^s3://{DEFAULT_BUCKET}/", ""), "csv.gz")


def public_read(grants):
    """The first all-users grant is exactly READ."""
    first = F.try_element_at(F.filter(grants, lambda g: g["uri"] == F.lit(ALL_USERS)), F.lit(1))
    return F.coalesce(first["permission"] == F.lit("READ"), F.lit(False))


def classify_keys(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Adds ``object_key``, ``status`` ('ok', 'not_public', 'missing') and listed ``size``."""
    listed = listing.select(F.col("key").alias("_listed"), F.col("size").alias("size"),
                            public_read(F.col("grants")).alias("_public"))
    with_obj = rows.withColumn("object_key", audit_object_key(F.col("key")))
    joined = with_obj.join(listed, (F.col("object_key") == F.col("_listed"))
                           & ~F.col("object_key").startswith("s3://"), "left")
    status = (F.when(F.col("_listed").isNull(), "missing")
              .when(~F.col("_public"), "not_public").otherwise("ok"))
    return joined.withColumn("status", status).drop("_listed", "_public")


def audit_files(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Every ledger file key classified against the listing."""
    rows = ledger.filter(F.col("key").isNotNull() & (F.col("key") != EMPTY_DAY_KEY)).select(*KEY, "key")
    return classify_keys(rows, listing).select(*KEY, "object_key", "status", "size")


def check_backlog(ledger: DataFrame, as_of) -> DataFrame:
    """Files awaiting an audit per day."""
    return check_candidates(ledger, as_of).groupBy("day").agg(F.count(F.lit(1)).alias("files"))


def move_backlog(ledger: DataFrame) -> DataFrame:
    """Legacy-layout files per day; the key falls back to the metadata's legacy 'Key'."""
    effective = F.coalesce(F.col("key"), md.field(F.col("metadata"), "Key"))
    return ledger.filter(is_legacy_key(effective)).groupBy("day").agg(F.count(F.lit(1)).alias("files"))


def backlog_day_limits(counts: DataFrame, k: int) -> DataFrame:
    """Top-k busiest days with running totals and the limit handed to each dispatched run."""
    top = with_position(counts, [F.desc("files"), F.asc("day")], k)
    # At most k rows reach this window.
    running = F.sum("files").over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    return top.withColumn("running_total", running).select(
        "day", "files", "position", "running_total", (F.col("running_total") + 1000).alias("day_limit"))


def storage_footprint(listing: DataFrame) -> DataFrame:
    """Objects, total and mean KB per top-level prefix, plus a '*' row for all keys."""
    prefixed = listing.select(F.regexp_extract("key", r"^([^/]*/)", 1).alias("prefix"), "size")
    agg = prefixed.rollup("prefix").agg(
        F.count(F.lit(1)).alias("objects"),
        (F.sum("size") / 1024.0).alias("total_kb"),
        F.grouping("prefix").alias("_all"),
    )
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("*")).otherwise(F.col("prefix")).alias("prefix"),
        "objects",
        "total_kb",
        (F.col("total_kb") / F.col("objects")).alias("mean_kb"),
    )


def backup_catalog(listing: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Daily dump files: day, upload time, full path and size in KB."""
    v1 = F.regexp_extract("key", DUMP_V1_NAME, 1)
    v0 = F.regexp_extract("key", DUMP_V0_NAME, 1)
    digits = F.when(F.col("key").rlike(DUMP_V1_NAME), v1).when(F.col("key").rlike(DUMP_V0_NAME), v0)
    return (
        listing.withColumn("day", K.parse_yyyymmdd(digits))
        .filter(F.col("day").isNotNull())
        .select(
            "day",
            F.col("last_modified").alias("added"),
            F.concat(F.lit(f"s3://{bucket}/"), F.col("key")).alias("path"),
            (F.col("size") / 1024.0).alias("size_kb"),
        )
    )


def file_format(key):
    return (F.when(key.endswith(".csv.gz"), "csv.gz").when(key.endswith(".csv"), "csv")
            .when(key.endswith(".parquet"), "parquet"))


def bytes_per_record(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Least-squares fit of listed file size on ledger record count, per format."""
    rows = ledger.filter(F.col("records") > 0).select(
        "records", F.regexp_replace("key", f"^s3://{DEFAULT_BUCKET}/", "").alias("object_key"))
    listed = listing.filter(F.col("key").startswith("records/")).select(
        F.col("key").alias("object_key"), "size")
    pairs = rows.join(listed, "object_key").withColumn("format", file_format(F.col("object_key")))
    return (
        pairs.filter(F.col("format").isNotNull())
        .groupBy("format")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.regr_slope("size", "records").alias("slope"),
            F.regr_intercept("size", "records").alias("intercept"),
        )
        .filter(F.col("files") >= 2)
    )


def legacy_files_to_ledger(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Legacy-layout files matched to their ledger rows by the node and day in their name."""
    legacy = listing.filter(F.col("key").rlike(K.LEGACY_LAYOUT)).select(
        "key", K.file_node(F.col("key")).alias("sensor_nodes_id"), K.file_day(F.col("key")).alias("day")
    ).filter(F.col("sensor_nodes_id").isNotNull() & F.col("day").isNotNull())
    ledger_keys = ledger.select(*KEY, F.col("key").alias("ledger_key"))
    return legacy.join(ledger_keys, KEY).select(
        "key", "sensor_nodes_id", "day",
        F.coalesce(K.key_object(F.col("ledger_key")) == F.col("key"), F.lit(False)).alias("in_ledger_key"),
    )


def parse_archive_file_names(listing: DataFrame) -> DataFrame:
    """Kind, node, day and layout of every listed key."""
    is_location = F.col("key").rlike(K.LOCATION_FILE)
    v1 = F.regexp_extract("key", K.DUMP_V1, 1)
    v0 = F.regexp_extract("key", K.DUMP_V0, 1)
    kind = (F.when(is_location, "location_day")
            .when(F.col("key").rlike(K.DUMP_V1) | F.col("key").rlike(K.DUMP_V0), "dump").otherwise("other"))
    digits = (F.when(is_location, F.regexp_extract("key", K.LOCATION_FILE, 2))
              .when(F.col("key").rlike(K.DUMP_V1), v1).when(F.col("key").rlike(K.DUMP_V0), v0))
    layout = (F.when(F.col("key").rlike(K.CURRENT_LAYOUT), "current")
              .when(F.col("key").rlike(K.LEGACY_LAYOUT), "legacy"))
    return listing.select(
        "key",
        kind.alias("kind"),
        F.when(is_location, K.file_node(F.col("key"))).alias("node"),
        K.parse_yyyymmdd(digits).alias("day"),
        layout.alias("layout"),
    )


def leftover_files(listing: DataFrame, ledger: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Listed location-day files that no ledger row points to, and whether each can be spared. Nothing is deleted.

    ``status`` is 'superseded' if the ledger's own file for that site and day is listed and not
    empty, 'unknown' if the ledger has no such day, else 'unlinked': it may be the day's only copy.
    """
    pointer = F.coalesce(F.col("key"), md.field(F.col("metadata"), "Key"))
    pointed = ledger.select(*KEY, F.when(K.key_bucket(pointer, bucket) == bucket, K.with_extension(K.key_object(pointer))).alias("object_key"))
    filled = listing.filter("size > 0").select(F.col("key").alias("object_key"), F.lit(True).alias("filled")).distinct()
    days = pointed.join(filled, "object_key", "left").groupBy(*KEY).agg(F.coalesce(F.max("filled"), F.lit(False)).alias("replaced"))
    named = listing.select("key", "size", K.file_node(F.col("key")).alias("sensor_nodes_id"), K.file_day(F.col("key")).alias("day"))
    unlinked = named.filter(F.col("key").rlike(K.LOCATION_FILE)).join(
        pointed.select(F.col("object_key").alias("key")), "key", "left_anti")
    status = F.when(F.col("replaced").isNull(), "unknown").when(F.col("replaced"), "superseded").otherwise("unlinked")
    return unlinked.join(days, KEY, "left").select("key", *KEY, "size", status.alias("status"))


def normalize_keys(ledger: DataFrame, default_bucket: str = DEFAULT_BUCKET, extension: str = "csv.gz") -> DataFrame:
    """Bucket and object key of each ledger key, bucket defaulted and extension completed."""
    rows = ledger.filter(F.col("key").isNotNull())
    return rows.select(
        *KEY,
        K.key_bucket(F.col("key"), default_bucket).alias("bucket"),
        K.with_extension(K.key_object(F.col("key")), extension).alias("object_key"),
    )


def current_archive_keys(ledger: DataFrame, fmt: str, root: str) -> DataFrame:
    """The current-layout key of every ledger location-day, and whether the ledger has it."""
    K.check_format(fmt)
    key = K.archive_key(F.col("sensor_nodes_id"), F.col("day"), fmt, root)
    return ledger.select(*KEY, key.alias("new"), F.col("key").alias("old")).select(
        *KEY, F.col("new").alias("key"), F.coalesce(F.col("old") == F.col("new"), F.lit(False)).alias("moved"))


def run_summary(manifest: DataFrame) -> DataFrame:
    """Attempted, succeeded, success percentage and ms per successful file of a run.

    ``manifest`` has one row per attempted location-day with ``success`` and ``msec``.
    """
    return manifest.agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("success")).alias("succeeded"),
        F.sum(F.when(F.col("success"), F.col("msec"))).alias("_ms"),
    ).select(
        "attempted",
        "succeeded",
        F.bround(F.try_divide(100.0 * F.col("succeeded"), F.col("attempted")), 2).alias("success_pct"),
        F.try_divide(F.col("_ms").cast("double"), F.col("succeeded")).alias("ms_per_file"),
    )


def ledger_manifest(ledger: DataFrame) -> DataFrame:
    """A run manifest read from the ledger: exported rows, their success and export time."""
    return ledger.filter(F.col("exported_on").isNotNull()).select(
        *KEY,
        (~F.coalesce(F.col("has_error"), F.lit(False))).alias("success"),
        md.field(F.col("metadata"), "msec").cast("double").alias("msec"),
    )
