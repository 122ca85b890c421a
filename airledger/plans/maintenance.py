"""Archive maintenance jobs: migrating the legacy layout and auditing published files.

Both follow the same shape: candidates from the ledger, a plan DataFrame (which is also the
dry run), the work (copies on executors, or a join to the storage listing), outcomes, and
one ledger update written from the outcomes, never before them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.defaults import AS_OF, DEFAULT_BUCKET, DEFAULT_FORMAT
from airledger.functions import keys as K
from airledger.operators import ledger as L
from airledger.operators import rollup, storage
from airledger.plans.storage import CHECK_LIMIT, MOVE_LIMIT
from airledger.session import new_run_dir, utc_session
from airledger.sinks.copy import copy_files
from airledger.sinks.ledger_store import LedgerStore
from airledger.sources.tables import SourceTables

KEY = L.KEY


def move_plan(candidates: DataFrame, fmt: str = DEFAULT_FORMAT, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """``old_key`` and its current-layout ``new_key`` in the same bucket, per candidate."""
    K.check_format(fmt)
    bucket_col = K.key_bucket(F.col("key"), bucket)
    new_key = F.concat(F.lit("s3://"), bucket_col, F.lit("/"),
                       K.relative_key(F.col("sensor_nodes_id"), F.col("day"), fmt))
    return candidates.select(*KEY, F.col("key").alias("old_key"), new_key.alias("new_key"), "position")


def _source_object(old_key, fmt: str):
    obj = K.key_object(old_key)
    return F.when(obj.endswith("." + fmt), obj).otherwise(F.concat(obj, F.lit("." + fmt)))


def _in_bucket(key: Column, bucket: str) -> Column:
    """Whether a key is in the bucket; one without a bucket is."""
    return ~key.startswith("s3://") | key.startswith(f"s3://{bucket}/")


def moves_from_listing(plan: DataFrame, listing: DataFrame, fmt: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Outcome of each planned move judged from a listing of the default bucket.

    'moved' when the source (extension completed) or already the target is listed;
    keys of other buckets count as absent.
    """
    listed = listing.select(F.col("key").alias("_k"))
    src = plan.withColumn("_src", F.when(_in_bucket(F.col("old_key"), bucket), _source_object(F.col("old_key"), fmt)))
    src = src.withColumn("_dst", F.when(_in_bucket(F.col("new_key"), bucket), K.key_object(F.col("new_key"))))
    a = listed.withColumnRenamed("_k", "_src").withColumn("_src_found", F.lit(True))
    b = listed.withColumnRenamed("_k", "_dst").withColumn("_dst_found", F.lit(True))
    judged = src.join(a, "_src", "left").join(b, "_dst", "left")
    found = F.coalesce(F.col("_src_found"), F.lit(False)) | F.coalesce(F.col("_dst_found"), F.lit(False))
    return judged.select(*KEY, "old_key", "new_key", "position",
                         F.when(found, "moved").otherwise("NoSuchKey").alias("outcome"))


def moves_by_copy(plan: DataFrame, storage_root: str, fmt: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Copy each planned file under ``storage_root`` (the URI or mounted folder of ``bucket``).

    Files of other buckets are not there, so they count as absent, even if one has the same name.
    """
    own = _in_bucket(F.col("old_key"), bucket) & _in_bucket(F.col("new_key"), bucket)
    base = storage_root.rstrip("/")
    paths = plan.filter(own).select(
        *KEY, "old_key", "new_key", "position",
        F.concat(F.lit(base + "/"), _source_object(F.col("old_key"), fmt)).alias("old_path"),
        F.concat(F.lit(base + "/"), K.key_object(F.col("new_key"))).alias("new_path"),
    )
    columns = [*KEY, "old_key", "new_key", "position", "outcome"]
    absent = plan.filter(~own).withColumn("outcome", F.lit("NoSuchKey"))
    return copy_files(paths).select(columns).unionByName(absent.select(columns))


def record_moves(ledger: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    moved = outcomes.filter(F.col("outcome") == "moved")
    failed = outcomes.filter(F.col("outcome") != "moved").select(
        *KEY, F.col("outcome").alias("error"),
        F.when(F.col("outcome") == "NoSuchKey", F.lit("The specified key does not exist."))
        .otherwise(F.col("outcome")).alias("message"))
    return L.mark_move_error(L.mark_moved(ledger, moved, as_of), failed, as_of)


def migrate_layout(spark: SparkSession, root: str, day=None, node=None, limit: int = MOVE_LIMIT,
                   fmt: str = DEFAULT_FORMAT, bucket: str = DEFAULT_BUCKET, as_of=AS_OF,
                   storage_root: str | None = None, dry_run: bool = False,
                   work: str | None = None) -> DataFrame:
    """Move legacy-layout files to the current layout and record the moves in the ledger.

    With ``storage_root`` the files are copied there on executors; without it the outcome
    of each move is judged from the ``archive_objects`` listing. ``dry_run`` returns the
    plan without copying or touching the ledger.
    """
    utc_session(spark)
    t = SourceTables(spark, root)
    work = (work or new_run_dir(spark, "migrate")).rstrip("/")
    store = LedgerStore(spark, f"{work}/ledger")
    ledger = store.current(t.export_logs)
    candidates = storage.positioned(storage.move_candidates(ledger, t.sensor_nodes, day, node), limit, "key")
    plan = move_plan(candidates, fmt, bucket)
    if dry_run:
        return plan.withColumn("outcome", F.lit(None).cast("string")).drop("position")
    if storage_root:
        outcomes = moves_by_copy(plan, storage_root, fmt, bucket)
    else:
        outcomes = moves_from_listing(plan, t.archive_objects, fmt, bucket)
    path = f"{work}/moves/{uuid.uuid4().hex}"
    outcomes.write.parquet(path)
    outcomes = spark.read.parquet(path)
    store.update(t.export_logs, outcomes, lambda rows: record_moves(rows, outcomes, as_of))
    return outcomes.select(*KEY, "old_key", "new_key", "outcome")


def audit_archive(spark: SparkSession, root: str, day=None, node=None, limit: int = CHECK_LIMIT, as_of=AS_OF,
                  work: str | None = None) -> DataFrame:
    """Check candidate files against the listing, record the result, emit a repair list.

    ok and not_public: checked_on = as_of, has_error cleared. missing: has_error set and
    NoSuchKey merged into metadata. The not_public keys are written to ``{work}/repair/{run}``, one new
    folder per run.
    """
    utc_session(spark)
    t = SourceTables(spark, root)
    work = (work or new_run_dir(spark, "audit")).rstrip("/")
    store = LedgerStore(spark, f"{work}/ledger")
    ledger = store.current(t.export_logs)
    candidates = storage.positioned(storage.check_candidates(ledger, as_of, day, node), limit, "key")
    audited = storage.classify_keys(candidates, t.archive_objects).select(*KEY, "key", "object_key", "status")
    run = uuid.uuid4().hex
    audited.write.parquet(f"{work}/audit/{run}")
    audited = spark.read.parquet(f"{work}/audit/{run}")
    audited.filter(F.col("status") == "not_public").select("object_key").write.option(
        "header", True).csv(f"{work}/repair/{run}")
    found = audited.filter(F.col("status") != "missing")
    missing = audited.filter(F.col("status") == "missing")
    store.update(t.export_logs, audited,
                 lambda rows: L.mark_audit_missing(L.mark_checked(rows, found, as_of), missing, as_of))
    return audited.select(*KEY, "object_key", "status")


def hourly_rollup(spark: SparkSession, root: str, hours=None, table: str | None = None) -> DataFrame:
    """Refresh the hourly rollup (default: every hour) and return the table read back."""
    utc_session(spark)
    target = table or new_run_dir(spark, "rollup")
    rollup.refresh_hourly_rollup(spark, SourceTables(spark, root).measurements, target, hours)
    return rollup.read_rollup(spark, target)


def hourly_rollup_hours(spark: SparkSession, root: str, since="2024-04-14T12:00:00", as_of="2024-04-15T12:00:00",
                        table: str | None = None) -> DataFrame:
    """Refresh the hours that readings arriving in (since, as_of] belong to; the rows put into the rollup table."""
    utc_session(spark)
    work = new_run_dir(spark, "rollup")
    rollup.new_hours_rollup(SourceTables(spark, root).measurements, since, as_of).write.parquet(f"{work}/fresh")
    fresh = spark.read.parquet(f"{work}/fresh")
    rollup.replace_hours(spark, fresh, fresh, table or f"{work}/table")
    return fresh
