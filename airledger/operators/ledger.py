"""The export ledger: one row per (sensor_nodes_id, day) and its pure transitions.

Each transition is ``(ledger, changes, as_of) -> ledger``: the changes are joined to the
ledger on its key and the matched rows take new values, everything else is kept. The ledger
is never updated in place; jobs store the rows that a transition changes as a new version (see
``airledger.sinks.ledger_store``). Columns that are not the ledger's own pass through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.defaults import CLAIM_TIMEOUT_MINUTES, CURRENT_VERSION
from airledger.functions import localtime as lt
from airledger.functions import metadata as md
from airledger.functions.ranking import with_position
from airledger.operators.zones import node_zones, with_day_end
from airledger.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA

KEY = ["sensor_nodes_id", "day"]
ORDER = ["day", "sensor_nodes_id"]
_HIT = "_changed"


def apply_changes(ledger: DataFrame, changes: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Rows of ``ledger`` whose key is in ``changes`` take ``updates``; the rest stay.

    ``updates`` maps ledger columns to expressions over the ledger's columns and the
    ``changes`` columns (prefixed ``new_`` by the caller to avoid clashes).

    The changes may be as many as the ledger has rows, so they are never broadcast, however few bytes they take in Parquet.
    """
    marked = changes.dropDuplicates(KEY).withColumn(_HIT, F.lit(True))
    joined = ledger.join(marked.hint("merge"), KEY, "left")
    hit = F.coalesce(F.col(_HIT), F.lit(False))
    out = []
    for c in LEDGER_COLUMNS:
        if c in updates:
            out.append(F.when(hit, updates[c]).otherwise(F.col(c)).cast(LEDGER_SCHEMA[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, *_further(ledger))


def _further(ledger: DataFrame) -> list[str]:
    return [c for c in ledger.columns if c not in LEDGER_COLUMNS]


def upsert_days(ledger: DataFrame, days: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Like ``apply_changes``, but location-days absent from the ledger are inserted.

    New rows have every column null except the key and ``updates`` (evaluated with the old
    ledger columns null).
    """
    marked = days.dropDuplicates(KEY).withColumn(_HIT, F.lit(True))
    joined = ledger.withColumn("_present", F.lit(True)).join(marked, KEY, "full")
    hit = F.coalesce(F.col(_HIT), F.lit(False))
    out = []
    for c in LEDGER_COLUMNS:
        if c in KEY:
            out.append(F.col(c))
        elif c in updates:
            out.append(F.when(hit, updates[c]).otherwise(F.col(c)).cast(LEDGER_SCHEMA[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, *_further(ledger))


# ---------------------------------------------------------------- selections

def claim_state(as_of) -> tuple[Column, Column]:
    """(claimed, stale): a claim is a ``queued_on`` later than any export; stale after 15 min."""
    claimed = F.col("queued_on").isNotNull() & (
        F.col("exported_on").isNull() | (F.col("exported_on") < F.col("queued_on"))
    )
    stale = F.col("queued_on") < lt.instant_lit(as_of) - F.expr(f"INTERVAL {CLAIM_TIMEOUT_MINUTES} MINUTES")
    return claimed, stale


def pending_rows(spark: SparkSession, ledger: DataFrame, sensor_nodes: DataFrame, timezones: DataFrame,
                 as_of, complete_at=None) -> DataFrame:
    """Ledger rows due for export at ``as_of`` (dirty, complete, unclaimed or claim expired).

    A day is complete when its next local midnight is at or before ``complete_at``
    (default ``as_of``); a stream that replays history judges completeness by its data
    clock while stamping and claiming by the processing clock. Adds ``stale_claim``; rows
    of sites without a usable zone never qualify.
    """
    claimed, stale = claim_state(as_of)
    dirty = F.col("exported_on").isNull() | F.coalesce(F.col("modified_on") > F.col("exported_on"), F.lit(False))
    complete = F.col("day_end") <= lt.instant_lit(as_of if complete_at is None else complete_at)
    free = ~claimed | F.coalesce(stale, F.lit(False))
    return (
        with_day_end(ledger, node_zones(spark, sensor_nodes, timezones))
        .filter(dirty & complete & free)
        .withColumn("stale_claim", claimed & F.coalesce(stale, F.lit(False)))
        .drop("tz", "day_end")
    )


def pending_days(spark: SparkSession, ledger: DataFrame, sensor_nodes: DataFrame, timezones: DataFrame,
                 as_of, limit: int | None = None, complete_at=None) -> DataFrame:
    """Pending location-days with their 1-based position in the order runs take them."""
    rows = pending_rows(spark, ledger, sensor_nodes, timezones, as_of, complete_at).select(*KEY, "stale_claim")
    return with_position(rows, ORDER, limit).select("sensor_nodes_id", "day", "position", "stale_claim")


def outdated_days(ledger: DataFrame, version: int = CURRENT_VERSION, limit: int | None = None) -> DataFrame:
    """Exported location-days written in an older format version (null counts as 0)."""
    rows = ledger.filter(F.col("exported_on").isNotNull() & (F.coalesce("version", F.lit(0)) < F.lit(version)))
    return with_position(rows.select(*KEY, "version"), ORDER, limit).select(
        "sensor_nodes_id", "day", "version", "position")


def ledger_progress(ledger: DataFrame) -> DataFrame:
    """Tracked, exported and failed location-days and the share still to export."""
    return ledger.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("exported_on").alias("exported"),
        F.count_if(F.col("has_error")).alias("errors"),
    ).withColumn(
        "pending_share", F.try_divide((F.col("total") - F.col("exported")).cast("double"), F.col("total"))
    )


# ---------------------------------------------------------------- transitions

def reset_ledger(ledger: DataFrame, days: DataFrame) -> DataFrame:
    """Every ledger row plus every location-day with readings; export marks cleared.

    ``days`` has ``sensor_nodes_id, day, latest_added``. ``modified_on`` becomes the later
    of the old value and the day's latest arrival.
    """
    return upsert_days(
        ledger.withColumn("exported_on", F.lit(None).cast("timestamp")).withColumn(
            "queued_on", F.lit(None).cast("timestamp")),
        days.select(*KEY, F.col("latest_added").alias("new_latest")),
        {"modified_on": F.greatest(F.col("modified_on"), F.col("new_latest"))},
    )


def mark_modified(ledger: DataFrame, touched: DataFrame, as_of) -> DataFrame:
    """Location-days touched by new readings get ``modified_on`` = max(old, as_of)."""
    at = lt.instant_lit(as_of)
    return upsert_days(ledger, touched.select(*KEY), {"modified_on": F.greatest(F.col("modified_on"), at)})


def mark_queued(ledger: DataFrame, taken: DataFrame, as_of) -> DataFrame:
    """Taken location-days get ``queued_on`` = as_of."""
    return apply_changes(ledger, taken.select(*KEY), {"queued_on": lt.instant_lit(as_of)})


def mark_exported(ledger: DataFrame, outcomes: DataFrame, as_of, version: int = CURRENT_VERSION) -> DataFrame:
    """Successful exports: ``outcomes`` has ``sensor_nodes_id, day, records, key, msec``.

    Sets exported_on, records, key, version; clears has_error; metadata becomes {msec}.
    """
    changes = outcomes.select(*KEY, F.col("records").alias("new_records"), F.col("key").alias("new_key"),
                              F.col("msec").alias("new_msec"))
    return apply_changes(ledger, changes, {
        "exported_on": lt.instant_lit(as_of),
        "records": F.col("new_records"),
        "key": F.col("new_key"),
        "version": F.lit(version),
        "has_error": F.lit(False),
        "metadata": md.build(msec=F.col("new_msec")),
    })


def mark_error(ledger: DataFrame, failures: DataFrame, as_of) -> DataFrame:
    """Failed exports: ``failures`` has ``sensor_nodes_id, day, error, message``.

    Sets has_error and merges {error, message, at} into metadata; export marks stay.
    """
    changes = failures.select(*KEY, F.col("error").alias("new_error"), F.col("message").alias("new_message"))
    return apply_changes(ledger, changes, {
        "has_error": F.lit(True),
        "metadata": md.merge(F.col("metadata"), error=F.col("new_error"), message=F.col("new_message"),
                             at=lt.format_utc(lt.instant_lit(as_of))),
    })


def mark_moved(ledger: DataFrame, moves: DataFrame, as_of) -> DataFrame:
    """Completed moves: ``moves`` has ``sensor_nodes_id, day, new_key``.

    Sets the new key and checked_on; metadata becomes {moved_on, moved_from: old key}.
    """
    changes = moves.select(*KEY, F.col("new_key").alias("new_key"))
    at = lt.instant_lit(as_of)
    return apply_changes(ledger, changes, {
        "key": F.col("new_key"),
        "checked_on": at,
        "metadata": md.build(moved_on=lt.format_utc(at), moved_from=F.col("key")),
    })


def mark_move_error(ledger: DataFrame, failures: DataFrame, as_of) -> DataFrame:
    """Failed moves: the key stays; {error, message, at} merged; has_error untouched."""
    changes = failures.select(*KEY, F.col("error").alias("new_error"), F.col("message").alias("new_message"))
    return apply_changes(ledger, changes, {
        "metadata": md.merge(F.col("metadata"), error=F.col("new_error"), message=F.col("new_message"),
                             at=lt.format_utc(lt.instant_lit(as_of))),
    })


def mark_checked(ledger: DataFrame, found: DataFrame, as_of) -> DataFrame:
    """Audited files that exist: checked_on = as_of, has_error cleared, metadata kept."""
    return apply_changes(ledger, found.select(*KEY), {
        "checked_on": lt.instant_lit(as_of),
        "has_error": F.lit(False),
    })


def mark_audit_missing(ledger: DataFrame, missing: DataFrame, as_of) -> DataFrame:
    """Audited files that are missing: has_error set and NoSuchKey merged into metadata."""
    return apply_changes(ledger, missing.select(*KEY), {
        "has_error": F.lit(True),
        "metadata": md.merge(F.col("metadata"), error=F.lit("NoSuchKey"),
                             message=F.lit("The specified key does not exist."),
                             at=lt.format_utc(lt.instant_lit(as_of))),
    })
