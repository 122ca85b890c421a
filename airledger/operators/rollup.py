"""Hourly per-sensor rollup of the readings.

Hour h covers (h - 1 hour, h]. ``readings`` counts rows, repeats included; the value
statistics use only values that are neither null nor NaN. Sensors unknown to ``sensors`` are
included. The rollup table is partitioned by UTC day of the hour: ``day_key=yyyyMMdd/v=N``
holds version N of that day. Recomputing a set of hours writes a new version of only the
days that hold them, keeping their other hours; readers take each day's newest version, so
a refresh that dies part-way leaves every day readable and whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from airledger.functions import localtime as lt
from airledger.sinks import folders

ROLLUP_COLUMNS = ["sensors_id", "hour", "readings", "value_count", "min_value", "max_value", "avg_value"]
ROLLUP_SCHEMA = StructType([
    StructField("sensors_id", LongType()),
    StructField("hour", TimestampType()),
    StructField("readings", LongType()),
    StructField("value_count", LongType()),
    StructField("min_value", DoubleType()),
    StructField("max_value", DoubleType()),
    StructField("avg_value", DoubleType()),
])
_VERSION = re.compile(r"/day_key=(\d{8})/v=(\d+)$")


def hour_ending(ts: Column) -> Column:
    """The full hour h with ts in (h - 1 hour, h]."""
    return F.date_trunc("hour", ts - F.expr("INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 HOUR")


def restrict_hours(readings: DataFrame, hours: Iterable | None) -> DataFrame:
    """Readings of the given hours; a literal range in front keeps the scan pushdown."""
    if hours is None:
        return readings
    marks = sorted({lt.as_instant(h) for h in hours})
    if not marks:
        return readings.limit(0)
    import datetime as dt

    lo = marks[0] - dt.timedelta(hours=1)
    bounded = readings.filter(
        (F.col("datetime") > lt.instant_lit(lo)) & (F.col("datetime") <= lt.instant_lit(marks[-1]))
    )
    return bounded.filter(hour_ending(F.col("datetime")).isin([lt.instant_lit(h) for h in marks]))


def hourly_rollup(readings: DataFrame, hours: Iterable | None = None) -> DataFrame:
    """Count, valid-value count, min, max and mean per sensor and hour-ending bucket."""
    return _aggregated(restrict_hours(readings, hours).withColumn("hour", hour_ending(F.col("datetime"))))


def _aggregated(readings: DataFrame, *first: Column) -> DataFrame:
    valid = F.when(~F.isnan("value"), F.col("value"))
    return readings.groupBy("sensors_id", "hour").agg(
        *first,
        F.count(F.lit(1)).alias("readings"),
        F.count(valid).alias("value_count"),
        F.min(valid).alias("min_value"),
        F.max(valid).alias("max_value"),
        F.avg(valid).alias("avg_value"),
    )


def new_hours_rollup(readings: DataFrame, since, as_of) -> DataFrame:
    """The rollup of every hour that holds a reading with ``since < added_on <= as_of``, with ``new_readings``.

    All sensors of such an hour are included, with or without new readings. Only the first and
    last of these hours go to the driver, to bound the scan; the hours themselves are joined.
    """
    is_new = (F.col("added_on") > lt.instant_lit(lt.as_instant(since))) & (F.col("added_on") <= lt.instant_lit(lt.as_instant(as_of)))
    ending = hour_ending(F.col("datetime")).alias("hour")
    hours = readings.filter(is_new).select(ending).distinct()
    first, last = hours.agg((F.min("hour") - F.expr("INTERVAL 1 HOUR")).cast("string"), F.max("hour").cast("string")).first()
    due = readings.filter((F.col("datetime") > F.lit(first).cast("timestamp")) & (F.col("datetime") <= F.lit(last).cast("timestamp")))
    due = due.select("*", ending).join(hours, "hour", "left_semi")
    return _aggregated(due, F.count_if(F.coalesce(is_new, F.lit(False))).alias("new_readings"))


def with_day_key(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn("day_key", F.date_format("hour", "yyyyMMdd"))


def _day_versions(spark: SparkSession, table: str) -> dict[str, list[int]]:
    """Version numbers present per day folder of the table."""
    found: dict[str, list[int]] = {}
    for path in folders.glob_names(spark, f"{table.rstrip('/')}/day_key=*/v=*"):
        m = _VERSION.search(path)
        if m:
            found.setdefault(m.group(1), []).append(int(m.group(2)))
    return found


def replace_days(spark: SparkSession, rows: DataFrame, days: Iterable[str], table: str) -> None:
    """Make ``rows`` the whole content of each day in ``days`` (``yyyyMMdd`` keys).

    The rows are written once, partitioned by day, into a staging folder of this run; each
    day folder is then renamed to the next version of that day. Older versions stay where they
    are and are no longer read; days not listed are not touched.
    """
    days = sorted(set(days))
    if not days:
        return
    base = table.rstrip("/")
    staging = folders.attempt_dir(base, "refresh")
    (with_day_key(rows).select(*ROLLUP_COLUMNS, "day_key").repartition("day_key")
     .write.partitionBy("day_key").parquet(staging))
    versions = _day_versions(spark, base)
    fs, path_cls = folders.hadoop_fs(spark, base)
    for day in days:
        target = f"{base}/day_key={day}/v={max(versions.get(day, [0])) + 1:06d}"
        source = f"{staging}/day_key={day}"
        if fs.exists(path_cls(source)):
            folders.move_into_place(spark, source, target)
        else:
            fs.mkdirs(path_cls(target))  # the day has no rows any more
    folders.remove_own(spark, staging)


def write_rollup(spark: SparkSession, rollup: DataFrame, table: str) -> None:
    """Replace the whole rollup table: every day it holds or ``rollup`` has gets a new version."""
    fresh_days = [r["day_key"] for r in with_day_key(rollup).select("day_key").distinct().collect()]
    replace_days(spark, rollup, set(fresh_days) | set(_day_versions(spark, table)), table)


def replace_hours(spark: SparkSession, fresh: DataFrame, hour_keys: DataFrame, table: str) -> None:
    """Replace exactly the hours listed in ``hour_keys`` (column ``hour``) with ``fresh``.

    The days holding those hours get a new version made of their other hours plus the fresh
    rows; days of other hours are not touched.
    """
    hours = hour_keys.select("hour").distinct()
    days = [r["day_key"] for r in with_day_key(hours).select("day_key").distinct().collect()]
    if not days:
        return
    kept = read_rollup(spark, table, days).join(F.broadcast(hours), "hour", "left_anti")
    replace_days(spark, kept.unionByName(fresh.select(*ROLLUP_COLUMNS)), days, table)


def read_rollup(spark: SparkSession, table: str, days: Iterable[str] | None = None) -> DataFrame:
    """The current rollup: the newest version of every day folder (or of ``days`` only)."""
    wanted = None if days is None else set(days)
    base = table.rstrip("/")
    paths = [f"{base}/day_key={day}/v={max(vs):06d}" for day, vs in sorted(_day_versions(spark, base).items())
             if wanted is None or day in wanted]
    if not paths:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(*paths).select(*ROLLUP_COLUMNS)


def refresh_hourly_rollup(spark: SparkSession, readings: DataFrame, table: str,
                          hours: Iterable | None = None) -> int:
    """Recompute the given hours (default all) into the rollup table; rows written."""
    if hours is None:
        write_rollup(spark, hourly_rollup(readings), table)
        return read_rollup(spark, table).count()
    hours = sorted({lt.as_instant(h) for h in hours})
    fresh = hourly_rollup(readings, hours)
    schema = "hour timestamp"
    marks = spark.createDataFrame([(h,) for h in hours], schema) if hours else spark.createDataFrame([], schema)
    replace_hours(spark, fresh, marks, table)
    return read_rollup(spark, table).filter(F.col("hour").isin([lt.instant_lit(h) for h in hours])).count()
