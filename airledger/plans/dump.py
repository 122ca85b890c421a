"""Raw daily backups of the readings: one gzip CSV output per UTC day.

Day D holds the readings in (D 00:00, D+1 00:00] UTC, the period-ending interval, so a reading
stamped exactly at midnight belongs to the day before. Every row is kept: repeats, null
values and readings of unknown sensors; there is no row cap and no index column.

A day's output is a folder named ``measurements_v1_{D}00_{D+1}00.csv.gz`` holding gzip CSV
parts, each with one header line, written in parallel by Spark's CSV writer. A range of days
is written in one pass partitioned by day, then each day folder is renamed to its name;
days without readings get a header-only part. A day folder appears only complete, and one
that already exists under ``out`` is kept as it is: to redo a backup, write to a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger.defaults import SAMPLE_DAY
from airledger.functions import localtime as lt
from airledger.session import new_run_dir, utc_session
from airledger.sinks import folders
from airledger.sources.tables import SCHEMAS, SourceTables

CSV_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def dump_name(day: dt.date) -> str:
    nxt = day + dt.timedelta(days=1)
    return f"measurements_v1_{day:%Y%m%d}00_{nxt:%Y%m%d}00.csv.gz"


def write_day(readings: DataFrame, day, out: str) -> str:
    """Write the readings of UTC day ``day`` under ``out``; the path of the day's folder.

    Raises FileExistsError if the day was dumped there before: that backup may lack later readings.
    """
    d = lt.as_date(day)
    target = f"{out.rstrip('/')}/{dump_name(d)}"
    from airledger.operators.records import utc_day_readings

    rows = utc_day_readings(readings, d)
    if not folders.write_once(readings.sparkSession, lambda path: rows.write.options(**CSV_OPTIONS).csv(path), target):
        raise FileExistsError(target)
    return target


def write_days(spark: SparkSession, readings: DataFrame, first, last, out: str) -> list[str]:
    """Write one folder per UTC day first..last (inclusive) in one pass; their paths."""
    first, last = lt.as_date(first), lt.as_date(last)
    out = out.rstrip("/")
    lo, _ = lt.utc_day_bounds(first)
    _, hi = lt.utc_day_bounds(last)
    rows = readings.filter(
        (F.col("datetime") > lt.instant_lit(lo)) & (F.col("datetime") <= lt.instant_lit(hi))
    ).withColumn("dump_day", F.date_format(
        F.col("datetime") - F.expr("INTERVAL 1 MICROSECOND"), "yyyyMMdd"))
    staging = folders.attempt_dir(out, "staging")
    rows.write.partitionBy("dump_day").options(**CSV_OPTIONS).csv(staging)
    empty = spark.createDataFrame([], SCHEMAS["measurements"])
    paths = []
    day = first
    while day <= last:
        source = f"{staging}/dump_day={day:%Y%m%d}"
        target = f"{out}/{dump_name(day)}"
        if folders.exists(spark, source):
            folders.move_into_place(spark, source, target)
        else:
            folders.write_once(spark, lambda path: empty.write.options(**CSV_OPTIONS).csv(path), target)
        paths.append(target)
        day += dt.timedelta(days=1)
    folders.remove_own(spark, staging)
    return paths


def read_dumps(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of dump folders, with ``dump_day`` read from each folder's name."""
    df = spark.read.schema(SCHEMAS["measurements"]).options(**CSV_OPTIONS).csv(paths)
    return df.withColumn(
        "dump_day",
        F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"measurements_v1_(\d{8})00_", 1), "yyyyMMdd"),
    )


def dump_day(spark: SparkSession, root: str, day=SAMPLE_DAY, out: str | None = None) -> DataFrame:
    """Back up one UTC day as gzip CSV and return the rows read back."""
    utc_session(spark)
    target = write_day(SourceTables(spark, root).measurements, day, out or new_run_dir(spark, "dumps"))
    return read_dumps(spark, [target]).drop("dump_day")


def days_of(readings: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The first and the last UTC day that has readings; None for both if there are none."""
    day = lambda at: F.to_date(at - F.expr("INTERVAL 1 MICROSECOND"))
    return tuple(readings.agg(day(F.min("datetime")), day(F.max("datetime"))).first())


def dump_all_days(spark: SparkSession, root: str, first=None, last=None, out: str | None = None) -> DataFrame:
    """Back up every UTC day of a range and return the rows read back with their day.

    Without ``first`` or ``last`` the range begins or ends with the readings.
    """
    utc_session(spark)
    readings = SourceTables(spark, root).measurements
    if first is None or last is None:
        begin, end = days_of(readings)
        first, last = first or begin, last or end
    paths = []
    if first and last:
        paths = write_days(spark, readings, first, last, out or new_run_dir(spark, "dumps"))
    if not paths:
        return spark.createDataFrame([], T.StructType([T.StructField("dump_day", T.DateType()), *SCHEMAS["measurements"]]))
    rows = read_dumps(spark, paths)
    return rows.select("dump_day", *SCHEMAS["measurements"].fieldNames())
