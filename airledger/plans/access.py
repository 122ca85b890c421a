"""Access-log jobs over a folder of source tables (``access_log_lines``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import access_logs as A
from airledger.session import new_run_dir, utc_session
from airledger.sources import external
from airledger.sources.listing import list_files
from airledger.sources.tables import SourceTables

FIRST_HOUR = dt.datetime(2024, 2, 15, 0)
LAST_HOUR = dt.datetime(2024, 4, 15, 23)
SAMPLE_HOURS = 30
SEED = 42


def _lines(spark: SparkSession, root: str) -> DataFrame:
    utc_session(spark)
    return SourceTables(spark, root).access_log_lines


# Spark trims written values and shortens instants to milliseconds unless told otherwise.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Parsed request rows of every log line that matches."""
    return A.parse_access_log(_lines(spark, root))


def access_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty lines that do not parse."""
    return A.access_log_rejects(_lines(spark, root))


def _write_parsed(matched: DataFrame, target: str) -> DataFrame:
    """Match the lines once, then write request rows and rejects as CSV; the matched lines read back.

    The CSV files are for people. Counts come from the table, as a field may hold a line end of its own.
    """
    spark = matched.sparkSession
    matched.write.parquet(f"{target}/matched")
    matched = spark.read.schema(matched.schema).parquet(f"{target}/matched")
    requests = matched.filter(F.col("request").isNotNull()).select("request.*", "log")
    requests.write.options(**CSV_OPTIONS).csv(f"{target}/requests")
    rejects = matched.filter(F.col("request").isNull()).drop("request")
    rejects.write.options(**CSV_OPTIONS).csv(f"{target}/rejects")
    return matched


def access_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Frequency tables over all logs, most frequent values first; request rows and rejects are
    written as CSV under ``out``, which must be a new folder."""
    target = (out or new_run_dir(spark, "access_report")).rstrip("/")
    matched = _write_parsed(A.matched_lines(_lines(spark, root)), target)
    counts = A.access_counts(matched.filter(F.col("request").isNotNull()).select("request.*"))
    return counts.orderBy("field", F.desc("n"), "value")


def load_access_logs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the raw log objects of a folder into a request table; the outcome of each object.

    Request rows and the lines that do not parse are written as CSV under ``out``, which must be a new folder.
    """
    utc_session(spark)
    target = (out or new_run_dir(spark, "access_logs")).rstrip("/")
    matched = _write_parsed(A.matched_lines(external.read_log_objects(spark, folder)), target)
    return A.log_outcomes(matched, list_files(spark, folder).withColumnRenamed("key", "log"))


def sample_log_hours(spark: SparkSession, root: str, first=FIRST_HOUR, last=LAST_HOUR, n: int = SAMPLE_HOURS,
                     seed: int = SEED) -> DataFrame:
    """A seeded sample of distinct hours with their log-key prefix and log count."""
    return A.sample_log_hours(spark, _lines(spark, root), first, last, n, seed)


def first_logs_per_hour(spark: SparkSession, root: str, hours=None) -> DataFrame:
    """The first five log objects of each hour (default: every hour with logs)."""
    return A.first_logs_per_hour(_lines(spark, root), hours)


def sampled_access_report(spark: SparkSession, root: str, hours: DataFrame | None = None) -> DataFrame:
    """Frequency tables over the first five logs of each sampled hour."""
    lines = _lines(spark, root)
    if hours is None:
        hours = A.sample_log_hours(spark, lines, FIRST_HOUR, LAST_HOUR, SAMPLE_HOURS, SEED)
    keyed = hours.select(F.date_format("hour", "yyyy-MM-dd-HH").alias("hour")) if dict(
        hours.dtypes).get("hour") == "timestamp" else hours
    return A.sampled_access_report(lines, keyed)
