"""One table of readings from all external sources: realtime, low-cost sensors, legacy, archives and published files.

The formats name an instant in four ways: ISO text with ``Z``, ISO text with an offset, text
without either (UTC), and an epoch in seconds or, with 13 digits, milliseconds. Text that is
no instant or no number gives null; its row stays, so counts match those of the readers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources import external

#: The folder of each source below the root, in the order in which they are combined.
FOLDERS = {
    "realtime": "realtime",
    "lcs": "lcs",
    "legacy": "legacy",
    "archive_flat": "archive/flat",
    "archive_partitioned": "archive/measurements",
    "published": "records/csv",
}
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The cast to a timestamp would also take a bare year, or a time of today.
_DATED = r"^\d{4}-\d{1,2}-\d{1,2}"


def instant(text: Column) -> Column:
    """The instant that a date with time, and perhaps an offset, names; UTC without an offset."""
    text = F.trim(text)
    return F.when(text.rlike(_DATED), text.try_cast("timestamp"))


def epoch_instant(text: Column) -> Column:
    """The instant of an epoch in seconds, or in milliseconds if it has 13 digits."""
    text = F.trim(text)
    whole = text.try_cast("bigint")
    return (F.when(text.rlike(r"^\d{13}$"), F.timestamp_millis(whole))
            .when(text.rlike(r"^-?\d{1,12}$"), F.timestamp_seconds(whole)))


def number(text: Column) -> Column:
    """The number in a text, without blanks and double quotes around it."""
    text = F.regexp_replace(text, r'^[\s"]+|[\s"]+$', "")
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _reading(rows: DataFrame, source: str, location: str, parameter: str | None, unit: str | None,
             datetime: Column, value: Column) -> DataFrame:
    def text(name: str | None) -> Column:
        return F.col(name) if name else F.lit(None).cast("string")

    return rows.select(F.lit(source).alias("source"), text(location).alias("location"), text(parameter).alias("parameter"),
                       text(unit).alias("unit"), datetime.alias("datetime"), F.nanvl(value, F.lit(None)).alias("value"))


def combined_archive(spark: SparkSession, root: str) -> DataFrame:
    """``source, location, parameter, unit, datetime, value`` of every row in the FOLDERS below ``root``."""
    at = {source: f"{root.rstrip('/')}/{folder}" for source, folder in FOLDERS.items()}
    value, written = F.col("value").cast("double"), instant(F.col("datetime"))
    parts = [
        _reading(external.read_realtime_json(spark, at["realtime"]), "realtime", "location", "parameter", "unit",
                 instant(F.col("date.utc")), value),
        _reading(external.read_lcs_csv(spark, at["lcs"]), "lcs", "location", None, None,
                 epoch_instant(F.col("epoch")), number(F.col("value"))),
        _reading(external.read_legacy_csv(spark, at["legacy"], header=True), "legacy", "location", "parameter", "unit",
                 instant(F.col("utc")), number(F.col("value"))),
        _reading(external.read_archive_flat(spark, at["archive_flat"]), "archive_flat", "location", "measurand", None,
                 written, value),
        _reading(external.read_archive_partitioned(spark, at["archive_partitioned"]), "archive_partitioned", "station",
                 "measurand", None, written, value),
        _reading(external.read_published_records(spark, at["published"]), "published", "location", "parameter", "units",
                 written, value),
    ]
    return reduce(DataFrame.unionByName, parts)
