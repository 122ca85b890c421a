"""Local-day assignment and local time formatting across zones and clock changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airledger.functions import localtime as lt

# (zone, instant in UTC, owning local day, published local time)
CASES = [
    ("America/New_York", "2024-01-15 05:00:00", "2024-01-14", "2024-01-15T00:00:00-05:00"),
    ("America/New_York", "2024-01-15 05:00:00.5", "2024-01-15", "2024-01-15T00:00:00-05:00"),
    ("America/New_York", "2024-03-11 04:00:00", "2024-03-10", "2024-03-11T00:00:00-04:00"),
    ("America/New_York", "2024-11-03 05:30:00", "2024-11-03", "2024-11-03T01:30:00-04:00"),
    ("America/New_York", "2024-11-03 06:30:00", "2024-11-03", "2024-11-03T01:30:00-05:00"),
    ("Asia/Tehran", "2024-01-14 20:31:00", "2024-01-15", "2024-01-15T00:01:00+03:30"),
    ("Pacific/Kiritimati", "2023-12-31 10:01:00", "2024-01-01", "2024-01-01T00:01:00+14:00"),
    ("America/St_Johns", "2024-01-15 03:30:00", "2024-01-14", "2024-01-15T00:00:00-03:30"),
    ("Pacific/Chatham", "2024-04-15 11:15:00", "2024-04-15", "2024-04-16T00:00:00+12:45"),
    # A repeated midnight (clocks go back from 01:00 to 00:00) is given to the new day.
    ("America/Havana", "2024-11-03 04:30:00", "2024-11-03", "2024-11-03T00:30:00-04:00"),
]


@pytest.mark.parametrize("zone,instant,day,text", CASES)
def test_reading_day_and_format(spark, zone, instant, day, text):
    row = spark.createDataFrame([(zone, instant)], "tz string, ts string").select(
        lt.reading_day(F.col("ts").cast("timestamp"), F.col("tz")).alias("day"),
        lt.format_local_time(F.col("ts").cast("timestamp"), F.col("tz")).alias("text"),
    ).first()
    assert str(row["day"]) == day
    assert row["text"] == text


def test_day_lengths_at_clock_changes(spark):
    rows = spark.createDataFrame(
        [("America/New_York", "2024-03-10"), ("America/New_York", "2024-11-03"), ("Asia/Tehran", "2024-03-10")],
        "tz string, day string",
    ).select(
        ((F.unix_seconds(lt.day_end_utc(F.to_date("day"), F.col("tz")))
          - F.unix_seconds(lt.day_start_utc(F.to_date("day"), F.col("tz")))) / 3600).alias("hours")
    ).collect()
    assert [r["hours"] for r in rows] == [23.0, 25.0, 24.0]


def test_skipped_midnight_starts_day_at_first_instant(spark):
    # Havana skips 00:00-01:00 on 2024-03-10: the day starts at 05:00 UTC.
    start = spark.createDataFrame([("America/Havana", "2024-03-10")], "tz string, day string").select(
        lt.day_start_utc(F.to_date("day"), F.col("tz")).alias("s")).first()["s"]
    assert start == dt.datetime(2024, 3, 10, 5, 0)


def test_posix_prefix_is_removed(spark):
    row = spark.createDataFrame([("posix/America/Denver",)], "tzid string").select(
        lt.zone_name(F.col("tzid")).alias("z")).first()
    assert row["z"] == "America/Denver"


def test_pushdown_window_holds_every_zone():
    lo, hi = lt.local_days_utc_window(dt.date(2024, 3, 10), dt.date(2024, 3, 10))
    assert lo == dt.datetime(2024, 3, 9, 10) and hi == dt.datetime(2024, 3, 11, 12)
