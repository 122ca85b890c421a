"""Record rows, dimension joins, sizes and validation on a tiny made-up archive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airledger.plans import records
from tests import tiny


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return tiny.write(spark, str(tmp_path_factory.mktemp("tiny")))


def test_export_records(spark, root):
    got = {(r.location_id, r.sensors_id, r.datetime, r.day): r for r in records.export_records(spark, root).collect()}
    # midnight belongs to the day before; the sub-second reading after it to the new day
    assert (10, 1001, "2024-03-10T00:00:00-05:00", dt.date(2024, 3, 9)) in got
    assert (10, 1001, "2024-03-10T00:00:00-05:00", dt.date(2024, 3, 10)) in got
    rows = records.export_records(spark, root).collect()
    assert len(rows) == 8  # repeats kept, unpublishable sites and unknown sensors left out
    by_sensor = {}
    for r in rows:
        by_sensor.setdefault(r.sensors_id, []).append(r)
    assert by_sensor[1001][0].location == 'Quay "North", Berth 4-100'
    assert {(r.lat, r.lon) for r in by_sensor[1001]} == {(40.7, -73.9)}
    assert {(r.lat, r.lon) for r in by_sensor[2001]} == {(39.7, -105.0), (None, None)}  # mobile: own position
    assert by_sensor[3001][0].location is None and by_sensor[3001][0].lat == 35.7  # null ismobile: site's
    assert by_sensor[3001][0].datetime == "2024-01-15T00:01:00+03:30"
    assert by_sensor[2001][0].datetime.endswith("-06:00")  # posix/ alias resolved


def test_sizes_and_days(spark, root):
    sizes = {(r.sensor_nodes_id, r.day): r for r in records.location_day_sizes(spark, root).collect()}
    assert sizes[(10, dt.date(2024, 3, 10))].records == 4
    assert sizes[(10, dt.date(2024, 3, 10))].sensors == 2
    assert sizes[(10, dt.date(2024, 3, 9))].records == 1


def test_enriched(spark, root):
    rows = records.enriched_measurements(spark, root, 10, dt.date(2024, 3, 10)).collect()
    assert len(rows) == 4 and {r.country for r in rows} == {"US"} and {r.sensor for r in rows} == {"a", "b"}
    assert records.enriched_measurements(spark, root, 40, dt.date(2024, 3, 10)).count() == 0


def test_unusable_and_unpublishable(spark, root):
    got = {r.sensors_id: (r.sensor_nodes_id, r.reason) for r in records.unusable_sites(spark, root).collect()}
    assert got == {4001: (40, "no_zone"), 5001: (50, "no_zone"), 6001: (60, "bad_zone"),
                   7001: (None, "no_site"), 8001: (None, "no_measurand"), 9001: (None, "no_system")}
    summary = {(r.sensors_id, r.reason): r.readings for r in records.unpublishable_readings(spark, root).collect()}
    assert summary == {(4001, "no_zone"): 1, (5001, "no_zone"): 1, (6001, "bad_zone"): 1,
                       (12345, "unknown_sensor"): 1}


def test_inventory_counts(spark, root):
    got = {(r.sensor_nodes_id, r.day): r.n for r in records.location_day_counts(spark, root).collect()}
    # sensor 1001 is listed twice in versions, so its readings count twice; 1002 is stale
    assert got[(10, dt.date(2024, 3, 10))] == 6


def test_inventory_null_in_stale_list_removes_everything(spark, tmp_path):
    from airledger.sources.tables import SCHEMAS

    folder = tiny.write(spark, str(tmp_path))
    spark.createDataFrame([(1002,), (None,)], SCHEMAS["stale_versions"]).write.mode("overwrite").parquet(
        f"{folder}/stale_versions.parquet")
    assert records.location_day_counts(spark, folder).count() == 0


def test_utc_day(spark, root):
    rows = records.utc_day_readings(spark, root, dt.date(2024, 3, 10)).collect()
    assert all(dt.datetime(2024, 3, 10) < r.datetime <= dt.datetime(2024, 3, 11) for r in rows)
    assert len(rows) == 10


def _brute_coverage(readings):
    """Per (site, local day): records, sensors, distinct elapsed hours, hours in the day."""
    import math
    from zoneinfo import ZoneInfo

    utc = dt.timezone.utc
    groups = {}
    for site, tz, sensor, ts in readings:
        zone = ZoneInfo(tz)
        stamp = ts.replace(tzinfo=utc)
        day = (stamp - dt.timedelta(microseconds=1)).astimezone(zone).date()
        start = dt.datetime.combine(day, dt.time(), zone).astimezone(utc)
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), zone).astimezone(utc)
        hour = math.ceil((stamp - start) / dt.timedelta(hours=1))
        g = groups.setdefault((site, day), {"n": 0, "sensors": set(), "hours": set(),
                                            "in_day": math.ceil((end - start) / dt.timedelta(hours=1))})
        g["n"] += 1
        g["sensors"].add(sensor)
        g["hours"].add(hour)
    return {k: (g["n"], len(g["sensors"]), len(g["hours"]), g["in_day"]) for k, g in groups.items()}


def test_day_coverage_matches_brute_force(spark):
    from airledger.functions import localtime as lt
    from airledger.operators.records import day_coverage

    T = dt.datetime
    readings = [
        # New York: 2024-03-10 has 23 hours, 2024-11-03 has 25 (01:00-02:00 local twice).
        (1, "America/New_York", 11, T(2024, 3, 10, 5, 0)),   # local midnight: belongs to 03-09
        (1, "America/New_York", 11, T(2024, 3, 10, 5, 0, 0, 1)),
        (1, "America/New_York", 11, T(2024, 3, 10, 7, 30)),
        (1, "America/New_York", 12, T(2024, 3, 10, 7, 30)),  # second sensor, same hour
        (1, "America/New_York", 12, T(2024, 3, 10, 7, 30)),  # repeated row
        (1, "America/New_York", 11, T(2024, 3, 11, 4, 0)),   # last instant of 03-10
        (1, "America/New_York", 11, T(2024, 11, 3, 5, 30)),  # first 01:30 local
        (1, "America/New_York", 11, T(2024, 11, 3, 6, 30)),  # second 01:30 local
        (1, "America/New_York", 11, T(2024, 11, 4, 5, 0)),   # local midnight ending 11-03
        # Half-hour offset.
        (2, "Asia/Kolkata", 21, T(2024, 3, 9, 18, 30)),
        (2, "Asia/Kolkata", 21, T(2024, 3, 9, 18, 45)),
        (2, "Asia/Kolkata", 21, T(2024, 3, 10, 18, 29, 59)),
    ]
    df = spark.createDataFrame(readings, "sensor_nodes_id long, tz string, sensors_id long, datetime timestamp")
    located = df.withColumn("day", lt.reading_day(F.col("datetime"), F.col("tz")))
    got = {(r.sensor_nodes_id, r.day): (r.records, r.sensors, r.hours_covered, r.hours_in_day)
           for r in day_coverage(located).collect()}
    want = _brute_coverage(readings)
    assert got == want
    assert got[(1, dt.date(2024, 3, 10))][3] == 23 and got[(1, dt.date(2024, 11, 3))][3] == 25
    assert got[(1, dt.date(2024, 11, 3))][2] == 3
