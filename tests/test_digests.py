"""Digests of site-days: what must change them and what must not."""

import datetime as dt

from pyspark.sql import functions as F

from airledger.operators.digests import changed_files, day_digests
from airledger.plans import export
from tests import tiny

DAY = dt.date(2024, 3, 10)
SCHEMA = ("day date, location_id long, sensors_id long, location string, datetime string, lat double, lon double, "
          "parameter string, units string, value double")
ROW = (DAY, 10, 1, "Quay", "2024-03-10T01:00:00-05:00", None, 2.0, "pm25", "ppm", 1.5)


def _digest(spark, *rows):
    return day_digests(spark.createDataFrame(list(rows), SCHEMA)).first()["digest"]


def _with(**values):
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return tuple(values.get(n, v) for n, v in zip(names, ROW))


def test_only_the_rows_and_their_repeats_count(spark):
    other = _with(value=2.5)
    same = _digest(spark, ROW, other, ROW)
    assert same == _digest(spark, other, ROW, ROW)
    different = [[ROW, other], [ROW, other, other], [ROW, ROW, ROW, other], [ROW, ROW, _with(value=2.5000000000000004)],
                 [ROW, ROW, _with(value=2.5, location="quay")], [ROW, ROW, _with(value=2.5, location="Quay ")],
                 [ROW, ROW, _with(value=2.5, lat=2.0, lon=None)]]
    digests = [_digest(spark, *rows) for rows in different]
    assert len({same, *digests}) == len(digests) + 1


def test_changes_between_publications(spark):
    day = lambda n, *rows: [(d, n, *rest) for d, _, *rest in rows]
    earlier = spark.createDataFrame(day(1, ROW) + day(2, ROW) + day(4, ROW), SCHEMA)
    later = spark.createDataFrame(day(1, ROW) + day(2, ROW, ROW) + day(3, ROW), SCHEMA)
    rows = changed_files(day_digests(earlier), day_digests(later)).collect()
    assert {(r.sensor_nodes_id, r.records, r.change) for r in rows} == {(1, 1, "same"), (2, 2, "changed"), (3, 1, "new")}


def test_late_readings_change_their_files(spark, scratch):
    root = tiny.write(spark, f"{scratch}/tables")
    rows = export.location_day_file_digest(spark, root, dt.datetime(2024, 3, 15), f"{scratch}/digests").collect()
    # one reading of site 10 came in on 20 March
    assert {(r.sensor_nodes_id, r.day, r.change) for r in rows} == {
        (10, DAY, "changed"), (10, dt.date(2024, 3, 9), "same"), (20, DAY, "same"), (30, dt.date(2024, 1, 15), "same")}
    assert spark.read.parquet(f"{scratch}/digests/later").filter(F.col("digest").isNotNull()).count() == len(rows)
