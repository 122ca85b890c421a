"""All external sources as one table, and files that the ledger has lost track of. All rows are made up."""

import datetime as dt
import gzip
from pathlib import Path

from pyspark.sql import functions as F

from airledger.operators import rollup, storage
from airledger.sources.combined import combined_archive, epoch_instant, instant, number

FILES = {
    "realtime/a.json": '{"date":{"utc":"2020-01-01T00:00:00.500Z"},"location":"R","parameter":"o3","unit":"ppm","value":"0.5"}\n'
                       '{"location":"R","value":"high"}\n{"cut off',
    "lcs/a.csv": 'L,"7.5",1577836800\nL, 8 ,1577836800000\nL,NaN,15778\nL,,soon\n',
    "legacy/a.csv": '"location","city","country","utc","local","parameter","value","unit"\n'
                    '"O, \\"P\\"","c","cc","2020-01-01 00:00:00","","no2"," 3 ","ppb"\n',
    # only the first line is a header
    "legacy/b.csv": '"location","city","country","utc"\n"location","city","country","utc"\n',
    "archive/flat/a.csv.gz": 'location,datetime,lat,lon,measurand,value\n"F, 1",2020-01-01T01:00:00+01:00,1,2,pm25,4\n',
    "archive/measurements/country=US/location=1/year=2020/month=1/a.csv":
        "station,datetime,lat,lon,measurand,value\nS,2020-01-01T05:45:00+05:45,1,2,pm10,NaN\n",
    "records/csv/locationid=1/year=2020/month=01/a.csv":
        'location_id,sensors_id,location,datetime,lat,lon,parameter,units,value\n1,2,"W-1","2019-12-31T19:00:00-05:00",1,2,"pm25","µg/m³",6\n',
}


def test_every_row_of_every_source(spark, scratch):
    for name, text in FILES.items():
        path = Path(scratch, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
    rows = combined_archive(spark, scratch).withColumn("datetime", F.date_format("datetime", "yyyy-MM-dd HH:mm:ss.S")).collect()
    new_year = "2020-01-01 00:00:00.0"
    want = [
        ("realtime", "R", "o3", "ppm", "2020-01-01 00:00:00.5", 0.5),
        ("realtime", "R", None, None, None, None),
        ("lcs", "L", None, None, new_year, 7.5),
        ("lcs", "L", None, None, new_year, 8.0),
        ("lcs", "L", None, None, "1970-01-01 04:22:58.0", None),
        ("lcs", "L", None, None, None, None),
        ("legacy", 'O, "P"', "no2", "ppb", new_year, 3.0),
        ("legacy", "location", None, None, None, None),
        ("archive_flat", "F, 1", "pm25", None, new_year, 4.0),
        ("archive_partitioned", "S", "pm10", None, new_year, None),
        ("published", "W-1", "pm25", "µg/m³", new_year, 6.0),
    ]
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)


def test_text_that_is_no_instant_or_number(spark):
    texts = ["", "12:30", "2020", "2020-02-30T00:00:00Z", "1.5f", "Infinity", "157783680000012", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for read in (instant, epoch_instant):
        assert [r[0] for r in rows.filter("t is null or t <> '2020'").select(read(F.col("t"))).collect()] == [None] * 7
    assert [r[0] for r in rows.select(number(F.col("t"))).collect()] == [None, None, 2020.0, None, None, None, 157783680000012.0, None]


def test_leftover_files(spark):
    day, old = dt.date(2024, 3, 1), "records/csv.gz/country=us/location-{}-20240301.csv.gz"
    listing = [(old.format(n), 5) for n in range(1, 7)] + [
        ("records/new/location-1-20240301.csv.gz", 9),
        ("records/new/location-2-20240301.csv.gz", 0),
        ("records/new/location-7-20240230.csv.gz", 1),
        ("readme.txt", 1),
    ]
    ledger = [
        (1, day, "s3://open-sensor-archive/records/new/location-1-20240301", None),  # the extension is missing
        (2, day, "records/new/location-2-20240301.csv.gz", None),  # points to an empty file
        (3, day, "s3://other/" + old.format(3), None),  # the same key in another bucket
        (4, day, None, '{"Key": "' + old.format(4) + '"}'),
        (5, day, None, None),
    ]
    found = storage.leftover_files(spark.createDataFrame(listing, "key string, size long"),
                                   spark.createDataFrame(ledger, "sensor_nodes_id long, day date, key string, metadata string"))
    assert sorted((r.sensor_nodes_id, r.day, r.key, r.size, r.status) for r in found.collect()) == [
        (1, day, old.format(1), 5, "superseded"),
        (2, day, old.format(2), 5, "unlinked"),
        (3, day, old.format(3), 5, "unlinked"),
        (5, day, old.format(5), 5, "unlinked"),
        (6, day, old.format(6), 5, "unknown"),
        (7, None, "records/new/location-7-20240230.csv.gz", 1, "unknown"),
    ]


def test_refreshing_the_hours_of_new_readings_gives_the_full_rollup(spark, scratch):
    at = dt.datetime
    old = [(1, at(2024, 3, 1, 1), 1.0, at(2024, 3, 1, 2)), (2, at(2024, 3, 1, 0, 30), 2.0, None), (1, at(2024, 3, 5, 7), 3.0, at(2024, 3, 5, 8))]
    new = [(1, at(2024, 3, 1, 0, 10), None, at(2024, 4, 1)), (3, at(2024, 3, 9, 1), 4.0, at(2024, 4, 1)), (3, at(2024, 3, 9, 1), 4.0, at(2024, 4, 1))]
    schema = "sensors_id long, datetime timestamp, value double, added_on timestamp"
    everything, table = spark.createDataFrame(old + new, schema), f"{scratch}/rollup"
    rollup.write_rollup(spark, rollup.hourly_rollup(spark.createDataFrame(old, schema)), table)
    fresh = rollup.new_hours_rollup(everything, "2024-03-31", "2024-04-01")
    assert sorted((r.sensors_id, r.hour.day, r.new_readings, r.readings, r.value_count) for r in fresh.collect()) == [
        (1, 1, 1, 2, 1), (2, 1, 0, 1, 1), (3, 9, 2, 2, 2)]
    rollup.replace_hours(spark, fresh, fresh, table)
    assert set(rollup.read_rollup(spark, table).collect()) == set(rollup.hourly_rollup(everything).collect())
    assert rollup.new_hours_rollup(everything, "2025-01-01", "2025-01-02").collect() == []
