"""Per-location-day files: exact CSV dialect, gzip and Parquet round trips, failures."""

import csv
import datetime as dt
import gzip
import io
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.operators import records
from airledger.sinks.location_files import FILE_SCHEMA, _Rows, write_location_days
from airledger.sources.tables import SourceTables

SCHEMA = ("sensor_nodes_id long, day date, location_id long, sensors_id long, location string, datetime string, "
          "lat double, lon double, parameter string, units string, value double, datetime_utc timestamp")


def _records(spark):
    d = dt.date(2024, 3, 10)
    return spark.createDataFrame([
        (10, d, 10, 2, 'Quay "N", 4', "2024-03-10T01:00:00-05:00", 40.7, -73.9, "pm25", "µg/m³", 1e-05,
         dt.datetime(2024, 3, 10, 6)),
        (10, d, 10, 1, None, "2024-03-10T00:30:00-05:00", None, None, "o3", "ppm", None, dt.datetime(2024, 3, 10, 5, 30)),
        (10, d, 10, 1, None, "2024-03-10T00:15:00-05:00", 1.0, 2.0, "o3", "ppm", 12345678.9,
         dt.datetime(2024, 3, 10, 5, 15)),
        (11, d, 11, 3, "x", "2024-03-10T00:15:00+00:00", 1.0, 2.0, "o3", "ppm", 3.0, dt.datetime(2024, 3, 10, 0, 15)),
    ], SCHEMA)


def test_csv_bytes(spark, scratch):
    manifest = write_location_days(_records(spark), "csv", scratch).collect()
    assert sorted((m.sensor_nodes_id, m.records, m.error) for m in manifest) == [(10, 3, None), (11, 1, None)]
    path = f"{scratch}/records/csv/locationid=10/year=2024/month=03/location-10-20240310.csv"
    data = open(path, "rb").read()
    assert data == (
        '"location_id","sensors_id","location","datetime","lat","lon","parameter","units","value"\r\n'
        '10,1,"","2024-03-10T00:15:00-05:00",1.0,2.0,"o3","ppm",12345678.9\r\n'
        '10,1,"","2024-03-10T00:30:00-05:00","","","o3","ppm",""\r\n'
        '10,2,"Quay ""N"", 4","2024-03-10T01:00:00-05:00",40.7,-73.9,"pm25","µg/m³",1e-05\r\n'
    ).encode("utf-8")
    m = [x for x in manifest if x.sensor_nodes_id == 10][0]
    assert m.key == path and m.bytes == len(data)


def test_csv_lines_equal_those_of_the_csv_module():
    """All kinds of awkward values, made up for the test."""
    texts = ["a", 'q"x"', "", "né,\r\n", None, "µg/m³", "𝄞"]
    numbers = [0.0, -0.0, math.nan, math.inf, None, 1e16, 1e-07, 5e-324, 13.0, 0.1 + 0.2]
    rows = [[i % 3 or None, 2**62 - i, texts[i % 7], texts[i % 5], *(numbers[i * k % 10] for k in (1, 3)), texts[i % 4], "u", numbers[i % 9]]
            for i in range(200)]
    batch = pa.RecordBatch.from_pylist([dict(zip(FILE_SCHEMA.names, r)) for r in rows], schema=FILE_SCHEMA)
    for start, end in ((0, 200), (17, 60), (5, 5)):
        want = io.StringIO()
        csv.writer(want, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\r\n").writerows(
            [None if v != v else v for v in row] for row in rows[start:end])
        assert _Rows(batch).csv_bytes(start, end, header=False) == want.getvalue().encode()
    assert _Rows(batch.slice(17)).csv_bytes(0, 43, header=False) == _Rows(batch).csv_bytes(17, 60, header=False)


def test_listed_days_are_written_whole_from_one_shuffle(spark, scratch):
    rows = spark.range(3000).select(
        (F.col("id") % 10).alias("sensor_nodes_id"), F.lit(dt.date(2024, 3, 10)).alias("day"), F.lit(1).cast("long").alias("location_id"),
        F.col("id").alias("sensors_id"), *(F.lit("x").alias(c) for c in ("location", "datetime", "parameter", "units")),
        *(F.lit(1.5).alias(c) for c in ("lat", "lon", "value")), F.lit(dt.datetime(2024, 3, 10)).alias("datetime_utc"))
    only = rows.filter("sensor_nodes_id < 7").select("sensor_nodes_id", "day")  # each day many times
    manifest = write_location_days(rows, "csv", scratch, partitions=5, only=only)
    assert sorted((m.sensor_nodes_id, m.records) for m in manifest.collect()) == [(n, 300) for n in range(7)]


def test_gzip_and_parquet_round_trip(spark, scratch):
    write_location_days(_records(spark), "csv", f"{scratch}/a").collect()
    write_location_days(_records(spark), "csv.gz", f"{scratch}/b").collect()
    write_location_days(_records(spark), "parquet", f"{scratch}/c").collect()
    rel = "records/{f}/locationid=10/year=2024/month=03/location-10-20240310.{f}"
    plain = open(f"{scratch}/a/" + rel.format(f="csv"), "rb").read()
    packed = open(f"{scratch}/b/" + rel.format(f="csv.gz"), "rb").read()
    assert gzip.decompress(packed) == plain
    table = pq.read_table(f"{scratch}/c/" + rel.format(f="parquet"))
    assert table.column_names[:3] == ["location_id", "sensors_id", "location"] and table.num_rows == 3
    # rewriting gives the same bytes
    write_location_days(_records(spark), "csv.gz", f"{scratch}/b").collect()
    assert open(f"{scratch}/b/" + rel.format(f="csv.gz"), "rb").read() == packed
    assert not [n for n in os.listdir(os.path.dirname(f"{scratch}/b/" + rel.format(f="csv.gz"))) if n.startswith(".")]


def test_unsupported_format_fails_before_writing(spark, scratch):
    with pytest.raises(ValueError):
        write_location_days(_records(spark), "json", scratch)
    assert os.listdir(scratch) == []


def test_unwritable_target_is_reported(spark, scratch):
    blocker = f"{scratch}/records"
    open(blocker, "w").close()  # a file where the records folder should go
    manifest = write_location_days(_records(spark), "csv", scratch).collect()
    assert all(m.error is not None and m.key is None and m.records is None for m in manifest)


def test_several_formats_from_one_pass(spark, scratch):
    from airledger.sinks.location_files import decode, file_bytes, write_location_days

    T = dt.datetime
    rows = spark.createDataFrame(
        [(7, dt.date(2024, 3, 10), 7, 70, "site", "2024-03-10T01:00:00-05:00", 1.0, 2.0, "pm25", "ug/m3", 3.5,
          T(2024, 3, 10, 6)),
         (7, dt.date(2024, 3, 10), 7, 70, "site", "2024-03-10T02:00:00-05:00", 1.0, 2.0, "pm25", "ug/m3",
          float("nan"), T(2024, 3, 10, 7)),
         (8, dt.date(2024, 3, 11), 8, 80, "other", "2024-03-11T00:00:00Z", None, None, "o3", "ppm", None,
          T(2024, 3, 11))],
        "sensor_nodes_id long, day date, location_id long, sensors_id long, location string, datetime string, "
        "lat double, lon double, parameter string, units string, value double, datetime_utc timestamp")
    both = {(r.sensor_nodes_id, r.format): r for r in
            write_location_days(rows, ["csv", "parquet"], f"{scratch}/both").collect()}
    assert sorted(both) == [(7, "csv"), (7, "parquet"), (8, "csv"), (8, "parquet")]
    for fmt in ("csv", "parquet"):
        alone = {r.sensor_nodes_id: r for r in write_location_days(rows, fmt, f"{scratch}/{fmt}").collect()}
        for node, r in alone.items():
            pair = both[(node, fmt)]
            assert (pair.records, pair.bytes, pair.error) == (r.records, r.bytes, None)
            assert file_bytes(pair.key) == file_bytes(r.key)
    assert len(decode(file_bytes(both[(7, "csv")].key), "csv")) == 2


def _in_pieces(spark, records):
    """The three readings of site 10 in three pieces, in the order of the file."""
    pieces = [(10, 1, dt.datetime(2024, 3, 10, 5, 15), 0, 3), (10, 1, dt.datetime(2024, 3, 10, 5, 30), 1, 3),
              (10, 2, dt.datetime(2024, 3, 10, 6), 2, 3), (11, 3, dt.datetime(2024, 3, 10, 0, 15), 0, 1)]
    return records.join(spark.createDataFrame(
        pieces, "sensor_nodes_id long, sensors_id long, datetime_utc timestamp, piece int, pieces int"),
        ["sensor_nodes_id", "sensors_id", "datetime_utc"])


def test_pieces_make_one_file(spark, scratch):
    from airledger.sinks.location_files import decode, file_bytes

    formats = ["csv", "csv.gz", "parquet"]
    whole = {(m.sensor_nodes_id, m.format): m for m in write_location_days(_records(spark), formats, f"{scratch}/whole").collect()}
    parts = write_location_days(_in_pieces(spark, _records(spark)), formats, f"{scratch}/parts").collect()
    assert sorted((m.sensor_nodes_id, m.format, m.records, m.error) for m in parts) == sorted((*k, m.records, None) for k, m in whole.items())
    for m in parts:
        data, one = file_bytes(m.key), file_bytes(whole[m.sensor_nodes_id, m.format].key)
        assert len(data) == m.bytes and decode(data, m.format).equals(decode(one, m.format))
        if m.format == "csv":
            assert data == one
    assert pq.ParquetFile(f"{scratch}/parts/records/parquet/locationid=10/year=2024/month=03/location-10-20240310.parquet").num_row_groups == 3
    assert not [n for d, _, names in os.walk(f"{scratch}/parts") for n in names if n.startswith(".") and not n.endswith(".crc")]


def test_a_write_that_fails_midway_leaves_the_old_file(spark, scratch):
    from airledger.sinks.location_files import FILE_SCHEMA, _write_partition

    day = dt.date(2024, 3, 10)

    def batch(value, kind):
        row = {"sensor_nodes_id": 10, "day": day, "piece": 0, "pieces": 1, "location_id": 10, "value": value}
        columns = {n: pa.array([row.get(n)], kind if n == "value" else None) for n in ["sensor_nodes_id", "day", "piece", "pieces", *FILE_SCHEMA.names]}
        return pa.RecordBatch.from_pydict(columns)

    for fmt in ("csv", "csv.gz", "parquet"):
        write = lambda *batches: [r for m in _write_partition(iter(batches), (fmt,), scratch, scratch, "run") for r in m.to_pylist()]
        key = write(batch(1.0, pa.float64()))[0]["key"]
        before = open(key, "rb").read()
        failed = write(batch(2.0, pa.float64()), batch("no number", pa.string()))[0]
        assert failed["error"] and failed["key"] is None and open(key, "rb").read() == before
        assert os.listdir(os.path.dirname(key)) == [os.path.basename(key)]


def test_a_site_day_has_one_writer_after_any_join(spark, data_dir, scratch):
    """Spark may turn a join on the same keys into a broadcast join once it knows how small the days are."""
    t = SourceTables(spark, f"{data_dir}/sf0.01")
    located = records.located_readings(t.measurements.repartition(4), records.dimension_from(spark, t))
    rows = records.export_projection(located.withColumn("datetime_utc", F.col("datetime")), keep=("sensor_nodes_id", "day", "datetime_utc"))
    adaptive = "spark.sql.adaptive"
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", f"{adaptive}.autoBroadcastJoinThreshold": "10m",
                f"{adaptive}.coalescePartitions.enabled": "false"}  # as with more rows than fit one task
    before = {n: spark.conf.get(n, None) for n in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        wanted = records.restrict_to_days(rows, records.location_days(spark, t))
        found = write_location_days(wanted, "csv", scratch).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert {(r.sensor_nodes_id, r.day): r.records for r in found} == {
        (r.sensor_nodes_id, r.day): r.records for r in records.location_days(spark, t).collect()}
    assert len(found) == len({r.key for r in found})
