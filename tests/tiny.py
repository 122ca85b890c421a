"""A tiny made-up archive written as Parquet tables, with the awkward rows on purpose."""

import datetime as dt

from airledger.sources.tables import SCHEMAS

T = dt.datetime


def rows():
    return {
        "timezones": [(1, "America/New_York"), (2, "posix/America/Denver"), (3, "Asia/Tehran"), (4, "Not/AZone")],
        "measurands": [(1, "pm25", "µg/m³"), (2, "o3", "ppm")],
        "sensor_nodes": [
            # fixed site in New York with a comma and a quote in its name
            (10, 'Quay "North", Berth 4', {"x": -73.9, "y": 40.7}, False, 1, "US", "Civic"),
            # mobile site without geometry
            (20, "Rover", None, True, 2, "US", "SkyPatch"),
            # null mobility, null name, Tehran
            (30, None, {"x": 51.4, "y": 35.7}, None, 3, "IR", None),
            # no zone, unknown zone, zone Spark cannot use
            (40, "Nowhere", {"x": 0.0, "y": 0.0}, False, None, "XX", "P"),
            (50, "Lost", {"x": 0.0, "y": 0.0}, False, 99, "XX", "P"),
            (60, "Bad", {"x": 0.0, "y": 0.0}, False, 4, "XX", "P"),
        ],
        "sensor_systems": [(100, 10), (200, 20), (300, 30), (400, 40), (500, 50), (600, 60), (700, 70)],
        "sensors": [
            (1001, "a", 1, 100), (1002, "b", 2, 100), (2001, "rover", 1, 200), (3001, None, 2, 300),
            (4001, "x", 1, 400), (5001, "x", 1, 500), (6001, "x", 1, 600),
            (7001, "x", 1, 700),   # system whose site is missing
            (8001, "x", 9, 100),   # unknown measurand
            (9001, "x", 1, 999),   # unknown system
        ],
        "measurements": [
            # New York: exactly midnight (belongs to the day before), just after, a repeat, a null value
            (1001, T(2024, 3, 10, 5, 0), 1.5, None, None, T(2024, 3, 10, 6)),
            (1001, T(2024, 3, 10, 5, 0, 0, 500000), 2.0, None, None, T(2024, 3, 10, 6)),
            (1001, T(2024, 3, 10, 5, 0, 0, 500000), 2.0, None, None, T(2024, 3, 10, 6)),
            (1002, T(2024, 3, 11, 4, 0), None, None, None, T(2024, 3, 20, 0)),
            (1002, T(2024, 3, 10, 12, 0), float("nan"), None, None, T(2024, 3, 10, 13)),
            # mobile with and without a position
            (2001, T(2024, 3, 10, 12, 0), 7.0, 39.7, -105.0, T(2024, 3, 10, 12, 5)),
            (2001, T(2024, 3, 10, 13, 0), 8.0, None, None, T(2024, 3, 10, 13, 5)),
            # Tehran just after local midnight
            (3001, T(2024, 1, 14, 20, 31), 3.0, None, None, T(2024, 1, 14, 21)),
            # sites that cannot be published, and a sensor nobody knows
            (4001, T(2024, 3, 10, 12), 1.0, None, None, T(2024, 3, 10, 13)),
            (5001, T(2024, 3, 10, 12), 1.0, None, None, T(2024, 3, 10, 13)),
            (6001, T(2024, 3, 10, 12), 1.0, None, None, T(2024, 3, 10, 13)),
            (12345, T(2024, 3, 10, 12), 1.0, None, None, T(2024, 3, 10, 13)),
        ],
        "versions": [(1001,), (1001,)],
        "stale_versions": [(1002,)],
        "export_logs": [
            (10, dt.date(2024, 3, 9), 5, "s3://open-sensor-archive/records/csv.gz/country=us/locationid=10/location-10-20240309.csv.gz",
             T(2024, 3, 10), None, T(2024, 3, 11), None, None, 0, '{"msec": 12}'),
            (10, dt.date(2024, 3, 10), None, None, T(2024, 3, 20), T(2024, 3, 21), None, None, None, None, None),
            (20, dt.date(2024, 3, 10), 1, "records/csv.gz/locationid=20/year=2024/month=03/location-20-20240310",
             T(2024, 3, 12), None, T(2024, 3, 11), T(2024, 3, 13), True, 1,
             '{"msec": 7, "error": "AccessDenied", "message": "Access Denied", "at": "2024-03-11T00:00:00+00:00"}'),
            (30, dt.date(2024, 1, 15), None, None, None, T(2024, 4, 16, 11, 50), None, None, None, None, None),
        ],
        "archive_objects": [
            ("records/csv.gz/country=us/locationid=10/location-10-20240309.csv.gz", 100, T(2024, 3, 11),
             [{"uri": "group/AllUsers", "permission": "READ"}]),
            ("records/csv.gz/locationid=20/year=2024/month=03/location-20-20240310.csv.gz", 0, T(2024, 3, 11),
             [{"uri": "group/AllUsers", "permission": "FULL_CONTROL"}, {"uri": "group/AllUsers", "permission": "READ"}]),
            ("measurements/measurements_v1_2024031000_2024031100.csv.gz", 2048, T(2024, 3, 11), None),
            ("measurements/measurements_v1_2024023000_2024030100.csv.gz", 2048, T(2024, 3, 1), None),
            ("testing/measurements_v0_20240310000000_20240311000000.csv.gz", 1024, T(2024, 3, 11), []),
            ("measurements/", 0, T(2024, 3, 1), None),
            ("README", 10, T(2024, 3, 1), None),
        ],
        "access_log_lines": [],
        "source_lines": [],
    }


def write(spark, folder: str) -> str:
    for name, data in rows().items():
        spark.createDataFrame(data, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
