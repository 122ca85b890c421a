"""Declared schemas of the archive's source tables and a reader for them.

Schemas are declared, never inferred. Each table is a Parquet dataset named after the table
under one root folder; ``read_table`` selects the declared columns so that the scan reads only
what the schema names and later projections prune further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airledger.session import utc_session

GEOM = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

GRANT = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("permission", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "measurements": T.StructType([
        T.StructField("sensors_id", T.LongType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("added_on", T.TimestampType()),
    ]),
    "sensors": T.StructType([
        T.StructField("sensors_id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("measurands_id", T.IntegerType()),
        T.StructField("sensor_systems_id", T.LongType()),
    ]),
    "measurands": T.StructType([
        T.StructField("measurands_id", T.IntegerType()),
        T.StructField("measurand", T.StringType()),
        T.StructField("units", T.StringType()),
    ]),
    "sensor_systems": T.StructType([
        T.StructField("sensor_systems_id", T.LongType()),
        T.StructField("sensor_nodes_id", T.LongType()),
    ]),
    "sensor_nodes": T.StructType([
        T.StructField("sensor_nodes_id", T.LongType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("geom", GEOM),
        T.StructField("ismobile", T.BooleanType()),
        T.StructField("timezones_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("provider", T.StringType()),
    ]),
    "timezones": T.StructType([
        T.StructField("gid", T.IntegerType()),
        T.StructField("tzid", T.StringType()),
    ]),
    "versions": T.StructType([T.StructField("sensors_id", T.LongType())]),
    "stale_versions": T.StructType([T.StructField("sensors_id", T.LongType())]),
    "export_logs": T.StructType([
        T.StructField("sensor_nodes_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("records", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("modified_on", T.TimestampType()),
        T.StructField("queued_on", T.TimestampType()),
        T.StructField("exported_on", T.TimestampType()),
        T.StructField("checked_on", T.TimestampType()),
        T.StructField("has_error", T.BooleanType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("metadata", T.StringType()),
    ]),
    "archive_objects": T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("grants", T.ArrayType(GRANT)),
    ]),
    "access_log_lines": T.StructType([
        T.StructField("log", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "source_lines": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
}

LEDGER_COLUMNS = [f.name for f in SCHEMAS["export_logs"].fields]
LEDGER_SCHEMA = SCHEMAS["export_logs"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    utc_session(spark)
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


class SourceTables:
    """Lazy access to every source table under one root; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
