"""The location-day inventory: non-null values per site and UTC day, by its own rules.

Unlike the export, the inventory needs no zone, counts a reading once per ``versions`` row
of its sensor, leaves out sensors listed in ``stale_versions`` with SQL ``NOT IN`` semantics
(a null in that list removes every row), and uses the UTC date of ``datetime - 1 second``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import localtime as lt
from airledger.operators.records import join_dimension


def not_in(df: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN ``excluded.key``, null-aware as in SQL.

    A plain anti join on the key, plus an anti join on a constant against at most one row
    that exists only when ``excluded`` holds a null: that row removes everything.
    """
    keep = df.join(excluded.filter(F.col(key).isNotNull()).select(key).distinct(), key, "left_anti")
    has_null = excluded.filter(F.col(key).isNull()).select(F.lit(1).alias("_null_key")).limit(1)
    return (
        keep.withColumn("_null_key", F.lit(1))
        .join(F.broadcast(has_null), "_null_key", "left_anti")
        .drop("_null_key")
    )


def location_day_counts(t) -> DataFrame:
    dim = (
        t.sensors.select("sensors_id", "measurands_id", "sensor_systems_id")
        .join(F.broadcast(t.measurands.select("measurands_id")), "measurands_id")
        .join(t.sensor_systems, "sensor_systems_id")
        .join(t.sensor_nodes.select("sensor_nodes_id"), "sensor_nodes_id")
        .select("sensors_id", "sensor_nodes_id")
    )
    dim = not_in(dim, t.stale_versions, "sensors_id")
    # Each versions row of a sensor repeats its readings; a sensor without one counts once.
    copies = t.versions.groupBy("sensors_id").agg(F.count(F.lit(1)).alias("copies"))
    dim = dim.join(copies, "sensors_id", "left").select(
        "sensors_id", "sensor_nodes_id", F.coalesce("copies", F.lit(1)).alias("copies")
    )
    readings = t.measurements.select("sensors_id", "datetime", "value")
    return (
        join_dimension(readings, dim, "sensors_id")
        .withColumn("day", lt.utc_reading_day(F.col("datetime")))
        .groupBy("sensor_nodes_id", "day")
        .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("copies")).otherwise(0)).cast("long").alias("n"))
    )
