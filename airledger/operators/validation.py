"""Validation: sensors and readings that can never reach a published file.

A sensor is unusable for the first of these reasons: its measurand is unknown, its system is
unknown, the system's site is unknown, the site has no zone (null or not a known gid), or the
zone name is one Spark cannot convert with. Readings of such sensors, and readings of sensors
that are not in ``sensors`` at all, are unpublishable; they can be quarantined for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.records import join_dimension
from airledger.operators.zones import zones_with_names

QUARANTINE_COLUMNS = ["sensors_id", "datetime", "value", "lat", "lon", "added_on", "reason"]


def unusable_sensors(spark: SparkSession, sensors: DataFrame, measurands: DataFrame,
                     sensor_systems: DataFrame, sensor_nodes: DataFrame,
                     timezones: DataFrame) -> DataFrame:
    """``sensors_id, sensor_nodes_id, reason`` for every sensor that cannot be published."""
    zones = zones_with_names(spark, timezones).select("gid", F.col("valid").alias("zone_valid"))
    m = measurands.select("measurands_id", F.lit(True).alias("has_measurand"))
    y = sensor_systems.select("sensor_systems_id", "sensor_nodes_id", F.lit(True).alias("has_system"))
    n = sensor_nodes.select(F.col("sensor_nodes_id").alias("node_id"), "timezones_id",
                            F.lit(True).alias("has_site"))
    joined = (
        sensors.select("sensors_id", "measurands_id", "sensor_systems_id")
        .join(F.broadcast(m), "measurands_id", "left")
        .join(y, "sensor_systems_id", "left")
        .join(n, F.col("sensor_nodes_id") == F.col("node_id"), "left")
        .join(F.broadcast(zones), F.col("timezones_id") == F.col("gid"), "left")
    )
    reason = (
        F.when(F.col("has_measurand").isNull(), "no_measurand")
        .when(F.col("has_system").isNull(), "no_system")
        .when(F.col("has_site").isNull(), "no_site")
        .when(F.col("gid").isNull(), "no_zone")
        .when(~F.col("zone_valid"), "bad_zone")
    )
    site_known = F.col("has_measurand").isNotNull() & F.col("has_system").isNotNull() & F.col(
        "has_site").isNotNull()
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "sensors_id",
            F.when(site_known, F.col("sensor_nodes_id")).alias("sensor_nodes_id"),
            "reason",
        )
    )


def unpublishable(spark: SparkSession, t) -> DataFrame:
    """Readings that can never be published, each with its reason."""
    bad = unusable_sensors(spark, t.sensors, t.measurands, t.sensor_systems, t.sensor_nodes,
                           t.timezones).select("sensors_id", "reason")
    # One row per known sensor: its reason, or null when it is publishable.
    known = t.sensors.select("sensors_id").join(bad, "sensors_id", "left").withColumn(
        "known", F.lit(True)
    )
    return (
        join_dimension(t.measurements, known, "sensors_id", "left")
        .withColumn("reason", F.when(F.col("known").isNull(), F.lit("unknown_sensor"))
                    .otherwise(F.col("reason")))
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def write_quarantine(flagged: DataFrame, path: str) -> None:
    """Write unpublishable readings as a new Parquet table partitioned by reason; ``path`` must not exist."""
    flagged.write.partitionBy("reason").parquet(path)


def summarise_quarantine(quarantined: DataFrame) -> DataFrame:
    """Readings, first and last arrival per (sensor, reason)."""
    return quarantined.groupBy("sensors_id", "reason").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("added_on").alias("first_added"),
        F.max("added_on").alias("last_added"),
    ).select("sensors_id", "reason", "readings", "first_added", "last_added")
