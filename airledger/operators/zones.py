"""Zone handling: which zone names Spark can use, complete days and offsets by zone.

Spark raises on a zone name it does not know, so every local-time expression runs only on
zones that passed ``usable_zones``. The set of names is the JVM's own list (about 600
entries, fixed by the runtime, not by the data), so broadcasting it is always cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger.functions import localtime as lt


def known_zone_names(spark: SparkSession) -> DataFrame:
    """One row per region zone name the Spark runtime accepts (column ``zone``)."""
    try:
        names = sorted(str(z) for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        import zoneinfo

        names = sorted(zoneinfo.available_timezones())
    schema = T.StructType([T.StructField("zone", T.StringType(), False)])
    return spark.createDataFrame([(n,) for n in names], schema)


def zones_with_names(spark: SparkSession, timezones: DataFrame) -> DataFrame:
    """timezones plus ``tz`` (the name without a 'posix/' prefix) and ``valid``."""
    known = F.broadcast(known_zone_names(spark))
    return (
        timezones.withColumn("tz", lt.zone_name(F.col("tzid")))
        .join(known, F.col("tz") == known.zone, "left")
        .withColumn("valid", F.col("zone").isNotNull())
        .drop("zone")
    )


def usable_zones(spark: SparkSession, timezones: DataFrame) -> DataFrame:
    """Zones whose name Spark can convert with: ``gid, tzid, tz``. The table does not grow."""
    return zones_with_names(spark, timezones).filter("valid").select("gid", "tzid", "tz")


def node_zones(spark: SparkSession, sensor_nodes: DataFrame, timezones: DataFrame) -> DataFrame:
    """``sensor_nodes_id, tz`` for every site whose zone exists and is usable."""
    zones = F.broadcast(usable_zones(spark, timezones))
    return sensor_nodes.select("sensor_nodes_id", "timezones_id").join(
        zones, F.col("timezones_id") == zones.gid
    ).select("sensor_nodes_id", "tz")


def with_day_end(ledger: DataFrame, zones_of_nodes: DataFrame) -> DataFrame:
    """Ledger rows of sites with a zone, plus ``tz`` and ``day_end`` (next local midnight)."""
    return ledger.join(zones_of_nodes, "sensor_nodes_id").withColumn(
        "day_end", lt.day_end_utc(F.col("day"), F.col("tz"))
    )


def complete_days(spark: SparkSession, ledger: DataFrame, sensor_nodes: DataFrame,
                  timezones: DataFrame, as_of) -> DataFrame:
    """Ledger location-days whose local day has ended by ``as_of``, with that end instant."""
    return (
        with_day_end(ledger.select("sensor_nodes_id", "day"), node_zones(spark, sensor_nodes, timezones))
        .filter(F.col("day_end") <= lt.instant_lit(as_of))
        .select("sensor_nodes_id", "day", "day_end")
    )


def zones_by_offset(spark: SparkSession, timezones: DataFrame, sensor_nodes: DataFrame,
                    as_of) -> DataFrame:
    """Zones used by sites grouped by their UTC offset at ``as_of``, with the site count."""
    zones = usable_zones(spark, timezones).filter(~F.col("tzid").contains("posix"))
    sites = sensor_nodes.select("timezones_id").join(
        F.broadcast(zones), F.col("timezones_id") == zones.gid
    )
    at = lt.instant_lit(as_of)
    return (
        sites.withColumn("offset_minutes", (lt.offset_seconds(at, F.col("tz")) / 60).cast("int"))
        .groupBy("offset_minutes")
        .agg(
            F.sort_array(F.collect_set("tzid")).alias("zones"),
            F.count(F.lit(1)).alias("sites"),
        )
        .orderBy("offset_minutes")
    )
