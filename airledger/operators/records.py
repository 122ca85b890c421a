"""Published record rows: the sensor dimension, local-day assignment and export projections.

The plan for every export is one scan of ``measurements`` joined on ``sensors_id`` to a
flattened sensor dimension. ``join_dimension`` counts the dimension first and broadcasts it
only when it has at most ``BROADCAST_MAX_ROWS`` rows; beyond that it is a shuffle join, in
which AQE splits the partition of a hot sensor. Left to itself the planner may broadcast
the fact table instead when its files are small, which stops working as it grows. Only the
two tables that never grow (measurands, timezones) are broadcast unconditionally.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions import localtime as lt
from airledger.operators.zones import usable_zones

EXPORT_COLUMNS = [
    "location_id", "sensors_id", "location", "datetime", "lat", "lon", "parameter", "units", "value",
]

ENRICHED_COLUMNS = [
    "location_id", "sensors_id", "measurands_id", "location", "country", "ismobile", "sensor",
    "datetime", "parameter", "units", "value", "lon", "lat", "provider",
]


def location_label(site_name, sensor_systems_id):
    """'{site_name}-{sensor_systems_id}'; null when the site has no name (blanks kept)."""
    return F.concat(site_name, F.lit("-"), sensor_systems_id.cast("string"))


def _dimension(sensors: DataFrame, measurands: DataFrame, sensor_systems: DataFrame,
               sensor_nodes: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        sensors.join(F.broadcast(measurands), "measurands_id")
        .join(sensor_systems, "sensor_systems_id")
        .join(sensor_nodes, "sensor_nodes_id")
        .join(F.broadcast(zones), F.col("timezones_id") == F.col("gid"))
    )


def sensor_dimension(spark: SparkSession, sensors: DataFrame, measurands: DataFrame,
                     sensor_systems: DataFrame, sensor_nodes: DataFrame,
                     timezones: DataFrame) -> DataFrame:
    """One row per sensor that has a measurand, a system, a site and a zone."""
    zones = timezones.select("gid", "tzid")
    return _dimension(sensors, measurands, sensor_systems, sensor_nodes, zones).select(
        "sensors_id",
        F.col("source_id").alias("sensor"),
        location_label(F.col("site_name"), F.col("sensor_systems_id")).alias("location"),
        "measurands_id",
        "measurand",
        "units",
        "sensor_nodes_id",
        F.col("geom.x").alias("lon"),
        F.col("geom.y").alias("lat"),
        "ismobile",
        F.col("tzid").alias("tz"),
    )


def publishable_sensors(spark: SparkSession, sensors: DataFrame, measurands: DataFrame,
                        sensor_systems: DataFrame, sensor_nodes: DataFrame,
                        timezones: DataFrame) -> DataFrame:
    """The sensor dimension with everything an export row needs, zones resolved for Spark.

    Sites whose zone name Spark does not know are left out here (``unusable_sites`` reports
    them as 'bad_zone'); every other local-time expression downstream is then safe.
    """
    zones = usable_zones(spark, timezones)
    return _dimension(sensors, measurands, sensor_systems, sensor_nodes, zones).select(
        "sensors_id",
        "measurands_id",
        "sensor_nodes_id",
        F.col("source_id").alias("sensor"),
        location_label(F.col("site_name"), F.col("sensor_systems_id")).alias("location"),
        "measurand",
        "units",
        F.col("geom.x").alias("node_lon"),
        F.col("geom.y").alias("node_lat"),
        "ismobile",
        "country",
        "provider",
        "tz",
    )


def dimension_from(spark: SparkSession, t) -> DataFrame:
    """``publishable_sensors`` over a ``SourceTables``-like object."""
    return publishable_sensors(spark, t.sensors, t.measurands, t.sensor_systems, t.sensor_nodes,
                               t.timezones)


# Largest dimension broadcast to every task: about 200 bytes a row, so at most ~100 MB.
BROADCAST_MAX_ROWS = 500_000


# Outcomes of size checks, per dimension plan and the files it reads, so that a job joining
# the same dimension several times counts it once.
_size_checks: dict[tuple, bool] = {}


def fits_broadcast(dimension: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dimension`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    check = (dimension.semanticHash(), tuple(sorted(dimension.inputFiles())), max_rows)
    if check not in _size_checks:
        _size_checks[check] = dimension.limit(max_rows + 1).count() <= max_rows
    return _size_checks[check]


def join_dimension(fact: DataFrame, dimension: DataFrame, key: str | list[str], how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only under a checked size.

    Parquet packs long lists of keys so well that Spark itself would take them for short ones and broadcast them.
    """
    small = fits_broadcast(dimension, max_rows)
    return fact.join(F.broadcast(dimension) if small else dimension.hint("merge"), key, how)


def located_readings(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Readings of publishable sensors with the owning site and local ``day``."""
    return join_dimension(readings, dimension, "sensors_id").withColumn(
        "day", lt.reading_day(F.col("datetime"), F.col("tz"))
    )


def resolve_coordinates(prefix: str = "") -> tuple:
    """lat, lon: the reading's own for mobile sites, even if null; else the site's."""
    mobile = F.col("ismobile")
    lat = F.when(mobile, F.col("lat")).otherwise(F.col("node_lat"))
    lon = F.when(mobile, F.col("lon")).otherwise(F.col("node_lon"))
    return lat.alias(f"{prefix}lat"), lon.alias(f"{prefix}lon")


def export_projection(located: DataFrame, keep: Iterable[str] = ("day",)) -> DataFrame:
    """The nine published columns, in order, plus ``keep``."""
    lat, lon = resolve_coordinates()
    return located.select(
        F.col("sensor_nodes_id").alias("location_id"),
        "sensors_id",
        "location",
        lt.format_local_time(F.col("datetime"), F.col("tz")).alias("datetime"),
        lat,
        lon,
        F.col("measurand").alias("parameter"),
        "units",
        "value",
        *keep,
    )


def restrict_to_days(located: DataFrame, days: DataFrame) -> DataFrame:
    """Keep readings whose (sensor_nodes_id, day) is in ``days``."""
    return located.join(days.select("sensor_nodes_id", "day").distinct(), ["sensor_nodes_id", "day"],
                        "left_semi")


def pushdown_window(readings: DataFrame, first_day, last_day) -> DataFrame:
    """Literal UTC bounds that hold local days first..last, for the Parquet scan."""
    lo, hi = lt.local_days_utc_window(lt.as_date(first_day), lt.as_date(last_day))
    return readings.filter(
        (F.col("datetime") > lt.instant_lit(lo)) & (F.col("datetime") <= lt.instant_lit(hi))
    )


def export_records(spark: SparkSession, t) -> DataFrame:
    """Every published record row with its local ``day``, exactly as the files carry it."""
    return export_projection(located_readings(t.measurements, dimension_from(spark, t)))


def enriched_measurements(spark: SparkSession, t, sensor_nodes_id: int, day) -> DataFrame:
    """The fourteen-column rows of one location-day."""
    d = lt.as_date(day)
    dim = dimension_from(spark, t).filter(F.col("sensor_nodes_id") == F.lit(sensor_nodes_id))
    readings = pushdown_window(t.measurements, d, d)
    located = located_readings(readings, dim).filter(F.col("day") == F.lit(d))
    lat, lon = resolve_coordinates()
    return located.select(
        F.col("sensor_nodes_id").alias("location_id"),
        "sensors_id",
        "measurands_id",
        "location",
        "country",
        "ismobile",
        "sensor",
        lt.format_local_time(F.col("datetime"), F.col("tz")).alias("datetime"),
        F.col("measurand").alias("parameter"),
        "units",
        "value",
        lon,
        lat,
        "provider",
    )


def day_sizes(located: DataFrame) -> DataFrame:
    """Records, distinct sensors and first and last reading per location-day."""
    return located.groupBy("sensor_nodes_id", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("sensors_id").alias("sensors"),
        F.min("datetime").alias("first_reading"),
        F.max("datetime").alias("last_reading"),
    )


def location_day_sizes(spark: SparkSession, t) -> DataFrame:
    """Number of published records per location and local day."""
    return day_sizes(located_readings(t.measurements.select("sensors_id", "datetime"),
                                      dimension_from(spark, t).select("sensors_id", "sensor_nodes_id", "tz")))


HOUR_MICROS = 3_600_000_000


def _elapsed_hours(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded up."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier) + F.lit(HOUR_MICROS - 1)) / F.lit(HOUR_MICROS))


def day_coverage(located: DataFrame) -> DataFrame:
    """How many hours of each location-day hold at least one reading.

    A reading falls in hour k = ceil((reading - local midnight) / 1 hour) of its local day,
    so hours are counted as elapsed time: the repeated hour of an autumn clock change
    counts twice and the skipped spring hour not at all. ``hours_in_day`` is 23, 24 or 25.
    The distinct counts are combined map-side, so a site-day with most of the readings
    still shuffles at most one row per hour and per sensor from each task.
    """
    start = lt.day_start_utc(F.col("day"), F.col("tz"))
    hour = _elapsed_hours(F.col("datetime"), start)
    counted = located.groupBy("sensor_nodes_id", "day", "tz").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("sensors_id").alias("sensors"),
        F.countDistinct(hour).alias("hours_covered"),
    )
    hours_in_day = _elapsed_hours(lt.day_end_utc(F.col("day"), F.col("tz")), start)
    return counted.select(
        "sensor_nodes_id", "day", "records", "sensors", "hours_covered",
        hours_in_day.cast("int").alias("hours_in_day"),
        (F.col("hours_covered") / hours_in_day).alias("coverage"),
    )


def location_day_coverage(spark: SparkSession, t) -> DataFrame:
    """Hours with readings per location and local day, against the hours the day has."""
    return day_coverage(located_readings(t.measurements.select("sensors_id", "datetime"),
                                         dimension_from(spark, t).select("sensors_id", "sensor_nodes_id", "tz")))


#: Readings of one site-day that a single task writes.
PIECE_ROWS = 2_000_000


def busy_sites(readings: DataFrame, dimension: DataFrame, rows: int) -> DataFrame:
    """Sites with more than ``rows`` readings; only they can have a site-day of that size. Reads no time and computes no days."""
    owners = dimension.select("sensors_id", "sensor_nodes_id")
    return join_dimension(readings.select("sensors_id"), owners, "sensors_id").groupBy("sensor_nodes_id").count().filter(
        F.col("count") > rows).select("sensor_nodes_id")


def large_days(located: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Site-days of more than ``piece_rows`` readings."""
    key = ["sensor_nodes_id", "day"]
    return located.groupBy(*key).count().filter(F.col("count") > piece_rows).select(*key)


def large_day_pieces(located: DataFrame, piece_rows: int = PIECE_ROWS, large: DataFrame | None = None) -> DataFrame:
    """How to cut site-days of more than ``piece_rows`` readings: ``piece`` and ``pieces`` for each sensor and minute.

    Pieces follow the order of the file, by sensor and time, and hold about ``piece_rows`` readings each. ``large`` lists
    the site-days to cut, if they are known.
    """
    key = ["sensor_nodes_id", "day"]
    large = large_days(located, piece_rows) if large is None else large
    slots = located.join(large, key, "left_semi").groupBy(*key, "sensors_id", _minute("datetime").alias("minute")).count()
    day = Window.partitionBy(*key)
    before = F.sum("count").over(day.orderBy("sensors_id", "minute")) - F.col("count")
    return slots.withColumn("piece", F.floor(before / F.lit(piece_rows)).cast("int")).select(
        *key, "sensors_id", "minute", "piece", (F.max("piece").over(day) + 1).alias("pieces"))


def with_pieces(located: DataFrame, pieces: DataFrame) -> DataFrame:
    """Located readings with the ``piece`` they belong to and how many ``pieces`` their site-day has; most have one."""
    one = F.coalesce(F.col("pieces"), F.lit(1)).alias("pieces")
    return located.withColumn("minute", _minute("datetime")).join(
        pieces, ["sensor_nodes_id", "day", "sensors_id", "minute"], "left"
    ).select(*located.columns, F.coalesce("piece", F.lit(0)).alias("piece"), one)


def _minute(instant: str) -> Column:
    return F.date_trunc("minute", F.col(instant))


def location_days(spark: SparkSession, t, readings: DataFrame | None = None) -> DataFrame:
    """``sensor_nodes_id, day, records, latest_added`` for every location-day with readings."""
    readings = t.measurements if readings is None else readings
    dim = dimension_from(spark, t).select("sensors_id", "sensor_nodes_id", "tz")
    return located_readings(readings.select("sensors_id", "datetime", "added_on"), dim).groupBy(
        "sensor_nodes_id", "day"
    ).agg(F.count(F.lit(1)).alias("records"), F.max("added_on").alias("latest_added"))


def utc_day_readings(readings: DataFrame, day) -> DataFrame:
    """Readings of UTC day D: D 00:00 < datetime <= D+1 00:00; midnight goes to D-1."""
    lo, hi = lt.utc_day_bounds(lt.as_date(day))
    return readings.filter(
        (F.col("datetime") > lt.instant_lit(lo)) & (F.col("datetime") <= lt.instant_lit(hi))
    )
