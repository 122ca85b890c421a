"""Record-level jobs over a folder of source tables: each takes (spark, root, **inputs).

``root`` is the folder that holds one Parquet dataset per source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.defaults import AS_OF, SAMPLE_DAY, SAMPLE_NODE
from airledger.operators import inventory, records, validation, zones
from airledger.sources.tables import SourceTables


def export_records(spark: SparkSession, root: str) -> DataFrame:
    """Every published record row with its local day."""
    return records.export_records(spark, SourceTables(spark, root))


def sensor_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per fully described sensor."""
    t = SourceTables(spark, root)
    return records.sensor_dimension(spark, t.sensors, t.measurands, t.sensor_systems,
                                    t.sensor_nodes, t.timezones)


def enriched_measurements(spark: SparkSession, root: str, sensor_nodes_id: int = SAMPLE_NODE,
                          day=SAMPLE_DAY) -> DataFrame:
    """The fourteen-column rows of one location-day."""
    return records.enriched_measurements(spark, SourceTables(spark, root), sensor_nodes_id, day)


def location_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each published daily file: local hours that hold readings, of 23, 24 or 25."""
    return records.location_day_coverage(spark, SourceTables(spark, root))


def location_day_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Records, sensors and first and last reading per location-day."""
    return records.location_day_sizes(spark, SourceTables(spark, root))


def utc_day_readings(spark: SparkSession, root: str, day=SAMPLE_DAY) -> DataFrame:
    """Readings of one UTC day under the period-ending rule."""
    return records.utc_day_readings(SourceTables(spark, root).measurements, day)


def location_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null values per site and UTC day under the inventory's rules."""
    return inventory.location_day_counts(SourceTables(spark, root))


def complete_days(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Ledger location-days whose local day has ended by ``as_of``."""
    t = SourceTables(spark, root)
    return zones.complete_days(spark, t.export_logs, t.sensor_nodes, t.timezones, as_of)


def zones_by_offset(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Zones in use grouped by UTC offset at ``as_of``."""
    t = SourceTables(spark, root)
    return zones.zones_by_offset(spark, t.timezones, t.sensor_nodes, as_of)


def unusable_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose readings can never be published, with the first reason."""
    t = SourceTables(spark, root)
    return validation.unusable_sensors(spark, t.sensors, t.measurands, t.sensor_systems,
                                       t.sensor_nodes, t.timezones)


def unpublishable_readings(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Unpublishable readings per sensor and reason; the readings go to a quarantine table.

    ``quarantine`` is the folder of the quarantine table; a fresh folder under the shared
    checkpoint folder is used when it is not given. The summary is read back from that table.
    """
    from airledger.session import new_run_dir

    target = quarantine or new_run_dir(spark, "quarantine")
    t = SourceTables(spark, root)
    flagged = validation.unpublishable(spark, t)
    validation.write_quarantine(flagged, target)
    return validation.summarise_quarantine(spark.read.parquet(target))
