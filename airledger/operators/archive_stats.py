"""Summary queries over the external archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def station_stats(rows: DataFrame, month: int = 11) -> DataFrame:
    """Min, max, mean and row count per station and measurand for one month of every year.

    ``month`` is a partition column, so the filter prunes directories when the table is a
    partitioned source.
    """
    return rows.filter(F.col("month") == F.lit(month)).groupBy("station", "measurand").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.count(F.lit(1)).alias("row_count"),
    )


def legacy_location_stats(rows: DataFrame) -> DataFrame:
    """Per location text: least and greatest value text (code-point order) and value count."""
    return rows.groupBy("location").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("count_value"),
    )


def source_row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, 0 for an empty one, as one small DataFrame."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def preview(rows: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows for a quick look."""
    return rows.limit(n)
