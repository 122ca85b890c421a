"""Digests of published site-days: equal exactly when two files hold the same rows, each equally often.

The hashes of a day's rows are added up, so neither the order of the rows nor the file format,
its compression or the time of writing matters, and Spark combines the sums before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.records import EXPORT_COLUMNS

KEY = ["sensor_nodes_id", "day"]
#: A row's SHA-256 is summed in four numbers of 60 bits each.
_DIGITS, _NUMBERS = 15, 4


def day_digests(records: DataFrame) -> DataFrame:
    """``sensor_nodes_id``, ``day``, ``records`` and ``digest`` of each site-day; ``records`` holds the published columns and ``day``."""
    row = F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS)), 256)
    number = lambda i: F.conv(F.substring("row", 1 + _DIGITS * i, _DIGITS), 16, 10).cast("decimal(20,0)")
    sums = [F.sum(number(i)).alias(f"sum{i}") for i in range(_NUMBERS)]
    days = records.select(F.col("location_id").alias("sensor_nodes_id"), "day", row.alias("row")).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"), *sums)
    text = F.concat_ws(" ", "records", *[f"sum{i}" for i in range(_NUMBERS)])
    return days.select(*KEY, "records", F.sha2(text, 256).alias("digest"))


def changed_files(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The later publication's digests with ``change``: ``new``, ``changed`` or ``same`` against the earlier one."""
    before = earlier.select(*KEY, F.col("digest").alias("before"))
    change = F.when(F.col("before").isNull(), "new").when(F.col("before") != F.col("digest"), "changed").otherwise("same")
    return later.join(before, KEY, "left").select(*KEY, "records", "digest", change.alias("change"))
