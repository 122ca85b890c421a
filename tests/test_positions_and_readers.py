"""Positions over many rows, repeated JSON keys, and CSV reports that keep every character."""

from pyspark.sql import functions as F

from airledger.functions.ranking import with_position
from airledger.plans.access import CSV_OPTIONS
from airledger.plans.dump import days_of
from airledger.plans.maintenance import moves_by_copy


def test_unlimited_positions_equal_a_plain_sort(spark):
    rows = spark.range(1_000_000).select(
        F.pmod(F.xxhash64("id"), F.lit(97)).alias("day"), F.xxhash64("id", F.lit(1)).alias("site"), F.sha2(F.col("id").cast("string"), 256).alias("payload")
    ).withColumn("day", F.when(F.col("day") > 0, F.col("day")))
    got = with_position(rows, ["day", "site"]).drop("payload").toPandas()
    want = got.sort_values(["day", "site"], na_position="first")
    assert len(got) == 1_000_000 and (want.position.to_numpy() == range(1, 1_000_001)).all()


def test_csv_reports_keep_blanks_and_microseconds(spark, scratch):
    rows = spark.sql("select ' curl/8.0 ' agent, timestamp '2024-03-01 00:00:00.123456' at")
    rows.write.options(**CSV_OPTIONS).csv(f"{scratch}/report")
    assert spark.read.schema(rows.schema).options(**CSV_OPTIONS).csv(f"{scratch}/report").collect() == rows.collect()


def test_dump_range_covers_all_readings(spark):
    at = spark.sql("select timestamp(x) datetime from values ('2019-05-02 00:00:00'), ('2031-01-01 00:00:01'), (null) as t(x)")
    assert [str(d) for d in days_of(at)] == ["2019-05-01", "2031-01-01"]
    assert days_of(at.filter("false")) == (None, None)


def test_files_of_other_buckets_are_not_copied(spark, scratch):
    for name in ("own.csv", "foreign.csv"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(name)
    plan = spark.sql("""
        select 1L sensor_nodes_id, date '2024-03-01' day, 's3://mine/own.csv' old_key, 's3://mine/new/own.csv' new_key, 1 position
        union all select 2L, date '2024-03-01', 's3://other/foreign.csv', 's3://mine/new/foreign.csv', 2""")
    got = {r.sensor_nodes_id: r.outcome for r in moves_by_copy(plan, str(scratch), "csv", "mine").collect()}
    assert got == {1: "moved", 2: "NoSuchKey"}
