"""Mix sources to target weights: how often each document enters the training mix.

Each source gets a budget of words. A budget above the source's own size first takes whole
epochs, every document once each time. What is left takes some documents, chosen by
Efraimidis-Spirakis sampling: each gets an exponential random key divided by its quality
weight, and the smallest keys are taken until their sizes fill the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.texts import saved

#: A source is repeated this often at most.
MOST_EPOCHS = 3
#: Documents judged good are sampled more readily than unjudged and bad ones. Weights lie between LIGHTEST and 1.
GOOD, UNJUDGED, LIGHTEST = 1.0, 0.5, 0.25
#: Key ranges in which a source's sizes are summed up side by side.
RANGES = 4096


def source_budgets(sizes: DataFrame, most: int = MOST_EPOCHS) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` in words, a row for each source.

    Sources in order of their names, null last, weigh 1, 2, 3 and so on again. They share as
    many words as all documents have. No target exceeds ``most`` times its source; what such
    sources cannot take goes to the others by weight. This fills every source to one level per
    unit of weight, like water: the level is found with the sources in the order they fill up.
    """
    size = F.col("source_size")
    by_name, by_full = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full", "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(most * size).over(by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_full.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
        .withColumn("full", most * size / F.col("weight"))
        .withColumn("level", (F.sum(size).over(everything) - before) / open_weight)
        .withColumn("target", F.least(most * size.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def mix_sources(docs: DataFrame, seed: int = 7, most: int = MOST_EPOCHS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` for each row of ``docs``.

    Input: ``doc_id``, ``source``, ``size`` (words) and ``weight`` (quality). Each document enters
    the mix ``copies`` times, whole, with ``taken`` words in all. A source's total misses its
    target by half a document at most. Keys come from ids and the seed, so reruns agree; rows
    with the same id have the same key and are taken in order of size. Null sizes count as 0, null weights as ``UNJUDGED``.
    """
    weight = F.least(F.greatest(F.coalesce("weight", F.lit(UNJUDGED)), F.lit(LIGHTEST)), F.lit(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    sizes = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), weight.alias("weight"))
    budgets = saved(source_budgets(sizes, most), "mix-budgets")
    keyed = (
        sizes.withColumnRenamed("source", "of")
        .join(budgets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("key", -F.log(uniform) / F.col("weight"))
        .withColumn("range", F.floor(RANGES * (1 - F.exp(-F.col("key") * LIGHTEST))).cast("int"))
    )
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        keyed.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .drop("words")
    )
    within = Window.partitionBy("source_no", "range").orderBy("key", "doc_id", "size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    return (
        keyed.join(ranges, ["source_no", "range"])
        .withColumn("epochs", epochs)
        .withColumn("chosen", middle <= F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("copies", F.col("epochs") + (F.col("chosen") & (F.col("epochs") < most)).cast("int"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def sized_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``weight`` by the quality label, where there is one."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    judged = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sized = saved(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    return sized.join(judged, "doc_id", "left").select(
        "doc_id", "source", "size", F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, LIGHTEST).alias("weight")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents."""
    read = lambda table: spark.read.parquet(f"{root}/{table}.parquet")
    return mix_sources(sized_documents(read("documents"), read("labels")))
