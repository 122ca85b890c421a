"""Find texts that are equal apart from white space, and choose one row of each group to stay.

Each partition sorts its fingerprints into a counting quotient filter: the high bits of a
fingerprint (its quotient) name a run, and the run lists the low bits (remainders) in order,
each with its count. Filters merge run by run without loss, because quotient and remainder
together are the whole fingerprint. Only rows whose fingerprint was counted more than once
can have a copy, so only their texts are compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.texts import saved, with_ids

#: Bits of a fingerprint that name its run. A run of 10^10 texts then has about 2.5 million remainders.
QUOTIENT_BITS = 12
_RUN = "quotient int, remainders array<long>, counts array<long>"


def without_spaces(text: Column) -> Column:
    """The text without blanks, tabs and line breaks; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def partition_filters(fingerprints: DataFrame, bits: int = QUOTIENT_BITS) -> DataFrame:
    """A counting quotient filter of each partition, a row for each run; input: one column of 64-bit fingerprints."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *values]).view(np.uint64), return_counts=True)
        if len(keys):
            yield _runs(keys, counts, bits)

    return fingerprints.mapInArrow(build, _RUN)


def _runs(keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    low = np.uint64(64 - bits)
    quotients, starts = np.unique(keys >> low, return_index=True)
    ends = np.append(starts, len(keys)).astype(np.int32)
    remainders = (keys & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(quotients.astype(np.int32)),
            pa.ListArray.from_arrays(ends, remainders),
            pa.ListArray.from_arrays(ends, counts.astype(np.int64)),
        ],
        ["quotient", "remainders", "counts"],
    )


def repeated_fingerprints(filters: DataFrame, bits: int = QUOTIENT_BITS) -> DataFrame:
    """Merge the filters and list every fingerprint with a count above one."""

    def merge(runs: pa.Table) -> pa.Table:
        remainders = runs["remainders"].combine_chunks().flatten().to_numpy()
        counts = runs["counts"].combine_chunks().flatten().to_numpy()
        order = np.argsort(remainders, kind="stable")
        remainders, starts = np.unique(remainders[order], return_index=True)
        totals = np.add.reduceat(counts[order], starts)
        quotient = np.uint64(runs["quotient"][0].as_py()) << np.uint64(64 - bits)
        keys = (remainders[totals > 1].astype(np.uint64) | quotient).view(np.int64)
        return pa.table({"fingerprint": keys, "times": totals[totals > 1]})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long, times long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the longest original stays, then the smallest id. Null texts are equal to
    empty ones. Ids should be unique: rows that share an id share its fate. A null id stays
    only where no other row has the text.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    bare = texts.withColumn("bare", without_spaces(F.col("text")))
    rows = saved(
        bare.select(
            "doc_id",
            F.xxhash64("bare").alias("fingerprint"),
            F.sha2("bare", 256).alias("text_sha256"),
        ),
        "exact-copies-rows",
    )
    repeated = repeated_fingerprints(partition_filters(rows.select("fingerprint")))
    doubtful = saved(rows.join(repeated, "fingerprint").select("doc_id"), "exact-copies-doubtful")

    equal = (  # grouping by the text itself compares bytes, and merges copies before they are shuffled
        with_ids(texts, doubtful)
        .withColumn("bare", without_spaces(F.col("text")))
        .groupBy("bare", F.coalesce(F.char_length("text"), F.lit(0)).alias("length"))
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
        .groupBy(F.sha2("bare", 256).alias("text_sha256"))
        .agg(
            F.min(F.struct(-F.col("length"), F.col("first").isNull(), "first"))["first"].alias("keep"),
            F.sum("rows").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        rows.join(equal, "text_sha256", "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The groups of equal texts among all documents."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet"))
