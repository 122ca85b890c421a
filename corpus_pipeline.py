"""From raw documents to tokens for training: filter, remove copies, mix sources, tokenise.

``run`` applies the stages in turn. Each takes the table its predecessor wrote and returns
the documents it keeps, with the same columns; the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.bpe import encode_and_decode, with_digests
from airledger.llm.exact_copies import exact_copies
from airledger.llm.mixing import mix_sources, sized_documents
from airledger.llm.near_copies import near_copies
from airledger.llm.perplexity import judge_quality
from airledger.llm.texts import saved


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not listed. Rows without an id stay."""
    return docs.join(saved(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_readable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that surprise a language model of well-written documents too much."""
    good = spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1")
    return _without(docs, judge_quality(docs, good).filter("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of texts that are equal apart from white space, keep the longest original."""
    return _without(docs, exact_copies(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of texts that share most of their word sequences, keep the one with the smallest id."""
    return _without(docs, near_copies(docs).filter("doc_id <> class_id"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words. A document has a row for each time it is used."""
    sized = sized_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))
    copies = mix_sources(sized).filter("copies > 0").select(F.col("doc_id").alias("used"), "copies").dropDuplicates(["used"])
    copies = saved(copies, "mix-copies").hint("shuffle_hash")  # it grows with the corpus, so it is not broadcast
    whole = docs.select(F.struct("*").alias("doc"))  # documents may have columns of any name
    used = whole.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("used")))
    return used.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The packed tokens of each row, their number and checksums."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_digests(encode_and_decode(docs, path), "token_ids")


STAGES = [
    ("quality", keep_readable),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of the training mix made from the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
