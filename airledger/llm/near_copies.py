"""Find near copies: texts whose sets of five-word sequences overlap by 0.8 or more.

Texts with the same set are one text from the start. MinHash values of each set are cut into
bands, and texts that agree on a whole band meet in a bucket. Buckets with the same members
are checked once. A large bucket is dealt into chunks, and each pair of chunks is a group of
its own, so that no task holds a whole bucket and no pair is left out. A group compares the
full sets, and returns a row per text (its links, and the smallest text it is linked to) rather
than a row per pair. A pair that meets in several bands counts in the first one only.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.components import connected_components
from airledger.llm.texts import map_texts, saved, with_ids, words

WORDS = 5
SIMILARITY = 0.8
#: The share of pairs at exactly SIMILARITY that must meet in a band; more similar ones meet more often.
RECALL = 0.9995
#: A chunk of a bucket has about so many texts, or texts with so many word sequences, at most.
CHUNK_TEXTS, CHUNK_SHINGLES = 1000, 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_KNOWN = 100_000


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band: the longest bands, which let the fewest other pairs meet, that still reach the recall."""
    fits = [(1, 1)]
    for rows in range(1, most_hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            fits.append((bands, rows))
    return fits[-1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _shingler(size: int) -> Callable[[str], np.ndarray]:
    """A function that gives a text's word sequences as sorted, distinct 64-bit hashes.

    A text with fewer words is one sequence; a text without words has none.
    """
    factors = _mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    known: dict[bytes, int] = {}

    def shingles(text: str) -> np.ndarray:
        tokens = words(text)
        if not tokens:
            return np.zeros(0, np.uint64)
        if len(known) > _KNOWN:
            known.clear()
        for t in set(tokens).difference(known):
            known[t] = xxhash.xxh3_64_intdigest(t)
        h = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
        k = min(size, len(h))
        return np.unique(_mixed(sum(h[i : len(h) - k + 1 + i] * factors[i] for i in range(k))))

    return shingles


def _signer(size: int, bands: int, rows: int) -> Callable[[str], tuple]:
    shingles = _shingler(size)
    seeds = _mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
    factors, offsets = seeds[::2] | np.uint32(1), seeds[1::2]
    factors_64 = _mixed(np.arange(9, 9 + rows, dtype=np.uint64)) | np.uint64(1)

    def sign(text: str) -> tuple:
        found = shingles(text)
        if not len(found):
            return None, 0, []
        low = np.full(bands * rows, 2**32 - 1, np.uint32)
        short = (found >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 2048):
            np.minimum(low, (short[start : start + 2048, None] * factors + offsets).min(0), out=low)
        keys = _mixed((low.reshape(bands, rows) * factors_64).sum(1))
        return xxhash.xxh3_128_digest(found.tobytes()), len(found), keys.view(np.int64)

    return sign


def _set_maker(size: int) -> Callable[[str], tuple]:
    """A function that gives a text's key and its whole set, with all 64 bits of each sequence."""
    shingles = _shingler(size)

    def make(text: str) -> tuple:
        found = shingles(text)
        packed = found.tobytes()
        return xxhash.xxh3_128_digest(packed), packed

    return make


def _compare(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the texts of one group: all pairs in one chunk, or those across two."""

    def compare(group: pa.Table) -> pa.Table:
        band, own = group["band"][0].as_py(), group["own"].to_numpy()
        keys = np.stack(group["bands"].to_numpy())
        copies = group["copies"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"].combine_chunks()]
        sizes = np.array([len(s) for s in sets])
        _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
        first = np.cumsum(uses) - uses
        links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
        across = group["low"][0] != group["high"][0]  # even if one of the two chunks has no texts
        begin = np.cumsum(sizes) - sizes
        for i in range(len(sets)):
            mine = codes[begin[i] : begin[i] + sizes[i]]
            n = uses[mine]
            at = np.arange(n.sum()) + np.repeat(first[mine] - np.cumsum(n) + n, n)
            shared = np.bincount(holders[at], minlength=len(sets))
            close = shared >= similarity * (sizes + sizes[i] - shared) - 1e-9
            close[: i + 1] = False
            if across:
                close &= own != own[i]
            near = np.flatnonzero(close)
            near = near[(keys[near] == keys[i]).argmax(1) == band]
            if len(near):
                links[i] += copies[near].sum()
                links[near] += copies[i]
                joined = np.isin(root, np.append(root[near], root[i]))
                root[joined] = root[joined].min()
        linked = np.flatnonzero(links)
        content = group["content"].combine_chunks()
        return pa.table({"content": content.take(linked), "links": links[linked], "near": content.take(root[linked])})

    return compare


def near_copies(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    size: int = WORDS,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose text is similar enough, copies included.
    ``class_id`` is the smallest id among all that are linked, directly or through others.
    Texts without words, null ones too, have no links and are a class of their own.
    """
    bands, rows_a_band = choose_bands(similarity, recall)
    sign = lambda: _signer(size, bands, rows_a_band)
    rows = saved(
        map_texts(docs, "content binary, n long, bands array<long>", sign, id_col, text_col), "near-copies-rows"
    )
    texts = saved(
        rows.filter("n > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("bands").alias("bands")),
        "near-copies-texts",
    )

    banded = texts.select("content", "n", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(
        F.count("*").alias("texts"), F.sum("n").alias("weight"), F.bit_xor(F.xxhash64("content")).alias("members")
    )
    chunks = F.ceil(F.greatest(F.col("texts") / CHUNK_TEXTS, F.col("weight") / CHUNK_SHINGLES)).cast("int")
    buckets = (
        buckets.filter("texts > 1")
        .groupBy("members", "texts", "weight")
        .agg(F.min(F.struct("band", "value")).alias("bucket"))
        .select("bucket.*", chunks.alias("chunks"))
    )
    met = saved(
        banded.join(buckets, ["band", "value"]).select(
            "content", "band", "value", "chunks", F.pmod(F.xxhash64("content"), "chunks").cast("int").alias("own")
        ),
        "near-copies-met",
    )

    candidates = saved(
        texts.join(met.select("content").distinct(), "content").select("content", "copies", "bands", "first"),
        "near-copies-candidates",
    )
    sets = map_texts(
        with_ids(docs, candidates.select(F.col("first").alias("doc_id")), id_col), "content binary, shingles binary", lambda: _set_maker(size), id_col, text_col
    )
    sets = saved(candidates.join(sets.drop("doc_id"), "content").dropDuplicates(["content"]), "near-copies-sets")

    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    linked = saved(
        met.withColumn("other", other)
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .join(sets, "content")
        .groupBy("band", "value", "low", "high")
        .applyInArrow(_compare(similarity), "content binary, links long, near binary"),
        "near-copies-links",
    )
    roots = connected_components(linked.select(F.col("content").alias("a"), F.col("near").alias("b")))
    links = linked.groupBy("content").agg(F.sum("links").alias("links"))
    grouped = roots.withColumnRenamed("node", "content").join(candidates, "content").join(links, "content")
    least = grouped.groupBy("root").agg(F.min("first").alias("class_id"))
    classes = saved(grouped.join(least, "root").select("content", "class_id", "links"), "near-copies-classes")
    described = saved(
        texts.join(classes, "content", "left").select(
            "content",
            F.coalesce("class_id", "first").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ).filter("n_links > 0"),
        "near-copies-described",
    )
    return rows.select("doc_id", "content").join(described, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
