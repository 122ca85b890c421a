"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry in a codebook.

Entries are found exactly and without comparing all of them. For each dimension the entries are sorted
by their coordinate, and every prefix of that order is kept as a bit mask. The distance to some entry
gives a radius: anything nearer lies within it in every dimension. Two places in the sorted
coordinates bound that slice, the two prefix masks there give its entries, and the slices of all
dimensions ANDed leave the candidates. Only their distances are computed.

Coordinates are integers, so sums do not depend on the order of the rows and reruns agree exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.llm.texts import saved

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Scaled components beyond this are set to it, so that distances of up to 4,096 components fit 64 bits.
LARGEST = 1 << 24
_ROWS = 512
#: Shares that the vectors of one label are spread over when they meet the label's sum.
_SHARES = 32


class Codebook:
    """Numbered points with integer coordinates, and the nearest of them for any others."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, dims = entries.shape
        self._order = np.argsort(entries, axis=0, kind="stable").T
        self._sorted = np.sort(entries, axis=0).T
        bits = np.zeros((dims, count + 1, -(-count // 64) * 64), bool)
        for d in range(dims):
            bits[d, np.arange(1, count + 1), self._order[d]] = True
        prefixes = np.logical_or.accumulate(bits, axis=1)
        self._prefixes = np.packbits(prefixes, axis=2, bitorder="little").view("<u8")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each point, the lowest number of equally near ones, and the squared distance."""
        radius = np.ceil(np.sqrt(self._reached(points))).astype(np.int64) + 1
        within = np.full((len(points), self._prefixes.shape[2]), 2**64 - 1, "<u8")
        for coordinates, prefixes, x in zip(self._sorted, self._prefixes, points.T, strict=True):
            low = np.searchsorted(coordinates, x - radius, "left")
            high = np.searchsorted(coordinates, x + radius, "right")
            within &= prefixes[high] ^ prefixes[low]
        row, entry = np.nonzero(np.unpackbits(within.view(np.uint8), axis=1, bitorder="little"))
        distance = self._distance(points[row], entry)
        each = np.arange(len(points))
        least = np.minimum.reduceat(distance, np.searchsorted(row, each))
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], each)]], least

    def _distance(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(1)

    def _reached(self, points: np.ndarray) -> np.ndarray:
        """For each point the squared distance to some near entry: the best of those next to it in single dimensions."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        for order, coordinates, x in zip(self._order, self._sorted, points.T, strict=True):
            beside = np.searchsorted(coordinates, x).clip(max=len(order) - 1)
            np.minimum(best, self._distance(points, order[beside]), out=best)
        return best


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, parts: int, scale: int, keep: tuple[str, ...]) -> DataFrame:
    """``vec_id``, the columns to keep and ``scaled``, the components as integers, for each vector without a gap."""
    x = F.col(vector_col)
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bounded = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
    found = vectors.filter(x.isNotNull() & sound).select(F.col(id_col).alias("vec_id"), *keep, F.transform(x, lambda c: F.floor(bounded(c))).alias("scaled"))
    width = found.agg(F.max(F.size("scaled"))).first()[0] or 1
    missing = F.lit(-(-width // parts) * parts) - F.size("scaled")
    return found.withColumn("scaled", F.concat("scaled", F.array_repeat(F.lit(0).cast("long"), missing)))


def _map_points(rows: DataFrame, fields: T.StructType, work: Callable[[Iterator[tuple[pa.RecordBatch, np.ndarray]]], Iterator[list]]) -> DataFrame:
    """Run ``work`` over the batches of a partition, each with its ``scaled`` vectors as a matrix, and make its columns rows."""
    schema = to_arrow_schema(fields)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                yield part, part.column("scaled").flatten().to_numpy().reshape(part.num_rows, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(matrices(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return rows.mapInArrow(run, fields)


def _moved(rows: DataFrame, entries: list[np.ndarray]) -> list[np.ndarray]:
    """Each codebook with its entries moved to the mean, rounded down, of the parts nearest to them; unused ones stay."""
    width = entries[0].shape[1]
    fields = T._parse_datatype_string("part int, entry int, used long, total array<bigint>")

    def work(batches: Iterator[tuple[pa.RecordBatch, np.ndarray]]) -> Iterator[list]:
        books = [Codebook(e) for e in entries]
        totals = [np.zeros((len(e), width + 1), np.int64) for e in entries]
        for _, points in batches:
            for book, total, part in zip(books, totals, np.split(points, len(books), axis=1), strict=True):
                np.add.at(total, book.nearest(part)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        for p, total in enumerate(totals):
            used = np.flatnonzero(total[:, -1])
            yield [np.full(len(used), p), used, total[used, -1], list(total[used, :-1])]

    sums = [F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(width)]
    moved = [e.copy() for e in entries]
    for part, entry, used, *total in _map_points(rows.select("scaled"), fields, work).groupBy("part", "entry").agg(F.sum("used"), *sums).collect():
        moved[part][entry] = [t // used for t in total]
    return moved


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, list[np.ndarray]]:
    """The codes of all vectors, and the codebook of each part as a matrix of scaled integers.

    The table has ``vec_id``, the columns to keep, ``code`` (a byte for each part) and ``error``, the
    squared distance between the scaled vector and its code's entries. Codebooks, of 256 entries at most, start as
    the vectors with the smallest ids and are then fitted to all vectors in ``rounds`` passes.

    Vectors that are null or hold null or non-finite components are left out. Shorter ones than the
    longest count as filled up with zeros, and so does a length that ``parts`` does not divide. Repeated ids get a row each.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    rows = saved(scaled_vectors(vectors, id_col, vector_col, parts, scale, keep), "scaled-vectors")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "scaled").select("scaled").limit(entries).collect()
    start = np.array([r.scaled for r in first], np.int64).reshape(len(first), -1 if first else parts)
    books = np.split(start, parts, axis=1)
    for _ in range(rounds if first else 0):
        books = _moved(rows, books)
    fields = T.StructType([f for f in rows.schema.fields if f.name != "scaled"] + T._parse_datatype_string("code binary, error long").fields)

    def work(batches: Iterator[tuple[pa.RecordBatch, np.ndarray]]) -> Iterator[list]:
        ready = [Codebook(b) for b in books]
        for batch, points in batches:
            found = [book.nearest(part) for book, part in zip(ready, np.split(points, parts, axis=1), strict=True)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield [*batch.columns[:-1], [c.tobytes() for c in codes], sum(least for _, least in found)]

    return _map_points(rows, fields, work), books


def restored_vector(code: bytes, books: list[np.ndarray], scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for, about the middle of all vectors with this code."""
    return np.concatenate([book[entry] for book, entry in zip(books, code, strict=True)]) / scale + 0.5 / scale


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the errors summed over all rows with the same ``label``; null if that exceeds 64 bits.

    A label may hold most rows, so they meet its sum in several shares.
    """
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    sums = sums.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    rows = codes.withColumn("own", F.pmod(F.xxhash64("vec_id", "code"), F.lit(_SHARES)).cast("int"))
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("own") == F.col("share")), "left").drop("of", "own", "share")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, their errors, and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), keep=("label",))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return with_label_errors(saved(codes, "vector-codes")).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
