"""Approximate nearest neighbours by learned partitions.

A bounded sample is joined to its nearest neighbours, and this graph is cut into balanced
parts that keep neighbours together. A small neural network learns which part a vector belongs to.
It assigns every row to its most probable part, and sends each query to the several
parts where its neighbours most probably are; there the distances are computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.texts import saved

#: Vectors that the parts are learned from, at most, and their neighbours in the graph.
SAMPLE, DEGREE = 12_000, 10
#: Rows a part should have, and sampled rows that it takes to learn one. A larger sample allows more parts.
PART_ROWS, LEARNT_ROWS = 3_000, 500
#: The share of the sample's neighbours that the visited parts must hold.
RECALL = 0.96
#: Rows and queries that meet in one group at most; larger parts are dealt into several groups.
CHUNK_ROWS, CHUNK_QUERIES = 20_000, 1_000


def balanced_parts(neighbours: np.ndarray, parts: int, vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A part for each node: near its neighbours' parts, and none much larger than the others.

    Parts start around random nodes. Then nodes move to where most of their neighbours are, less a toll that grows with a part's size.
    """
    n = len(neighbours)
    room = n / parts
    part = (vectors @ vectors[rng.choice(n, parts, replace=False)].T).argmax(1)
    edges = np.repeat(np.arange(n), neighbours.shape[1])
    for _ in range(30):
        votes = np.zeros((n, parts), np.float32)
        np.add.at(votes, (edges, part[neighbours.ravel()]), 1)
        np.add.at(votes, (neighbours.ravel(), part[edges]), 1)
        toll = neighbours.shape[1] * np.maximum(np.bincount(part, minlength=parts) / room - 0.5, 0)
        wish = (votes - toll).argmax(1)
        moving = rng.random(n) < 0.5
        part = np.where(moving, wish, part)
    return part


class PartClassifier:
    """A network with one hidden layer that gives the log probability of each part."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, parts: int, rng: np.random.Generator, hidden: int = 128):
        d = vectors.shape[1]
        self.centre, self.scale = vectors.mean(0), vectors.std() + 1e-12
        self.weights = [rng.normal(0, (2 / d) ** 0.5, (d, hidden)), np.zeros(hidden), rng.normal(0, 0.05, (hidden, parts)), np.zeros(parts)]
        mean = [np.zeros_like(w) for w in self.weights]
        spread = [np.zeros_like(w) for w in self.weights]
        x, step = (vectors - self.centre) / self.scale, 0
        for _ in range(20):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
                a, b, c, e = self.weights
                h = np.maximum(x[rows] @ a + b, 0)
                off = np.exp(self._log_softmax(h @ c + e))
                off[np.arange(len(rows)), part[rows]] -= 1
                off /= len(rows)
                back = (off @ c.T) * (h > 0)
                step += 1
                for w, m, s, g in zip(self.weights, mean, spread, (x[rows].T @ back, back.sum(0), h.T @ off, off.sum(0)), strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    @staticmethod
    def _log_softmax(z: np.ndarray) -> np.ndarray:
        z = z - z.max(1, keepdims=True)
        return z - np.log(np.exp(z).sum(1, keepdims=True))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        a, b, c, e = self.weights
        return self._log_softmax(np.maximum((vectors - self.centre) / self.scale @ a + b, 0) @ c + e)


def learn_parts(vectors: np.ndarray, parts: int, recall: float = RECALL, seed: int = 5) -> tuple[PartClassifier, int]:
    """The classifier, and how many parts a query must visit to find the wanted share of neighbours."""
    rng = np.random.default_rng(seed)
    if parts < 2:
        return PartClassifier(vectors, np.zeros(len(vectors), int), 1, rng, 1), 1
    found = []
    for start in range(0, len(vectors), 256):
        block = vectors[start : start + 256]
        own = np.arange(start, start + len(block))[:, None] == np.arange(len(vectors))
        d = (vectors**2).sum(1) - 2 * block @ vectors.T
        d[own] = np.inf
        found.append(np.argpartition(d, DEGREE, axis=1)[:, :DEGREE].copy())  # a view would keep the whole block
    neighbours = np.concatenate(found)
    classify = PartClassifier(vectors, balanced_parts(neighbours, parts, vectors, rng), parts, rng)
    scores = classify(vectors)
    rank = np.argsort(np.argsort(-scores, 1), 1)
    needed = np.take_along_axis(rank, scores.argmax(1)[neighbours], 1)
    return classify, int(np.quantile(needed, recall)) + 1


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector has only finite components, not all zero, and the given number of them."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    right = finite & F.exists(x, lambda c: c != 0)
    return F.coalesce(right if size is None else right & (F.size(x) == size), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k nearest rows of each query among the rows of one group."""

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            points, ids = _matrix(rows["vector"]), rows["id"].to_numpy()
            norms = (points**2).sum(1)
            for own, q in zip(queries["id"].to_numpy(), _matrix(queries["vector"]), strict=True):
                d = norms - 2 * points @ q
                d[ids == own] = np.inf
                last = np.partition(d, k - 1)[k - 1] if len(d) > k else np.inf
                near = np.flatnonzero((d <= last + 1e-9 * (norms.max() + q @ q)) & (ids != own))  # rounding may hide a tie
                exact = np.sqrt(((points[near] - q) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k]
                out["query_id"].append(np.full(len(best), own))
                out["vec_id"].append(ids[near][best])
                out["score"].append(exact[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, t), *out[c]]).astype(t) for c, t in kinds.items()})

    return search


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the k nearest rows found for each query, by Euclidean distance.

    Queries are the rows for which ``is_query`` holds; a query is not its own neighbour. Equal distances
    rank by id. Null, zero and non-finite vectors take no part, nor do those of another length than most. Ids are integers.
    Every usable row is in exactly one part; a query visits as many parts as the recall takes, and
    more if they hold fewer than k rows.
    """
    known = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).filter(usable(F.col("vector")) & F.col("id").isNotNull())
    size = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dims, n = size or (1, 0)
    known = known.filter(F.size("vector") == dims)
    sample = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    parts = max(1, min(n // PART_ROWS, len(sample) // LEARNT_ROWS))
    classify, visits = learn_parts(_matrix(sample["vector"]) if n else np.zeros((1, dims)), parts, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-classify(_matrix(batch.column(1))), 1).astype(np.int32)
                ranked = pa.ListArray.from_arrays(np.arange(0, order.size + 1, parts, dtype=np.int32), order.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, ranked], ["id", "vector", "asks", "parts"])

    placed = saved(known.mapInArrow(assign, "id long, vector array<double>, asks boolean, parts array<int>"), "vectors")
    rows = placed.select("id", "vector", F.col("parts")[0].alias("part"))
    sizes = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
    held = F.create_map(*(F.lit(x) for p in range(parts) for x in (p, sizes.get(p, 0))))
    enough = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0).cast("long"), lambda a, p: a + held[p]) <= k
    visited = F.filter("parts", lambda p, i: (i < visits) | enough(i))
    queries = placed.filter("asks").select("id", "vector", F.explode(visited).alias("part"))

    asked = {r.part: r["count"] for r in queries.groupBy("part").count().collect()}
    chunks = lambda counts, most: F.create_map(*(F.lit(x) for p in range(parts) for x in (p, -(-counts.get(p, 1) // most))))
    row_chunks, query_chunks = chunks(sizes, CHUNK_ROWS)[F.col("part")], chunks(asked, CHUNK_QUERIES)[F.col("part")]
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    rows = rows.withColumn("row_chunk", own(row_chunks)).withColumn("query_chunk", each(query_chunks))
    queries = queries.withColumn("query_chunk", own(query_chunks)).withColumn("row_chunk", each(row_chunks))
    group = ["part", "row_chunk", "query_chunk"]
    found = queries.groupBy(*group).cogroup(rows.groupBy(*group)).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
