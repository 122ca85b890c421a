import numpy as np
from pyspark.sql import functions as F

from airledger.llm import neighbours, toxicity
from tests.llm.rows import documents


def test_toxicity_on_held_out_labels(spark, data_dir):
    rows = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1")
    held = rows.filter("held_out").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").toPandas()
    right = held[held.predicted == 1].toxic
    assert right.mean() > 0.9 and right.sum() > 0.75 * held.toxic.sum()


def test_factorization_machine_learns_pairs():
    """The label is set only where both terms occur, which no sum of weights with a bias near zero separates alone."""
    rng = np.random.default_rng(0)
    rows = [np.flatnonzero(rng.random(4) < 0.5).astype(np.int32) for _ in range(3000)]
    labels = np.array([0 in r and 1 in r for r in rows], int)
    model = toxicity.FactorizationMachine(rows, labels)
    assert all((model.score(r) > 0.5) == bool(y) for r, y in zip(rows, labels, strict=True))


def test_toxicity_of_odd_rows(spark):
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(documents(spark), toxicity.train(documents(spark), labels)).collect()
    assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
    untrained = toxicity.train(documents(spark), labels.limit(0))
    assert toxicity.score_toxicity(documents(spark).limit(0), untrained).collect() == []


def vectors(spark, points):
    return spark.createDataFrame([(i, p, "clash") for i, p in enumerate(points)], "vec_id long, embedding array<float>, score string")


def test_neighbours_against_all_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 400)
    monkeypatch.setattr(neighbours, "CHUNK_ROWS", 150)
    rng = np.random.default_rng(3)
    points = np.float32(rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] * 2 + rng.normal(size=(3000, 16)))
    points[100:140] = points[0]  # ties
    found = neighbours.nearest_neighbours(vectors(spark, points.tolist()), F.col("vec_id") % 50 == 0).toPandas()
    hits, points = 0, points.astype(float)
    for q, rows in found.groupby("query_id"):
        d = np.sqrt(((points - points[q]) ** 2).sum(1))
        assert np.allclose(rows.score, d[rows.vec_id], atol=1e-12) and q not in set(rows.vec_id)
        assert rows["rank"].tolist() == list(range(1, 11)) and rows.score.is_monotonic_increasing
        d[q] = np.inf
        hits += len(set(rows.vec_id) & set(np.lexsort((np.arange(3000), d))[:10]))
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 600


def test_unusable_vectors_take_no_part(spark):
    odd = [[1.0, 0.0], None, [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [1.0], [], [0.0, 1.0], [1.0, 1.0]]
    rows = neighbours.nearest_neighbours(vectors(spark, odd), F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in rows} == {(a, b) for a in (0, 8, 9) for b in (0, 8, 9) if a != b}
    assert neighbours.nearest_neighbours(vectors(spark, odd).limit(0), F.lit(True)).collect() == []


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    docs = documents(spark)
    scores = [r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()]
    assert len(scores) == docs.count() and all(0 < s < 0.5 for s in scores)
