"""Nearest entries and codebooks against versions that compare every vector with every entry."""

import numpy as np
import pytest

from airledger.llm.vector_codes import Codebook, compress_vectors, restored_vector, with_label_errors


def distances(points, entries):
    return ((points[:, None, :] - entries[None]) ** 2).sum(2)


def fitted(vectors, parts, entries, rounds):
    split = np.split(np.array(vectors), parts, axis=1)
    books = [part[:entries].copy() for part in split]
    for _ in range(rounds):
        for part, book in zip(split, books):
            near = distances(part, book).argmin(1)
            for e in set(near):
                book[e] = part[near == e].sum(0) // (near == e).sum()
    found = [distances(part, book) for part, book in zip(split, books)]
    return books, np.stack([d.argmin(1) for d in found], 1), sum(d.min(1) for d in found)


@pytest.mark.parametrize("entries,dims,spread", [(1, 1, 5), (3, 2, 3), (64, 4, 9), (65, 16, 1000), (256, 16, 2), (256, 3, 1 << 24)])
def test_nearest_entry_is_exact_and_ties_go_to_the_lower_number(entries, dims, spread):
    rng = np.random.default_rng(entries)
    book, points = rng.integers(-spread, spread, (entries, dims)), rng.integers(-spread, spread, (900, dims))
    number, distance = Codebook(book).nearest(points)
    every = distances(points, book)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_codebooks_equal_plain_ones_whatever_the_partitions(spark):
    vectors = np.random.default_rng(5).normal(0, 1, (700, 12)).round(3)
    rows = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, code string")
    books, codes, errors = fitted(np.floor(vectors * 1024).astype(int), 3, 50, 4)
    for n in (1, 7):
        made, got = compress_vectors(rows.repartition(n), parts=3, entries=50)
        assert all((a == b).all() for a, b in zip(books, got, strict=True))
        assert sorted((r.vec_id, bytes(r.code), r.error) for r in made.collect()) == [(i, bytes(c.tolist()), e) for i, (c, e) in enumerate(zip(codes, errors))]
    back = np.array([restored_vector(bytes(c.tolist()), got) for c in codes])
    assert ((back - vectors) ** 2).mean() < 0.4 * vectors.var()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], "a"), (1, [1.0, 2.0, 3.0, 4.0, 5.0], "a"), (None, [1.0], None), (3, [], "a"), (4, None, "a"),
            (5, [nan], "a"), (6, [inf], "b"), (7, [None, 1.0], "b"), (8, [3e38, -3e38], None), (9, [-0.0001] * 8, "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    codes, books = compress_vectors(table, keep=("label",))
    found = with_label_errors(codes).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (1, 0), (1, 0), (3, 0), (8, 0), (9, 0)]
    assert books[0].shape == (6, 2) and {r.label_error for r in found} == {0}
    codes, books = compress_vectors(table.filter("vec_id in (4, 5)"), keep=("label",))
    assert with_label_errors(codes).collect() == []


def test_label_errors(spark):
    rows = [(i, bytes([i % 3]), i, ["a", None, "b"][i % 3]) for i in range(300)] + [(900, b"", 2**63 - 1, "b")]
    sums = {(r.label, r.label_error) for r in with_label_errors(spark.createDataFrame(rows, "vec_id long, code binary, error long, label string")).collect()}
    assert sums == {("a", sum(range(0, 300, 3))), (None, sum(range(1, 300, 3))), ("b", None)}
