import random
import re
from hashlib import sha256

import numpy as np

from airledger.llm import near_copies as near
from airledger.llm.components import connected_components
from airledger.llm.exact_copies import exact_copies, partition_filters, repeated_fingerprints
from tests.llm.rows import ODD_TEXTS, documents


def test_filters_count_every_fingerprint(spark):
    values = [*range(-50, 50), *range(0, 100, 3), -(2**63), 2**63 - 1, 2**63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "f long").repartition(4)
    found = {r.fingerprint: r.times for r in repeated_fingerprints(partition_filters(rows)).collect()}
    assert found == {v: values.count(v) for v in values if values.count(v) > 1}


def test_exact_copies_against_plain_grouping(spark):
    texts = [*ODD_TEXTS, "a b", "ab", "a\n\n b", "a b", "ab ", "AB", *["x y z"] * 40]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    rows = exact_copies(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(texts)
    assert exact_copies(documents(spark).limit(0)).collect() == []


def brute_force(texts, similarity=0.8):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(sets))), [0] * len(sets)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]) - 1e-9:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (root[i], links[i]) for i in range(len(sets))}


def test_near_copies_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "CHUNK_TEXTS", 5)  # so that buckets are dealt into several chunks
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = list(ODD_TEXTS[:6])
    for size in (30, 3, 40):  # groups of made-up texts that differ in a few words
        base = rng.choices(vocabulary, k=200)
        for _ in range(size):
            copy = base[:]
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(200)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[10]] * 4
    rows = near.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == brute_force(texts)
    assert near.near_copies(documents(spark).limit(0)).collect() == []


def test_few_long_texts_in_several_chunks(spark, monkeypatch):
    """Groups of two or three made-up texts whose chunks are partly empty."""
    monkeypatch.setattr(near, "CHUNK_SHINGLES", 150)
    texts = [" ".join(f"g{g}w{i}" for i in range(200 + copy)) for g in range(10) for copy in range(2 + g % 2)]
    rows = near.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == brute_force(texts)


def test_long_texts_at_the_limit(spark):
    """Texts that share exactly 40,000 of 50,000 made-up sequences, two of which agree in half of their hash."""
    words = [f"6w{i}" for i in range(50_004)]
    rows = near.near_copies(documents(spark, [" ".join(words), " ".join(words[:40_004])]), recall=0.999999).collect()
    assert [(r.class_id, r.n_links) for r in rows] == [(0, 1)] * 2


def test_bands_reach_the_recall():
    bands, rows = near.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 128


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(0).permutation(60).tolist()
    edges = [*zip(order, order[1:], strict=False), (100, 101), (101, 100), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}
