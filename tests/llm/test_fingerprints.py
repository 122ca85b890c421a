"""Winnowing against a plain Python version, and what it promises."""

from pyspark.sql import functions as F

from airledger.llm.fingerprints import fingerprints, likeness, text_words, winnowed
from tests.llm.rows import ODD_TEXTS, documents


def winnow(keys, window):
    """The places of the smallest key of each window, the rightmost of equal ones."""
    starts = range(max(len(keys) - window, 0) + 1)
    return sorted({min(range(s, min(s + window, len(keys))), key=lambda i: (keys[i], -i)) for s in starts})


def test_the_smallest_hash_of_each_window_is_kept(spark):
    texts = [*ODD_TEXTS, "a b " * 40, "漢字仮名 mixed with words ไทย", *(" ".join(str(n * n % m) for n in range(80)) for m in (3, 7, 31, 97))]
    docs = documents(spark, texts)
    for gram, window in ((5, 8), (2, 3), (1, 1)):
        made = fingerprints(docs, gram=gram, window=window).join(docs.select("doc_id", text_words(F.col("text")).alias("words")), "doc_id")
        hashed = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("words") - gram, F.lit(0))), lambda i: F.xxhash64(F.slice("words", i + 1, gram))
        )
        rows = made.withColumn("hashes", hashed).collect()
        assert len(rows) == len(texts)
        for r in rows:
            places = winnow([h >> 30 & (1 << 33) - 1 for h in r.hashes], window)
            assert [(m.place, m.hash) for m in r.fingerprint] == [(p, r.hashes[p]) for p in places]


def test_words(spark):
    rows = documents(spark, ["Ab,c1\nÉ 漢字x", "", None, "--"]).select(text_words(F.col("text"))).collect()
    assert [r[0] for r in rows] == [["ab", "c1", "é", "漢", "字", "x"], [], [], []]


def test_a_shared_passage_leaves_a_common_hash(spark):
    passage = " ".join(f"shared{i}" for i in range(12))
    texts = [f"{' '.join(f'own{n}x{i}' for i in range(n))} {passage} {' '.join(f'tail{n}x{i}' for i in range(30 - n))}" for n in range(30)]
    prints = [{m.hash for m in r.fingerprint} for r in fingerprints(documents(spark, texts)).collect()]
    assert all(a & b for a in prints for b in prints)


def test_likeness(spark):
    text = " ".join(f"w{i}" for i in range(400))
    pairs = [(text, text, 1.0, 1.0), (text, text[: len(text) // 2], 0.4, 0.6), (text, text.replace("w", "v"), 0.0, 0.0), ("", None, 1.0, 1.0), ("", text, 0.0, 0.0)]
    marks = lambda c: winnowed(text_words(F.col(c)))
    rows = spark.createDataFrame(pairs, "a string, b string, low double, high double").withColumn("near", likeness(marks("a"), marks("b")))
    assert all(r.low <= r.near <= r.high for r in rows.collect())
    assert fingerprints(documents(spark).limit(0)).collect() == []
