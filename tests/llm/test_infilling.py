"""Cuts of the skip list against running sums, and texts rebuilt from the outputs."""

import random

import pytest
from pyspark.sql import functions as F

from airledger.llm.infilling import SkipList, fill_in_middle, restored_text
from tests.llm.rows import ODD_TEXTS, documents

LINED = [*ODD_TEXTS, "\n", "a\n\nb", "one\ntwo\nthree\n", "漢\U0001F600\n" * 500, "has <P> inside\nnext", "ends <\nS><\n", *("line\n" * n for n in range(40))]


def test_offsets_add_up():
    rng = random.Random(3)
    for units in (0, 1, 3, 4, 5, 16, 17, 64, 1000):
        widths = [rng.randrange(9) for _ in range(units)]
        listed = SkipList(widths)
        assert [listed.offset(r) for r in range(units + 1)] == [sum(widths[:r]) for r in range(units + 1)]
        assert len(listed.lanes[-1]) <= 4


CHOICES = [
    ({}, {"psm", "spm"}),
    ({"units": r"\w+\s*|\W+", "seed": 1}, {"psm", "spm"}),
    ({"units": "(?s).", "suffix_first": 0}, {"psm"}),
    ({"percent": 40, "suffix_first": 100}, {"plain", "spm"}),
]


@pytest.mark.parametrize("options,forms", CHOICES)
def test_texts_are_rebuilt(spark, options, forms):
    docs = documents(spark, LINED)
    rows = fill_in_middle(docs, **options).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert [(r.doc_id, r.restored) for r in rows] == [(i, t or "") for i, t in enumerate(LINED)]
    for r in rows:
        text = r.restored
        if r.form == "plain":
            assert r.output == text and r.middle_chars is None
            continue
        first, second = r.prefix_chars, r.prefix_chars + r.middle_chars
        before, gap, after = text[:first], text[first:second], text[second:]
        assert r.output == (f"<P>{before}<S>{after}<M>{gap}" if r.form == "psm" else f"<S>{after}<P>{before}<M>{gap}")
    assert {r.form for r in rows if r.restored and "<P>" not in r.restored} == forms


def test_cuts_lie_between_lines_and_repeat(spark):
    docs = documents(spark, LINED)
    rows = fill_in_middle(docs).collect()
    assert rows == fill_in_middle(docs.union(docs)).limit(len(LINED)).collect()
    assert all(r.prefix_chars is None or r.prefix_chars in (0, len(LINED[r.doc_id])) or LINED[r.doc_id][r.prefix_chars - 1] == "\n" for r in rows)
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_markers_that_blur_are_refused(spark):
    for markers in (("<P>", "<P>", "<M>"), ("<a", "a>", "b"), ("aba", "x", "y"), ("", "x", "y"), ("abc", "b", "y")):
        with pytest.raises(ValueError):
            fill_in_middle(documents(spark), markers=markers)
