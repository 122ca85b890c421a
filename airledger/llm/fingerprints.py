"""Fingerprints of texts by winnowing: few hashes that still show every longer passage two texts share.

Each run of ``gram`` words is hashed. Of every ``window`` such hashes in a row the smallest is kept,
the rightmost of equal ones, with its place. A passage of ``gram + window - 1`` words that stands in
two texts therefore leaves at least one common hash in both fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 5, 8
#: Letters of scripts without blanks between words; each counts as a word.
_ALONE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
#: A window compares hashes by their upper bits; the lower ones hold the place. No text has more words.
_PLACES = 1 << 30
_UPPER = (1 << 63) - _PLACES


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_words(text: Column) -> Column:
    """The words of a text in lower case: runs of letters and digits."""
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"([{_ALONE}])", " $1 ")
    return F.array_remove(F.split(apart, r"[^\p{L}\p{M}\p{N}]+"), "")


def winnowed(words: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a list of words, an array of ``place`` (in words, from 0) and ``hash`` by place.

    Fewer words than ``gram`` make one hash, fewer hashes than ``window`` one window.
    """
    last = lambda items, size: F.greatest(F.size(items) - size, F.lit(0))
    hashed = lambda w, place: F.xxhash64(F.slice(w, place + 1, gram))

    def of(w: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), last(w, gram)), lambda i: hashed(w, i).bitwiseAND(F.lit(_UPPER)) - i)
        least = lambda k: F.transform(
            F.sequence(F.lit(0), last(k, window)), lambda i: F.least(*(F.get(k, i + j) for j in range(window)), F.lit(_UPPER))
        )
        places = F.transform(F.array_distinct(_let(keys, least)), lambda k: F.pmod(-k, F.lit(_PLACES)).cast("int"))
        return F.transform(places, lambda p: F.struct(p.alias("place"), hashed(w, p).alias("hash")))

    return _let(words, of)


def likeness(one: Column, other: Column) -> Column:
    """The share of common hashes among all hashes of two fingerprints, from 0 to 1."""
    hashes = lambda marks: F.transform(marks, lambda m: m["hash"])
    return _let(
        F.struct(hashes(one).alias("a"), hashes(other).alias("b")),
        lambda p: F.size(F.array_intersect(p["a"], p["b"])) / F.size(F.array_union(p["a"], p["b"])),
    )


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``fingerprint`` for each row of ``docs``.

    A null text counts as empty. Texts without words all have the same single hash, and equal texts equal
    fingerprints. Repeated rows get a row each; other columns are not read.
    """
    return docs.select(F.col(id_col).alias("doc_id"), winnowed(text_words(F.col(text_col)), gram, window).alias("fingerprint"))
