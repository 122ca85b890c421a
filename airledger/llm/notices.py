"""Find licence notices in texts, also where their wording was slightly changed.

A notice that may differ by k edits is cut into k + 1 pieces: whatever the edits, one piece
stays intact. An Aho-Corasick automaton finds all intact pieces in one pass over a text, and
only the places around them go to the ``regex`` library, whose bounded-error matching
confirms the notice, counts its edits and gives its span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.texts import WORD, map_texts, words


class Notice(NamedTuple):
    """A phrase in lower case, its words separated by blanks, and the edits it may differ by."""

    label: str
    phrase: str
    edits: int


#: Phrases that must occur word for word.
EXACT = (
    Notice("cc-by", "cc by", 0),
    Notice("gpl", "general public license", 0),
    Notice("reserved", "all rights reserved", 0),
)
#: Usual notices of common licences, which people retype, respell and shorten.
FUZZY = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", 4),
    Notice("mit", "released under the mit license", 2),
    Notice("mit-grant", "permission is hereby granted free of charge to any person", 4),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", 4),
    Notice("cc-by-4.0", "licensed under cc by 4 0", 1),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license", 4),
    Notice("gpl-like", "general public license", 1),
    Notice("reserved-like", "all rights reserved", 1),
)

_HITS = "n_words long, hits array<struct<label string, word long, start int, end int, edits int, similarity double, text string>>"


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = EXACT + FUZZY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every notice in every text: ``doc_id``, ``n_words`` and ``hits``.

    A hit has the notice's label, the position of its first word, its span in the text (in
    characters), the edits found, 1 minus edits over length, and the text as it stands there.
    Notices begin and end at word limits. Case and what stands between words do not matter.
    Null and empty texts have no words and no hits; repeated rows get a row each.
    """
    found = [Notice(*n) for n in notices]
    return map_texts(docs, _HITS, lambda: _finder(found), id_col, text_col)


def _pieces(n: Notice) -> list[tuple[str, int]]:
    """The notice cut into one piece more than it may have edits, and where each begins.

    An exact notice keeps the blanks around it, which makes it one rarer piece.
    """
    if not n.edits:
        return [(f" {n.phrase} ", -1)]
    cuts = [len(n.phrase) * i // (n.edits + 1) for i in range(n.edits + 2)]
    return [(n.phrase[a:b], a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that do not overlap, so that no match is found twice."""
    out = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _finder(notices: list[Notice]) -> Callable[[str], tuple]:
    pieces = defaultdict(list)
    for k, n in enumerate(notices):
        for piece, at in _pieces(n):
            pieces[piece].append((k, at))
    seeds = ahocorasick.Automaton()
    for piece, uses in pieces.items():
        seeds.add_word(piece, (len(piece), uses))
    seeds.make_automaton()
    patterns = [regex.compile(rf"(?e)(?<= )(?:{regex.escape(n.phrase)}){{e<={n.edits}}}(?= )") for n in notices]

    def find(text: str) -> tuple:
        tokens = words(text)
        line = f" {b' '.join(tokens).decode()} "
        windows = defaultdict(list)
        for end, (length, uses) in seeds.iter(line):
            for k, at in uses:
                start, slack = end + 1 - length - at, notices[k].edits + 1
                windows[k].append((max(0, start - slack), start + len(notices[k].phrase) + slack))
        hits = [
            (a + m.start(), a + m.end(), sum(m.fuzzy_counts), k)
            for k, spans in windows.items()
            for a, b in _merged(spans)
            for m in patterns[k].finditer(line[a:b])
        ]
        if not hits:
            return len(tokens), []
        spans = [m.span() for m in WORD.finditer(text)]
        out, word, seen = [], 0, 1
        for a, b, edits, k in sorted(hits):
            word, seen = word + line.count(" ", seen, a), a
            start, end = spans[word][0], spans[word + line.count(" ", a, b)][1]
            n = notices[k]
            out.append(
                {"label": n.label, "word": word, "start": start, "end": end, "edits": edits,
                 "similarity": 1 - edits / len(n.phrase), "text": text[start:end]}
            )
        return len(tokens), out

    return find


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices per document: counts and places of the exact phrases, labels of all notices.

    ``n_base``, ``first_word`` and ``last_word`` count and locate the exact phrases only;
    ``labels`` adds the notices found with edits; ``score`` is the best match's similarity.
    """
    exact = F.filter("hits", lambda h: h["label"].isin([n.label for n in EXACT]))
    listed = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")
    return (
        find_notices(spark.read.parquet(f"{root}/documents.parquet"))
        .withColumn("base", exact)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min(F.transform("base", lambda h: h["word"])).alias("first_word"),
            F.array_max(F.transform("base", lambda h: h["word"])).alias("last_word"),
            listed(F.col("base")).alias("base_labels"),
            listed(F.col("hits")).alias("labels"),
            F.coalesce(F.array_max(F.transform("hits", lambda h: h["similarity"])), F.lit(0.0)).alias("score"),
        )
    )
