"""Count the tokens that a unigram tokenizer would make, without making them.

For each word an Aho-Corasick automaton lists every vocabulary piece that ends at each letter.
One pass then carries, for each position, the best score so far and the number of pieces that
led to it. Scores add up in the tokenizer's own order and ties fall to the piece that begins
first, as in the ``tokenizers`` library's unigram model, so the counts are equal to its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from math import log

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from airledger.llm.texts import SPACES, map_texts

#: What an unknown letter costs beyond the rarest piece.
UNKNOWN_PENALTY = 10.0
SPACE = "▁"
_WORDS = re.compile(f"[^{SPACES}]+")
_CACHED = 1_000_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file with log probabilities.

    BPE files list their pieces by falling frequency but hold no probabilities, so these are
    set by Zipf's law: the piece of rank r gets -ln(r + 1). Control and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    odd = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [model.id_to_piece(i) for i in every if not odd(i)]
    return [(p, -log(rank + 1)) for rank, p in enumerate(pieces, 1)]


def token_counts(
    docs: DataFrame, vocabulary: Sequence[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_unknown``, the tokens among them that the vocabulary lacks.

    Texts split at white space, and each word begins with the space mark. Neighbouring unknown
    letters make one token. Null and empty texts have none; repeated rows get a row each.
    """
    pieces = tuple(map(tuple, vocabulary))
    return map_texts(docs, "n_tokens long, n_unknown long", lambda: _counter(pieces), id_col, text_col)


@lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> Callable[[str], tuple[int, int]]:
    """Counts tokens and unknown ones in a text; a Python worker keeps it, with the words it has met, for its later tasks."""
    matches = ahocorasick.Automaton()
    for piece, score in pieces:
        matches.add_word(piece, (len(piece), score))
    matches.make_automaton()
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
    known: dict[str, tuple[int, int]] = {}

    def count(word: str) -> tuple[int, int]:
        marked = SPACE + word
        best: list[tuple[float, int, int, bool] | None] = [(0.0, 0, 0, False)] + [None] * len(marked)
        single = [False] * len(marked)

        def reach(end: int) -> None:
            """The last letter alone, as an unknown one, comes after every piece that ends with it."""
            if not single[end - 1]:
                score, n, odd, after_odd = best[end - 1]
                score += unknown
                if best[end] is None or score > best[end][0]:
                    best[end] = (score, n + (not after_odd), odd + (not after_odd), True)

        done = 0
        for last, (length, score) in matches.iter(marked):
            end = last + 1
            while done < last:
                done += 1
                reach(done)
            before = best[end - length]
            if length == 1:
                single[last] = True
            if best[end] is None or score + before[0] > best[end][0]:
                best[end] = (score + before[0], before[1] + 1, before[2], False)
        while done < len(marked):
            done += 1
            reach(done)
        return best[-1][1:3]

    def of(text: str) -> tuple[int, int]:
        total = odd = 0
        for word in _WORDS.findall(text):
            got = known.get(word)
            if got is None:
                if len(known) >= _CACHED:
                    known.clear()
                got = known[word] = count(word)
            total += got[0]
            odd += got[1]
        return total, odd

    return of


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with the pieces of the SentencePiece file in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary(path))
