"""Byte-level BPE tokens of texts, and texts from tokens, after a published merge list.

A word's parts lie in one array, with the rank of each neighbouring pair beside it. The pair of
the lowest rank is merged by deleting the boundary inside it, then the ranks left and right of
it are looked up anew. Scanning a short array is faster than keeping a queue; words beyond
``LONG`` bytes, where scanning would take quadratic time, use a queue with the same order.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.texts import SPACES, map_texts

LONG = 200
#: Words kept twice over, a few dozen MB in all. Python workers outlive their tasks, and so does this.
_CACHED = 100_000
#: White space and what follows it. No token crosses from a letter to white space, so these encode on their own.
_CHUNKS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
_NONE = 1 << 40
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes are themselves,
    the others follow from code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The tokens, merges and special tokens of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            content = f.read()
        self.digest, spec = hashlib.sha256(content).hexdigest(), json.loads(content)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ids = spec["model"]["vocab"]
        self.tokens = {i: raw(t) for t, i in ids.items()}
        self.ranks = {ids[a] << 32 | ids[b]: k for k, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)


class BytePairTokenizer:
    """Encodes and decodes single texts; keeps the tokens of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks, self.merged, self.special = vocabulary.ranks, vocabulary.merged, vocabulary.special
        single = {t: i for i, t in vocabulary.tokens.items() if len(t) == 1}
        self._letters = [single.get(bytes([b])) for b in range(256)]
        tokens = vocabulary.tokens | {i: t.encode() for t, i in self.special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._sizes = np.array([len(t) for t in table])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(table), np.uint8)
        self._words = regex.compile(_SPLIT)
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if longest_first else None
        self._known, self._older = {}, {}

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit little-endian integers, one after the other.

        Special tokens that stand in the text get their own id.
        """
        if not self._special or not self._special.search(text):
            return self._encode_words(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self._encode_words(part)
            for part in self._special.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(ids, "<u4")
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ids) else 0) + np.repeat(self._starts[ids] - ends + sizes, sizes)
        return self._bytes[at].tobytes().decode("utf-8", "replace")

    def _encode_words(self, text: str) -> bytes:
        known = self._known.get
        return b"".join([known(c) or self._encode_chunk(c) for c in _CHUNKS.findall(text)])

    def _encode_chunk(self, chunk: str) -> bytes:
        """The ids of a chunk that was not met lately. Most chunks are single words, so both are kept in one place."""
        packed = self._older.get(chunk)
        if packed is None:
            words = self._words.findall(chunk)
            if len(words) == 1:
                packed = self._encode_word(chunk)
            else:
                packed = b"".join([self._known.get(w) or self._encode_chunk(w) for w in words])
        return self._remember(chunk, packed)

    def _encode_word(self, word: str) -> bytes:
        parts = [self._letters[b] for b in word.encode()]
        return array("I", self._scan(parts) if len(parts) <= LONG else self._queue(parts)).tobytes()

    def _remember(self, text: str, packed: bytes) -> bytes:
        """Keep the ids of a text; once enough are kept, those not met since the last time are forgotten."""
        if len(text) <= LONG:
            if len(self._known) >= _CACHED:
                self._known, self._older = {}, self._known
            self._known[text] = packed
        return packed

    def _scan(self, parts: list[int]) -> list[int]:
        """The ids that a word's bytes merge into. ``pairs[i]`` is the rank of parts i and i + 1."""
        rank, merged = self.ranks.get, self.merged
        pairs = [rank(a << 32 | b, _NONE) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (low := min(pairs)) != _NONE:
            i = pairs.index(low)
            part = parts[i] = merged[low]
            del parts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(part << 32 | parts[i + 1], _NONE)
            if i:
                pairs[i - 1] = rank(parts[i - 1] << 32 | part, _NONE)
        return parts

    def _queue(self, parts: list[int]) -> list[int]:
        """The same for long words. Parts keep their places and know their neighbours; outdated entries are skipped."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < n and (r := self.ranks.get(parts[a] << 32 | parts[b])) is not None:
                heapq.heappush(waiting, (r, a, parts[a], parts[b]))

        for a in range(n - 1):
            offer(a, a + 1)
        while waiting:
            r, a, left, right = heapq.heappop(waiting)
            b = after[a]
            if b >= n or parts[a] != left or parts[b] != right:
                continue
            parts[a], parts[b], after[a] = self.merged[r], -1, after[b]
            if after[a] < n:
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=1)
def tokenizer_of(vocabulary: Vocabulary) -> BytePairTokenizer:
    """The tokenizer, with the words it has met; a Python worker keeps it for its later tasks."""
    return BytePairTokenizer(vocabulary)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids`` (packed as unsigned 32-bit little-endian) and ``decoded``, the text they give back.

    The file is read once, by the driver. Null and empty texts have no tokens; repeated rows get a row each.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def make() -> Callable[[str], tuple]:
        tokenizer = tokenizer_of(vocabulary)

        def both(text: str) -> tuple:
            ids = tokenizer.encode(text)
            return ids, tokenizer.decode(ids)

        return both

    return map_texts(docs, "token_ids binary, decoded string", make, id_col, text_col)


def with_digests(encoded: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns to keep, the number of tokens, and SHA-256 of the packed ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        *keep,
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of all documents; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_digests(encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), path))
