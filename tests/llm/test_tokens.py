import os
import random

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from airledger.llm import bpe
from airledger.llm.bpe import encode_and_decode, with_digests
from airledger.llm.unigram_counts import read_vocabulary, token_counts
from tests.llm.rows import ODD_TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]
BPE = os.path.join(FOLDER, "byte_bpe_50k.json")


def texts():
    rng = random.Random(2)
    letter = lambda: chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x3000), rng.randrange(0xE000, 0x11000), 32, 10]))
    noise = ["".join(letter() for _ in range(rng.randrange(90))) for _ in range(300)]
    return [*ODD_TEXTS, *noise, "<|endoftext|> a<|endoftext|><|endo", "ab" * 2000, " " * 999 + "x", "It's  they'll 12th"]


def test_bpe_matches_the_tokenizers_library(spark):
    own = Tokenizer.from_file(BPE)
    rows = {r.doc_id: r for r in encode_and_decode(documents(spark, texts()), BPE).collect()}
    for i, text in enumerate(texts()):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == ids
        assert rows[i].decoded == own.decode(ids, skip_special_tokens=False) == (text or "")


def test_long_words_merge_as_short_ones_do(monkeypatch):
    vocabulary = bpe.Vocabulary(BPE)
    words = ["internationalisation", "aaaaaaaaaaaaaaa", "xyzzyxyzzy", "Donaudampfschifffahrt"]
    scanned = [bpe.BytePairTokenizer(vocabulary).encode(w) for w in words]
    monkeypatch.setattr(bpe, "LONG", 1)
    assert [bpe.BytePairTokenizer(vocabulary).encode(w) for w in words] == scanned


def test_digests_of_no_tokens(spark):
    rows = with_digests(encode_and_decode(documents(spark, [None, ""]), BPE)).collect()
    assert [r.n_tokens for r in rows] == [0, 0] and rows[0].ids_sha256 == rows[0].decoded_sha256
    assert encode_and_decode(documents(spark).limit(0), BPE).collect() == []


def test_unigram_counts_match_the_tokenizers_library(spark):
    vocabulary = read_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    own = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    own.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")]
    )
    rows = {r.doc_id: r for r in token_counts(documents(spark, texts()), vocabulary).collect()}
    for i, text in enumerate(texts()):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].n_tokens, rows[i].n_unknown) == (len(ids), ids.count(0))
