import random

import regex

from airledger.llm.notices import EXACT, FUZZY, Notice, find_notices, license_notices
from airledger.llm.texts import words
from tests.llm.rows import documents


def scan(text, notices):
    """Every notice by matching the whole text, without seeds."""
    line = f" {b' '.join(words(text or '')).decode()} "
    return sorted(
        (n.label, line.count(" ", 1, m.start()), sum(m.fuzzy_counts))
        for n in notices
        for m in regex.finditer(rf"(?e)(?<= )(?:{n.phrase}){{e<={n.edits}}}(?= )", line)
    )


def test_same_hits_as_scanning_whole_texts(spark):
    rng = random.Random(4)
    texts = [None, "", "CC BY cc-by", "General Public License", "x" * 5000]
    for _ in range(150):  # notices made up for the test, with random typing errors
        n = rng.choice(EXACT + FUZZY)
        letters = list(n.phrase * rng.choice([1, 1, 2]))
        for _ in range(rng.randrange(4)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", " ", "ab"])
        texts.append(f"Some words, {''.join(letters)}. {rng.choice(['', 'cc by cc by', 'All rights reserved'])}")
    notices = EXACT + FUZZY
    found = {r.doc_id: r for r in find_notices(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert sorted((h.label, h.word, h.edits) for h in found[i].hits) == scan(text, notices), text
        assert all(text[h.start : h.end] == h.text for h in found[i].hits)


def test_short_notices_with_typing_errors(spark):
    texts = ["(c) Me. All rights reservd.", "under the GNU Generl Public License"]  # misspelt for the test
    found = {r.doc_id: [(h.label, h.edits) for h in r.hits] for r in find_notices(documents(spark, texts)).collect()}
    assert found == {0: [("reserved-like", 1)], 1: [("gpl-like", 1)]}


def test_odd_rows_and_no_rows(spark):
    found = find_notices(documents(spark)).collect()
    assert len(found) == 9 and [r.n_words for r in sorted(found)][:4] == [0, 0, 0, 1]
    assert not any(r.hits for r in found)
    assert find_notices(documents(spark).limit(0), [Notice("a", "b", 0)]).collect() == []


def test_documents_report(spark, data_dir):
    rows = license_notices(spark, f"{data_dir}/sf0.001").collect()
    hit = [r for r in rows if r.n_base]
    assert hit and all(0 <= r.first_word <= r.last_word < r.n_words and r.score == 1 for r in hit)
    assert all(r.first_word is None and r.base_labels == "" for r in rows if not r.n_base)
