"""Made-up documents with the awkward cases that every text operator must take."""

LONG = "one two three four five six seven eight nine ten " * 3000
ODD_TEXTS = [None, "", " \t\n", "word", LONG, "é ü 漢字 \U0001F600   x", "\x00\x1c\x7f", "same text", "same text"]


def documents(spark, texts=ODD_TEXTS, **extra):
    """Documents with ids from 0, a null source in between, and columns whose names clash with results."""
    rows = [(i, t, None if i % 3 == 1 else "en", None if i % 4 == 1 else f"s{i % 4}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string, score string")
