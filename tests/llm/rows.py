"""Small document tables with odd rows, and word lists; all texts are invented for the tests."""

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row string, digest string, n bigint, _row bigint, _kept string, _change string, between string"


def documents(spark, texts, sources=None):
    """Documents numbered from 1, with columns whose names the operators use themselves."""
    rows = [(k, text, "en", sources[k - 1] if sources else "a", len(text or ""), "x", None, "y", 7, -k, "z", "w", "v") for k, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ta", "ri", "mo", "shel", "ku", "en", "dov"], k=rng.randint(1, 4))) for _ in range(n))


ODD_TEXTS = [None, "", " \t\n", "one", "é  ü\x85x", "a" * 5000, "word " * 3000, None]
