"""Periodic runs against a search over all periods."""

import hashlib
import random

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from tributary.llm import periodic_runs


def brute_force(words):
    """Every maximal stretch of each period, unless a smaller period holds in it."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = None
        for k in range(n - q + 1):
            if k < n - q and words[k] == words[k + q]:
                start = k if start is None else start
            elif start is not None:
                length = k + q - start
                smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
                if length >= max(6, 4 * q) and not smaller:
                    found.append((start, length, q))
                start = None
    return sorted(found)


def test_runs_against_all_periods():
    rng = random.Random(1)
    for case in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 2, 3, 9])) for _ in range(rng.randrange(90))]
        while len(words) < 200 and rng.random() < 0.7:
            unit = [rng.randrange(3) for _ in range(rng.randrange(1, 24))]
            words += (unit * 9)[:rng.randrange(9 * len(unit) + 1)]
        assert periodic_runs.find_runs(np.array(words, np.int64)) == brute_force(words), words


def test_report_of_each_document(spark):
    texts = [*ODD_TEXTS, "a b " * 4 + "a a a a a a", "x " + "to be or " * 30 + "not", prose(1), "la " * 500_000]
    found = {r["doc_id"]: r for r in periodic_runs.run_report(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts, 1):
        words = (text or "").encode().split()
        runs = [(0, len(words), 1)] if len(words) > 1000 else brute_force(words)
        row, kept = found[doc_id], [True] * len(words)
        for start, length, q in runs:
            kept[start + q:start + length] = [False] * (length - q)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert row["n_runs"] == len(runs)
        assert tuple(row[2:6]) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(b" ".join(w for w, k in zip(words, kept, strict=True) if k)).hexdigest()
    assert periodic_runs.run_report(documents(spark, [])).count() == 0
