"""Joins of similar shingle sets against a comparison of all pairs."""

import random
import re

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from tributary.llm import shingle_join


def brute_force(texts):
    """Size of each set, and the smallest number reachable over links."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    near = [[j for j, b in enumerate(sets) if i == j or a and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(1, len(texts) + 1))
    for _ in texts:
        label = [min(label[j] for j in own) for own in near]
    return {k + 1: (len(sets[k]), label[k]) for k in range(len(texts))}


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def variants():
    """Copies of a few texts with ever more edits, so that similarities lie on both sides of the bound."""
    texts = [edited(prose(k % 7, 150), k, k % 9) for k in range(150)]
    passage = prose(50, 60)
    texts += [edited(" ".join(prose(90, 2070).split()[4 * k:]), k, 10 * k) for k in range(9)]  # sets on both sides of a bitmap's width
    return [*ODD_TEXTS, *texts, *(f"{prose(k, 100)} {passage}" for k in range(60, 90)), "A b", "a  B", "a b c d e", "A B C D e", "b", texts[0], texts[0]]


def test_components_against_all_pairs(spark, monkeypatch):
    texts = variants()
    expected = brute_force(texts)
    assert len({c for _, c in expected.values()}) < len(texts) - 50
    found = shingle_join.similar_documents(documents(spark, texts)).collect()
    assert len(found) == len(texts) and {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    # Large groups and islands are split, which changes nothing.
    monkeypatch.setattr(shingle_join, "GROUP_DOCUMENTS", 5)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 1000)
    found = shingle_join.similar_documents(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected


def test_trees_drop_no_pair_that_can_be_linked():
    sets = [shingle_join.shingle_set(text) for text in variants()]
    sets = [s for s in sets if len(s)]
    bitmaps, sizes = [shingle_join.shingle_bitmap(s) for s in sets], np.array([len(s) for s in sets])
    pairs = [p for a, b in shingle_join.possible_pairs(bitmaps, sizes) for p in zip(a.tolist(), b.tolist(), strict=True)]
    found = {frozenset(p) for p in pairs}
    linked = {frozenset((i, j)) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
              if 180 * len(np.intersect1d(a, b)) >= 80 * (len(a) + len(b))}
    assert len(found) == len(pairs) and linked <= found and len(found) < len(sets) ** 2 / 8 and len({len(b) for b in bitmaps}) > 2


def test_empty_table_and_rows_without_ids(spark):
    assert shingle_join.similar_documents(documents(spark, [])).count() == 0
    unnamed = documents(spark, [prose(1), prose(1), prose(2)]).selectExpr("if(doc_id = 2, doc_id, NULL) AS doc_id", "text")
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in shingle_join.similar_documents(unnamed).where("component_id = 2").collect()) == [(0, 2), (2, 2)]
