"""Cheapest repairs against a search over all edits; the conversations are made up for the tests."""

import hashlib
import itertools
import random
import re

from tributary.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, last string"


def all_repairs(letters):
    """The least of all ways to edit the turns that cost no more than to delete them all."""
    found = []

    def walk(at, roles, cost, audit):
        if cost > 4 * len(letters):
            return
        if at == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            walk(at, roles + role, cost + 3, audit + "I")
        if at < len(letters):
            letter = letters[at]
            walk(at + 1, roles, cost + 4, audit + "D")
            if letter not in "bd":
                extra = 3 * letter.isupper()
                walk(at + 1, roles + letter.lower(), cost + extra, audit + "K")
                for role in "ua":
                    walk(at + 1, roles + role, cost + 3 + extra, audit + "R")

    walk(0, "", 0, "")
    return min(found)


def test_cheapest_edits_against_all_edits():
    for n in range(4):
        for letters in map("".join, itertools.product("bsuaoUA", repeat=n)):
            assert repair.cheapest_edits(letters) == all_repairs(letters), letters


def test_parts_are_edited_as_the_whole():
    rng = random.Random(1)
    for _ in range(600):
        letters = "".join(rng.choice("suauauauauaobdUA") for _ in range(rng.randrange(1, 40)))
        cuts = [0, *sorted(rng.randrange(len(letters)) for _ in range(rng.randrange(5))), len(letters)]
        parts = [letters[a:b] for a, b in itertools.pairwise(cuts) if b > a]
        cost, plan = repair.plan_parts(parts)
        assert (cost, "".join(audit for _, audit in plan)) == repair.cheapest_edits(letters), parts


def expected(turns):
    """The report on one conversation's turns (turn, role, text), by plain steps."""
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    numbers = [t for known, t, _, _ in turns if known]
    seen, letters = set(), ""
    for _, _, role, text in turns:
        letters += repair.turn_letter(role, text, (role, text) in seen)
        seen.add((role, text))
    cost, audit = repair.cheapest_edits(letters)
    out = repair.edited([{"role": r, "text": x} for _, _, r, x in turns], audit, "")
    assert re.fullmatch("(s?(ua)+)?", "".join(m["role"][0] for m in out))
    initials = "".join(r[:1] or "-" for _, _, r, _ in turns)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, letters.count("b"), letters.count("d"), sum(map(str.isupper, letters)),
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit,
            hashlib.sha256("\n".join(f"{m['role']}:{m['text']}" for m in out).encode()).hexdigest())


def test_report_over_odd_and_long_conversations(spark, monkeypatch):
    rng = random.Random(2)
    texts = ["Fine.", "Well? ", "broken off", " \t", "", None, "So be it!\n"]
    turns = [(conv, rng.choice([None, k, k, k + 1]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
              rng.choice(texts) if rng.random() < 0.4 else f"Line {rng.randrange(10**6)}.") for conv in range(60) for k in range(rng.randrange(1, 12))]
    turns += [(99, k, ("user", "assistant")[k % 2], f"Line {k % 70}.") for k in range(90)]
    turns += [(100, None, None, None), (101, 5, "system", "Only this."), (102, 1, "user", "x" * 300_000 + ".")]
    by_conversation = {}
    for conv_id, *turn in turns:
        by_conversation.setdefault(conv_id, []).append(turn)
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA)
    for size in (500, 10):
        monkeypatch.setattr(repair, "PART_TURNS", size)
        found = repair.repair_report(table).collect()
        assert len(found) == len(by_conversation)
        for row in found:
            assert tuple(row)[1:] == expected(by_conversation[row["conv_id"]])
    assert repair.repair_report(table.limit(0)).count() == 0
