"""Repair of conversations so that user and assistant take turns, by the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and assistant turns in
pairs. The edits of one conversation are paths in a lattice whose nodes are the number of turns read and the
role that came last. Two searches meet in it, one from the start and one from the end, each with
its heap; they go on until every crossing of the least cost is known, and of those paths the one with
the least audit (its edits' initials) is taken.

Turns are grouped by conversation only in parts of bounded length. Where a conversation has several
parts, a letter for each turn, not its text, is gathered to plan the edits over all of them.
"""

from __future__ import annotations

import functools
import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import broadcast_if_small, map_batches, read_table, stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# The role before a turn: none yet, or s, u or a. A conversation ends after an assistant's turn, or has none.
START = ""
END = {"": 0, "a": 0}

# Roles that may come next, and the one that an edit puts there.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

# Turns in one part of a conversation.
PART_TURNS = 500

SPACE = " \t\n\v\f\r"
MESSAGES = "array<struct<role:string,text:string>>"


def turn_letter(role: str, text: str, repeated: bool) -> str:
    """b for a blank turn, d for a repeated one, else the role's initial (o for an unknown role), upper-case if the text breaks off."""
    last = text.rstrip(SPACE)[-1:]
    if not last:
        return "b"
    if repeated:
        return "d"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter if last in ".!?" else letter.upper()


def edits(letter: str, last: str) -> list[tuple[str, str, int]]:
    """What can be done with a turn after the role ``last``: the edit's initial, the role then last, the cost."""
    found = [("D", last, DELETE)]
    if letter not in "bd":
        extra = TRUNCATED * letter.isupper()
        found.append(("R", NEXT[last][-1], REROLE + extra))
        if letter.lower() in NEXT[last]:
            found.append(("K", letter.lower(), extra))
    return found


@functools.lru_cache(maxsize=1 << 16)
def cheapest_edits(letters: str, start: str = START, ends: tuple[tuple[str, int], ...] = tuple(END.items()), whole: bool = True) -> tuple[int, str]:
    """Least cost and, of the audits with that cost, the least, for the turns ``letters`` after the role ``start``.

    ``ends`` has the cost of what follows each role that can be last. Turns are inserted before one
    that is read, and after the last one only if it ends the ``whole`` conversation.
    """
    n = len(letters)
    steps = {last: ("I", NEXT[last][-1], INSERT) for last in NEXT}

    def forward(node):
        at, last = node
        if at < n or whole:
            yield (at, steps[last][1]), "I", INSERT
        if at < n:
            yield from (((at + 1, role), initial, cost) for initial, role, cost in edits(letters[at], last))

    def backward(node):
        at, role = node
        if at < n or whole:
            yield from (((at, last), "I", INSERT) for last, step in steps.items() if step[1] == role)
        if at:
            yield from (((at - 1, last), initial, cost) for last in NEXT for initial, then, cost in edits(letters[at - 1], last) if then == role)

    # Of each node reached from either side: the least cost, and the least audit with it.
    reached = [{(0, start): (0, "")}, {(n, role): (cost, "") for role, cost in ends}]
    heaps = [[(*label, node) for node, label in side.items()] for side in reached]
    heapq.heapify(heaps[1])
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[0][0][0] > heaps[1][0][0])
        cost, audit, node = heapq.heappop(heaps[side])
        if (cost, audit) != reached[side][node]:
            continue
        if node in reached[1 - side]:
            best = min(best, cost + reached[1 - side][node][0])
        for other, initial, more in (backward if side else forward)(node):
            label = (cost + more, initial + audit if side else audit + initial)
            if other not in reached[side] or label < reached[side][other]:
                reached[side][other] = label
                heapq.heappush(heaps[side], (*label, other))
                if other in reached[1 - side]:
                    best = min(best, label[0] + reached[1 - side][other][0])
    crossings = reached[0].keys() & reached[1].keys()
    return min((reached[0][x][0] + reached[1][x][0], reached[0][x][1] + reached[1][x][1]) for x in crossings)


def role_after(letters: str, audit: str, last: str) -> str:
    """The role that is last once ``audit`` was applied to the turns ``letters`` after the role ``last``."""
    turns = iter(letters)
    for initial in audit:
        letter = next(turns) if initial != "I" else ""
        last = last if initial == "D" else letter.lower() if initial == "K" else NEXT[last][-1]
    return last


def plan_parts(parts: list[str]) -> tuple[int, list[tuple[str, str]]]:
    """The least cost of a conversation, and for each part the role before it and its audit."""
    ends = [END]  # what the parts from each one on cost after each role
    for k in range(len(parts) - 1, 0, -1):
        costs = ends[0]
        if k == len(parts) - 1:  # a last turn can be added
            costs = {last: min(costs.get(last, 99), INSERT + costs.get(NEXT[last][-1], 99), 2 * INSERT + costs.get(NEXT[NEXT[last][-1]][-1], 99)) for last in NEXT}
        for letter in reversed(parts[k]):
            read = {last: min(cost + costs[role] for _, role, cost in edits(letter, last)) for last in NEXT}
            once = {last: min(read[last], INSERT + read[NEXT[last][-1]]) for last in NEXT}
            costs = {last: min(once[last], INSERT + once[NEXT[last][-1]]) for last in NEXT}
        ends.insert(0, costs)
    last, plan, total = START, [], 0
    for k, letters in enumerate(parts):
        cost, audit = cheapest_edits(letters, last, tuple(ends[k].items()), k == len(parts) - 1)
        total = total if k else cost
        plan.append((last, audit))
        last = role_after(letters, audit, last)
    return total, plan


def edited(turns: list[dict], audit: str, last: str) -> list[dict]:
    """The messages that ``audit`` makes of ``turns`` after the role ``last``."""
    out, left = [], iter(turns)
    for initial in audit:
        turn = next(left) if initial != "I" else {"role": "", "text": ""}
        if initial == "D":
            continue
        last = turn["role"][:1] if initial == "K" else NEXT[last][-1]
        out.append({"role": turn["role"] if initial == "K" else ROLES[last], "text": turn["text"]})
    return out


def conversation_parts(turns: DataFrame) -> DataFrame:
    """conv_id, part and the part's turns (turn, role, text, repeated) in order; long conversations have several parts."""
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = stored(rows.withColumn("repeated", F.row_number().over(seen) > 1), "turns")
    long = stored(rows.groupBy("conv_id").count().where(F.col("count") > PART_TURNS), "long-conversations")
    n_long = long.agg(F.sum("count")).first()[0] or 0
    order = ["turn", "role", "text", "repeated"]
    gathered = F.sort_array(F.collect_list(F.struct(*order))).alias("turns")
    ids = broadcast_if_small(long.select("conv_id"))
    parts = rows.join(ids, "conv_id", "left_anti").groupBy("conv_id").agg(gathered).withColumn("part", F.lit(0))
    if n_long:
        ranges = rows.join(ids, "conv_id", "left_semi").repartitionByRange(2 * n_long // PART_TURNS + 1, "conv_id", *order)
        split = stored(ranges.withColumn("part", F.spark_partition_id()), "long-turns")
        parts = parts.unionByName(split.groupBy("conv_id", "part").agg(gathered))
    return parts.select("conv_id", "part", "turns")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired messages of every conversation in ``turns`` (conv_id, turn, role, text), with a report on it.

    A row per part of a conversation: conv_id, part, n_parts, messages (role, text) and the part's
    audit; blank, duplicate, truncated and illegal (neighbouring roles that may not follow each
    other) and cost are those of the whole conversation. Turns are ordered by number, nulls first, then by
    role and text. A null role or text counts as one space, so such a turn is of no known role, or blank.
    """
    parts = stored(conversation_parts(turns), "conversation-parts")
    counts = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"

    def letter_batches(batches):
        for batch in batches:
            turns = batch["turns"].to_pylist()
            letters = ["".join(turn_letter(t["role"], t["text"], t["repeated"]) for t in own) for own in turns]
            initials = ["".join((t["role"] or "-")[0] for t in own) for own in turns]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(letters, pa.string()), pa.array(initials, pa.string())],
                                             ["conv_id", "part", "letters", "initials"])

    def plan_batches(batches):
        for batch in batches:
            rows = []
            for conv_id, own in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist(), strict=True):
                letters, initials = "".join(p["letters"] for p in own), "".join(p["initials"] for p in own)
                cost, plan = plan_parts([p["letters"] for p in own])
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
                found = (letters.count("b"), letters.count("d"), sum(map(str.isupper, letters)), illegal, cost)
                rows += [(conv_id, p["part"], len(own), last, audit, *found) for p, (last, audit) in zip(own, plan, strict=True)]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), *[pa.int64()] * 5]
            columns = list(zip(*rows, strict=True)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["conv_id", "part", "n_parts", "last", "audit", "blank", "duplicate", "truncated", "illegal", "cost"])

    def edit_batches(batches):
        for batch in batches:
            own = zip(*(batch[name].to_pylist() for name in ("turns", "audit", "last")), strict=True)
            messages = pa.array([edited(*x) for x in own], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            kept = batch.drop_columns(["turns", "last"])
            yield pa.RecordBatch.from_arrays([*kept.columns, messages], [*kept.schema.names, "messages"])

    letters = map_batches(parts, letter_batches, "conv_id bigint, part int, letters string, initials string")
    whole = letters.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "letters", "initials"))).alias("parts"))
    plan = map_batches(whole, plan_batches, f"conv_id bigint, part int, n_parts int, last string, audit string, {counts}")
    return map_batches(parts.join(plan, ["conv_id", "part"]), edit_batches, f"conv_id bigint, part int, n_parts int, audit string, {counts}, messages {MESSAGES}")


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the cheapest edits, and a digest of the repaired messages."""
    repaired = stored(repair_conversations(turns), "repaired-conversations")
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    found = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost"]

    def digest_batches(batches):
        """One conversation after another, its parts in order; only the digest is held."""
        current, digest, audit, written = None, None, [], False

        def row():
            return pa.RecordBatch.from_arrays([*current, pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], [*found, "audit", "repaired_sha256"])

        for batch in batches:
            for k in range(batch.num_rows):
                own = batch.slice(k, 1)
                if current is None or own["conv_id"] != current[0]:
                    if current is not None:
                        yield row()
                    current, digest, audit, written = [own[name] for name in found], hashlib.sha256(), [], False
                audit.append(own["audit"][0].as_py())
                if own["n_messages"][0].as_py():
                    digest.update(b"\n" * written + own["said"][0].as_py().encode())
                    written = True
        if current is not None:
            yield row()

    short = repaired.where("n_parts = 1").select(*found, "audit", F.sha2(said, 256).alias("repaired_sha256"))
    parts = repaired.where("n_parts > 1").select(*found, "part", "audit", F.size("messages").alias("n_messages"), said.alias("said"))
    long = map_batches(parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"), digest_batches, short.schema)
    numbers = turns.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    return numbers.join(short.unionByName(long), "conv_id").select("conv_id", "gaps", *found[1:], "audit", "repaired_sha256")


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The report over a folder's conversations."""
    return repair_report(read_table(spark, folder, "conversations"))
