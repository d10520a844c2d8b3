"""Conversation repair against a search over all edits; all chat turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from permit_analytics.llm import conversation_repair as repair
from permit_analytics.llm import queries

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, block int"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns: str) -> tuple[int, str]:
    """The cheapest edits of a signature, by trying edit sequences in order of cost, then of the alphabet."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        options = [("I", 2, at, r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            options.append(("D", 3, at + 1, ""))
            if turn != repair.DOOMED:
                extra = int(turn.isupper())
                options += [("K", extra, at + 1, turn.lower()), *(("R", 2 + extra, at + 1, r) for r in "ua")]
        for edit, price, to, role in options:
            if re.fullmatch(r"s?(ua)*u?", roles[-1:].replace("a", "ua") + role):
                heapq.heappush(waiting, (cost + price, audit + edit, to, roles + role))


def solve(turns: str) -> tuple[int, str]:
    ways = repair.alignments(turns, repair.START)
    return min((cost + 2 * len(repair.ENDINGS[state]), audit + repair.ENDINGS[state])
               for state, (cost, audit) in ways.items())


def test_alignment_finds_the_cheapest_edits():
    rng = random.Random(5)
    for _ in range(400):
        turns = "".join(rng.choice("uuaaasUAx-") for _ in range(rng.randrange(1, 9)))
        assert solve(turns) == cheapest(turns), turns


def conversation(conv_id: int, initials: str):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    return [(conv_id, i, roles[c], f"Turn {i}.", "x", 1) for i, c in enumerate(initials)]


def reports(frame):
    return {r.conv_id: r for r in repair.repair_conversations(frame)[0].collect()}


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello.", "x", 1), (1, 0, "user", "Hello.", "x", 1), (1, 1, "assistant", " \n", "x", 1),
            (1, 3, "assistant", "Cut off", "x", 1), (1, None, None, None, "x", 1),
            (None, 0, "user", "No conversation.", "x", 1), *conversation(2, "suaua"), (3, None, "user", None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found, repaired = repair.repair_conversations(frame)
    assert {tuple(r) for r in found.collect()} == {
        (1, 1, 2, 1, 1, 3, 10, "DKDDK"), (2, 0, 0, 0, 0, 0, 0, "KKKKK"), (3, 0, 1, 0, 0, 0, 3, "D")}
    ordered = repaired.where("conv_id = 1").orderBy("block", "place").collect()
    assert [(r.role, r.text) for r in ordered] == [("user", "Hello."), ("assistant", "Cut off")]
    digests = {r.conv_id: r.repaired_sha256 for r in queries.repair_conversations(frame).collect()}
    import hashlib
    assert digests[1] == hashlib.sha256(b"user:Hello.\nassistant:Cut off").hexdigest()
    assert digests[3] == hashlib.sha256(b"").hexdigest()


def test_long_conversations_are_repaired_as_a_whole(spark):
    rng = random.Random(11)
    long = {i: "".join(rng.choice("ua" if rng.random() < 0.2 else "au"[j % 2]) for j in range(n))
            for i, n in enumerate((63, 64, 65, 128, 300, 700))}
    found = reports(spark.createDataFrame([t for i, c in long.items() for t in conversation(i, c)], SCHEMA).repartition(3))
    for i, initials in long.items():
        assert (found[i].cost, found[i].audit) == cheapest(initials)
        assert found[i].illegal == sum(a == b for a, b in zip(initials, initials[1:]))


def test_many_copies_of_one_turn(spark):
    rows = spark.range(5000).selectExpr("1L AS conv_id", "id % 2 AS turn", "'user' AS role", "'Again.' AS text")
    row = reports(rows)[1]
    assert (row.duplicate, row.cost, row.audit) == (4999, 3 * 4999 + 2, "K" + "D" * 4999 + "I")


def test_an_empty_table(spark):
    assert reports(spark.createDataFrame([], SCHEMA)) == {}
