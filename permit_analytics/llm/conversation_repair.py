"""Repair of conversations whose turns are damaged, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. The turns
are aligned to each feasible length of that alternating string with the Wagner-Fischer algorithm. The cheapest alignment
so far bounds the lengths worth trying and the band of the table that is filled in (Ukkonen); of equally cheap
alignments, the one whose backtraced edits come first in the alphabet is taken.

Long conversations are aligned in blocks of turns, from every state in which a block can begin to every state in which
it can end. Which of these alignments fit together best then follows from their costs alone, so no task holds the turns
of a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permit_analytics.session import new_run_folder
from permit_analytics.sources.sinks import write_table

BLOCK_TURNS = 64
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
SPACES = r"\x20\x09-\x0D"

# States between turns: nothing yet, then the initial of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
# What completes a conversation that ends in each state.
ENDINGS = ("", "II", "I", "")
LEGAL_NEIGHBOURS = ("su", "ua", "au")

# In a signature each turn is one letter: its role's initial (x for unknown roles), in upper case if the text is
# truncated, or DOOMED for a turn that can't stay.
DOOMED = "-"
NEVER = 1 << 30


def _shift(turns: int) -> int:
    """The least cost of leaving out ``turns`` turns, or of adding as many if negative."""
    return turns * DELETE if turns > 0 else -turns * INSERT


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``target`` and end with a given turn, if they cost ``limit`` at most.

    Returns their cost and initials: Delete, Insert, Keep, Rerole. ``costs[i][j]`` is the cost of making the rest of the
    target from ``j`` on out of the turns from ``i`` on, filled in only where a path within the limit can pass.
    """
    n, m = len(turns), len(target)
    band = [d for d in range(-m, n + 1) if _shift(d) + _shift(n - m - d) <= limit]
    if not band:
        return None
    costs = [[NEVER] * (m + 2) for _ in range(n + 1)]
    costs[n][m] = 0

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """The edits possible here in alphabetical order: initial, cost, and where they lead."""
        turn, wanted = turns[i], target[j:j + 1]
        yield "D", DELETE, i + 1, j
        if wanted in ROLES:
            yield "I", INSERT, i, j + 1
        if wanted and turn != DOOMED:
            extra = TRUNCATED if turn.isupper() else 0
            if turn.lower() == wanted:
                yield "K", extra, i + 1, j + 1
            elif wanted in ROLES:
                yield "R", REROLE + extra, i + 1, j + 1

    for i in range(n - 1, -1, -1):
        for j in range(min(m, i - band[0]), max(0, i - band[-1]) - 1, -1):
            costs[i][j] = min(cost + costs[to_i][to_j] for _, cost, to_i, to_j in edits(i, j))
    if costs[0][0] > limit:
        return None
    i, j, audit = 0, 0, []
    while i < n:
        edit, _, i, j = next(e for e in edits(i, j) if e[1] + costs[e[2]][e[3]] == costs[i][j])
        audit.append(edit)
    return costs[0][0], "".join(audit)


def _reroled(turns: str, entry: int) -> int:
    """The cost of the plain repair that deletes what can't stay and changes the role of every turn out of place."""
    kept = turns.replace(DOOMED, "")
    wanted = ("au" if entry == USER else "ua") * len(kept)
    return ((len(turns) - len(kept)) * DELETE + sum(turn.isupper() for turn in kept) * TRUNCATED
            + sum(turn.lower() != role for turn, role in zip(kept, wanted)) * REROLE)


@lru_cache(maxsize=1 << 16)
def alignments(turns: str, entry: int) -> dict[int, tuple[int, str]]:
    """For every state in which these turns can end, the cheapest edits that lead there from ``entry``."""
    doomed, best = turns.count(DOOMED), {}
    kept = len(turns) - doomed
    pairs = ("au" if entry == USER else "ua") * (len(turns) + 1)
    targets = sorted((pairs[:length] for length in range(len(pairs))), key=lambda t: abs(kept - len(t)))
    # One more turn deleted from the plain repair ends it in the other state.
    plain = _reroled(turns, entry) + DELETE
    if entry == START:
        targets += ["s" + target for target in targets]
    for target in targets:
        state = STATE_OF[target[-1]] if target else entry
        limit = best[state][0] if state in best else len(turns) * DELETE if state == SYSTEM else plain
        if doomed * DELETE + _shift(kept - len(target)) <= limit and (found := align(turns, target, limit)):
            best[state] = min(found, best.get(state, found))
    return best


def _faults(turns: DataFrame) -> DataFrame:
    """One row per different turn of a conversation, without its text: copies, and whether it is blank, first, cut off."""
    marked = turns.select("conv_id", "turn", "role", "text_key",
                          (~F.col("text").rlike(f"[^{SPACES}]")).alias("blank"),
                          (~F.col("text").rlike(rf"[.!?][{SPACES}]*\z")).alias("truncated"))
    same = ["conv_id", "role", "text_key"]
    rows = marked.groupBy(*same, "turn").agg(F.count("*").alias("copies"), F.first("blank").alias("blank"),
                                             F.first("truncated").alias("truncated"))
    # A count of ten thousand equal turns is one row here; equal texts of different turns are joined, not gathered.
    first = marked.groupBy(*same).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    return rows.join(first, same).withColumn("first", F.col("turn").eqNullSafe(F.col("first.turn")))


BLOCKS = ("block bigint, turns string, roles array<string>, text_keys array<binary>, blank bigint, duplicate bigint, "
          "truncated bigint, illegal bigint, initials string, "
          "ways array<struct<entry: int, exit: int, cost: bigint, audit: string>>")


def _blocks(faults: DataFrame) -> DataFrame:
    """The turns in order, in blocks of bounded size; each block with its alignments between all states."""
    id_type = faults.schema["conv_id"].dataType.simpleString()

    def run(batches):
        schema, number = None, TaskContext.get().partitionId() << 33
        current, rows, entries, done = None, [], range(4), []

        def finish():
            nonlocal number, rows
            letters = []
            for role, _, fault in rows:
                initial = role[:1] if role[:1] in STATE_OF else "x"
                letters.append(DOOMED if fault in ("blank", "duplicate") else
                               initial.upper() if fault else initial)
            signature, initials = "".join(letters), [role[:1] or " " for role, *_ in rows]
            faults = [fault for *_, fault in rows]
            # Ordered by their edits, so that among equally cheap ways the first is right.
            ways = sorted((entry, audit, leaving, cost) for entry in entries
                          for leaving, (cost, audit) in alignments(signature, entry).items())
            done.append((current, number, signature, [r[0] for r in rows], [r[1] for r in rows],
                         *map(faults.count, ("blank", "duplicate", "truncated")),
                         sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:])),
                         initials[0] + initials[-1],
                         [{"entry": e, "exit": x, "cost": c, "audit": a} for e, a, x, c in ways]))
            number, rows = number + 1, []

        def sent():
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("block", pa.int64()), ("turns", pa.string()),
                ("roles", pa.list_(pa.string())), ("text_keys", pa.list_(pa.binary())),
                *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal")), ("initials", pa.string()),
                ("ways", pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()),
                                             ("audit", pa.string())])))])
            for conv_id, role, key, copies, blank, truncated, first in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "role", "text_key", "copies", "blank", "truncated", "first"))):
                if conv_id != current:
                    if rows:
                        finish()
                    # The first conversation of a task may have begun in the task before.
                    entries, current = range(4) if current is None else (START,), conv_id
                for copy in range(copies):
                    rows.append((role, key, "blank" if blank else "duplicate" if copy or not first else
                                 "truncated" if truncated else None))
                    if len(rows) == BLOCK_TURNS:
                        finish()
                        entries = range(4)
                    if len(done) >= 1000:
                        yield sent()
                        done.clear()
        if rows:
            finish()
        if done:
            yield sent()

    order = ("conv_id", "turn", "role", "text_key")
    return faults.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, f"conv_id {id_type}, {BLOCKS}")


def _choose(blocks: DataFrame) -> DataFrame:
    """For every block, which of its ways belongs to the cheapest repair of the whole conversation.

    A conversation's blocks meet here as a few small numbers for every ``BLOCK_TURNS`` turns.
    """
    id_type = blocks.schema["conv_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            chosen = []
            for conv_id, chain in zip(batch.column("conv_id").to_pylist(), batch.column("chain").to_pylist()):
                ahead, steps = [len(e) * INSERT for e in ENDINGS], []
                for block in reversed(chain):
                    best = [(NEVER << 20, -1, -1)] * 4
                    for way, (entry, leaving, cost) in enumerate(zip(block["entry"], block["exit"], block["cost"])):
                        best[entry] = min(best[entry], (cost + ahead[leaving], way, leaving))
                    ahead = [total for total, *_ in best]
                    steps.append(best)
                state, last = START, ""
                for block, best in zip(chain, reversed(steps)):
                    _, way, leaving = best[state]
                    seam = last + block["initials"][0]
                    chosen.append((conv_id, block["block"], way, state, "" if block is not chain[-1] else ENDINGS[leaving],
                                   int(len(seam) == 2 and seam not in LEGAL_NEIGHBOURS)))
                    state, last = leaving, block["initials"][1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*chosen), (batch.schema.field("conv_id").type, pa.int64(), pa.int32(),
                                                               pa.int32(), pa.string(), pa.int64()))],
                ["conv_id", "block", "way", "state", "ending", "seam"])

    link = F.struct("block", "initials", *[F.col(f"ways.{c}").alias(c) for c in ("entry", "exit", "cost")])
    chains = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(link)).alias("chain"))
    return chains.mapInArrow(run, f"conv_id {id_type}, block bigint, way int, state int, ending string, seam bigint")


def _edited(blocks: DataFrame) -> DataFrame:
    """The turns of the repaired conversations; inserted ones have no text_key."""
    id_type = blocks.schema["conv_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            out = []
            for conv_id, block, state, audit, roles, keys in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "block", "state", "audit", "roles", "text_keys"))):
                given = zip(roles, keys)
                for place, edit in enumerate(audit):
                    role, key = next(given) if edit != "I" else (None, None)
                    if edit != "D":
                        initial = role[0] if edit == "K" else "a" if state == USER else "u"
                        state = STATE_OF[initial]
                        out.append((conv_id, block, place, role, key, role if edit == "K" else ROLES[initial]))
            types = (batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.string(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                                             ["conv_id", "block", "place", "role", "text_key", "new_role"])

    return blocks.select("conv_id", "block", "state", "audit", "roles", "text_keys").mapInArrow(
        run, f"conv_id {id_type}, block bigint, place int, role string, text_key binary, new_role string")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation (conv_id, turn, role, text) and repair it by the cheapest edits.

    Turns follow each other by ``turn``, those without a number first; within one number, by role, with equal turns side
    by side. A turn is blank, or repeats an earlier one, or is truncated (its text ends without ``.``, ``!`` or ``?``);
    its first fault counts. Blank and repeated turns are deleted. Null roles and texts count as empty, rows without a
    conv_id are left out, other columns are ignored.

    Returns two tables. The reports hold conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles can't follow each other), cost and audit (the edits' initials: Delete, Insert, Keep, Rerole).
    The repaired turns hold conv_id, block and place (which order them), role and text.
    """
    folder = new_run_folder(conversations.sparkSession, "conversation_repair")
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).withColumn(
        "text_key", F.unhex(F.sha2("text", 256)))
    blocks = write_table(_blocks(_faults(turns)), f"{folder}/blocks")
    way = F.element_at("ways", F.col("way") + 1)
    solved = write_table(
        blocks.join(_choose(blocks), ["conv_id", "block"])
        .withColumn("cost", way["cost"] + F.length("ending") * INSERT)
        .withColumn("audit", F.concat(way["audit"], "ending")).withColumn("illegal", F.col("illegal") + F.col("seam"))
        .drop("ways", "turns", "initials", "way", "ending", "seam"), f"{folder}/solved")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    reports = solved.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "audit")))["audit"], "").alias("audit"))
    texts = turns.select("conv_id", "role", "text_key", "text").dropDuplicates(["conv_id", "role", "text_key"])
    repaired = _edited(solved).join(texts, ["conv_id", "role", "text_key"], "left").select(
        "conv_id", "block", "place", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return gaps.join(reports, "conv_id").select("conv_id", "gaps", *counts, "audit"), repaired
