"""Repair of conversations: the cheapest edits that give every one a proper order of roles.

A proper conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Rows may be kept (K), deleted (D) or given another role (R), and empty turns inserted (I). The
letters of the edits, in order, are the audit; of equally cheap ones the first in ASCII order is taken.

Rows are sorted over all tasks, so a long conversation lies in several of them. Each task finds what its
stretch of the conversation costs from any state to any other; these few numbers are put together,
and then every stretch is repaired on its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import stored

WHITE = " \t\n\x0b\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

# States of a repaired conversation: nothing yet, after system, after user, after assistant.
ROLES = ("", "system", "user", "assistant")
NEXT = (2, 2, 3, 2)  # the state after a user or assistant turn, whichever may follow
KEEP = ({}, {0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3})  # role of a row -> states in which it may be kept
TAIL = ((), (2, 3), (3,), ())  # turns to insert at the end
END = tuple(float(INSERT_COST * len(t)) for t in TAIL)
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
STOP, DELETE, INSERT, KEPT, REROLE = range(5)
ROW_EDITS = re.compile("I*[DKR](?:I+$)?")  # insertions at the end belong to the last row
SLICE_ROWS = 200_000


@lru_cache(maxsize=None)
def step(after: tuple[float, ...], code: int) -> tuple[tuple[float, ...], float, np.ndarray]:
    """One row of the cost search, from the last row to the first.

    ``after`` holds the cost from each state behind the row on, less the smallest; ``code`` is the row's role plus
    four times its fault. Returns the same before the row, the smallest cost that was taken off,
    and the arcs of cheapest edits: state, letter, rows passed, new state. Few such costs exist, so most calls repeat earlier ones.
    """
    role, fault = code % 4, code // 4
    arcs = [(q, DELETE, 1, q, DELETE_COST + after[q]) for q in range(4)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        arcs += [(q, KEPT, 1, to, extra + after[to]) for q, to in KEEP[role].items()]
        arcs += [(q, REROLE, 1, to, extra + REROLE_COST + after[to]) for q, to in enumerate(NEXT)]
    best = [min(cost for p, *_, cost in arcs if p == q) for q in range(4)]
    for q in (2, 3, 0, 1):
        best[q] = min(best[q], INSERT_COST + best[NEXT[q]])
    arcs += [(q, INSERT, 0, to, INSERT_COST + best[to]) for q, to in enumerate(NEXT)]
    cheapest = [a[:4] for a in arcs if a[4] == best[a[0]] < inf]
    least = min(best)
    return tuple(b - least for b in best), least, np.array(cheapest, np.int64)


def costs(codes: np.ndarray, end: tuple[float, ...]) -> tuple[list[float], list[np.ndarray]]:
    """The cost of repairing all rows from each state on, given that from each state behind them, and the rows' arcs."""
    low = min(end)
    after, total, arcs = tuple(e - low for e in end), low, []
    for code in reversed(codes.tolist()):
        after, least, found = step(after, code)
        total += least
        arcs.append(found)
    return [a + total for a in after], arcs[::-1]


def least_audits(stretches: list[tuple[np.ndarray, tuple[float, ...]]], entries: list[tuple[int, int]]) -> list[tuple[str, str, int]]:
    """The first audit in ASCII order among the cheapest, for each entry: a stretch (rows, costs behind them) and a state.

    Returns the audit, the states after its edits as digits, and the last state. Cheapest arcs are
    ranked by their letter, then by the first 2, 4, 8 ... letters of the audit that starts with them: the rank of an arc and the
    rank of the arc as many letters further on. Pointers to those arcs double likewise, and in the end they
    lead from the arc of least rank through the whole audit.
    """
    nodes, found = [0], []
    for codes, end in stretches:
        rows = costs(codes, end)[1]
        at = nodes[-1] + 4 * np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        found.append(np.concatenate([*rows, np.zeros((0, 4), np.int64)]) + np.stack([at, 0 * at, 0 * at, at], 1))
        found[-1][:, 3] += 4 * found[-1][:, 2]
        behind = nodes[-1] + 4 * len(rows) + np.arange(4)
        found.append(np.stack([behind, 0 * behind, 0 * behind, behind], 1))
        nodes.append(nodes[-1] + 4 * len(rows) + 4)
    node, letter, _, head = np.concatenate(found).T

    def first_of_node(rank: np.ndarray) -> np.ndarray:
        order = np.lexsort((rank, node))
        order = order[np.diff(node[order], prepend=-1) > 0]
        best = np.zeros(nodes[-1], np.int64)
        best[node[order]] = order
        return best

    rank, further = letter, first_of_node(letter)[head]
    pointers = [further]
    while letter[further].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[further], return_inverse=True)[1]
        further = further[further]
        pointers.append(further)
    path = first_of_node(rank)[[nodes[s] + state for s, state in entries]][:, None]
    for further in pointers:
        path = np.concatenate([path, further[path]], 1)
    length = (letter[path] != STOP).sum(1)
    letters, states = LETTERS[letter[path]], (head[path] % 4 + ord("0")).astype(np.uint8)
    return [(a[:n].tobytes().decode(), s[:n].tobytes().decode(), int(last) - ord("0")) for a, s, n, last in zip(letters, states, length, states[:, -1])]


def find_faults(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows (conv_id, turn, role, text) in order, with their place ``at`` and their first ``fault``.

    A conversation's rows go by turn, nulls first, then by role and text. Null roles and texts are
    empty. A row is blank without any character but white space, a duplicate if its role and text occurred
    earlier in the conversation, truncated if it does not end in a full stop, exclamation or question mark.
    """
    order = ["conv_id", "turn", "role", "text", "_row"]
    filled = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         F.monotonically_increasing_id().alias("_row"))
    sorted_rows = filled.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
    table = stored(spark, sorted_rows.withColumn("at", F.monotonically_increasing_id()), "turns")
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    first = table.groupBy("conv_id", "role", F.sha2("text", 256).alias("text")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    return table.join(first, "at", "left").withColumn("fault", F.when(end == "", BLANK).when(
        F.col("first").isNull(), DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)).drop("first")


def find_edits(spark: SparkSession, faults: DataFrame) -> DataFrame:
    """The edits of each row of ``find_faults``: ``at``, ``edits`` (letters) and ``states`` (a digit for each letter).

    Inserted turns belong to the row that follows them, at the end of a conversation to the last row.
    """
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    row = F.struct("at", (role + 4 * F.col("fault")).cast("int").alias("code"))
    part = F.shiftright("at", 33).alias("part")
    grouped = faults.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    stretches = stored(spark, grouped.select("conv_id", "part", F.col("rows.at").alias("at"), F.col("rows.code").alias("code")), "stretches")

    # Conversations that lie in several tasks: at most two stretches of each task belong to them.
    split = stretches.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("conv_id").alias("_id"))

    def through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = [tuple(0.0 if q == to else inf for q in range(4)) for to in range(4)]
        for batch in batches:
            codes = [np.array(c) for c in batch.column("code").to_pylist()]
            table = [[x for unit in units for x in costs(c, unit)[0]] for c in codes]
            yield pa.RecordBatch.from_arrays([batch.column("start"), pa.array(table, pa.list_(pa.float64()))], ["start", "costs"])

    start = F.get("at", F.lit(0)).alias("start")
    pieces = stretches.join(F.broadcast(split), F.col("conv_id").eqNullSafe(F.col("_id")))
    found = pieces.select(start, "code").mapInArrow(through, "start long, costs array<double>")
    several = pieces.select("conv_id", start).join(found, "start").orderBy(F.desc("start")).collect()
    ends, behind = {}, {}
    for r in several:  # from the last stretch to the first
        end = behind.get(r["conv_id"], END)
        ends[r["start"]] = (list(end), r["conv_id"] not in behind)
        behind[r["conv_id"]] = tuple(min(r["costs"][4 * to + q] + end[to] for to in range(4)) for q in range(4))
    known = spark.createDataFrame([(s, end, last) for s, (end, last) in ends.items()], "start long, end array<double>, last boolean")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["start", "code", "end", "last"]).to_pylist()
            sizes: dict[int, list[int]] = {}
            for i, r in enumerate(rows):
                sizes.setdefault(len(r["code"]).bit_length(), []).append(i)
            for size, members in sizes.items():
                most = max(1, SLICE_ROWS >> size)
                for some in (members[k:k + most] for k in range(0, len(members), most)):
                    chosen = [(np.array(rows[i]["code"]), tuple(rows[i]["end"] or END)) for i in some]
                    entries = [(s, q) for s, i in enumerate(some) for q in (range(4) if rows[i]["end"] else (0,))]
                    out = []
                    for (s, q), (audit, states, last) in zip(entries, least_audits(chosen, entries)):
                        tail = TAIL[last] if rows[some[s]]["last"] is not False else ()
                        audit, states = audit + "I" * len(tail), states + "".join(map(str, tail))
                        cuts = [m.span() for m in ROW_EDITS.finditer(audit)]
                        out.append((rows[some[s]]["start"], q, last, [audit[a:b] for a, b in cuts], [states[a:b] for a, b in cuts]))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["start", "entry", "exit", "edits", "states"])

    repaired = stored(spark, stretches.select(start, "code").join(F.broadcast(known), "start", "left").mapInArrow(
        repair, "start long, entry long, exit long, edits array<string>, states array<string>"), "audits")
    exits = {(r["start"], r["entry"]): r["exit"] for r in repaired.join(F.broadcast(known), "start").select("start", "entry", "exit").collect()}
    state, taken = {}, []
    for r in reversed(several):
        taken.append((r["start"], state.get(r["conv_id"], 0)))
        state[r["conv_id"]] = exits[taken[-1]]
    chosen = spark.createDataFrame(taken, "start long, taken long")
    audits = repaired.join(F.broadcast(chosen), "start", "left").where(F.col("entry") == F.coalesce("taken", F.lit(0)))
    rows = stretches.select(start, "at").join(audits, "start")
    return rows.select(F.explode(F.arrays_zip("at", "edits", "states")).alias("r")).select("r.*")


def repair(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows of all conversations (conv_id, turn, role, text) in order (``at``) with their ``fault`` and cheapest ``edits``.

    Keeping a row is free, another role costs 2, deleting 3, an inserted turn 2, and a truncated row that stays 1.
    Blank and duplicate rows must go. ``states`` holds, for each letter of ``edits``, the index in ``ROLES`` of the last turn so
    far. Rows with a null conv_id form one conversation, other columns are left out, an empty table gives no rows.
    """
    faults = find_faults(spark, rows)
    return faults.join(find_edits(spark, faults), "at")


def turns(edited: DataFrame) -> DataFrame:
    """The repaired conversations of ``repair``: conv_id, role and text, in the order of ``at`` and ``place``."""
    edits = F.transform(F.split("edits", ""), lambda e, i: F.struct(e.alias("edit"), F.substring("states", i + 1, F.lit(1)).cast("int").alias("state")))
    role = F.get(F.array(*map(F.lit, ROLES)), F.col("e.state"))
    return edited.select("*", F.posexplode(edits).alias("place", "e")).where("e.edit != 'D'").select(
        "conv_id", "at", "place", F.when(F.col("e.edit") == "K", F.col("role")).otherwise(role).alias("role"),
        F.when(F.col("e.edit") == "I", "").otherwise(F.col("text")).alias("text"))


def summarise(edited: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: its faults, the edits and a checksum of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other, and
    ``repaired_sha256`` covers the lines ``role:text``. A checksum needs all turns in order, so
    a conversation passes through one task, row by row; only its audit is held in memory.
    """
    result = "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        open_one = None
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if open_one is None or open_one.conv_id != r["conv_id"]:
                    done += [open_one.row()] if open_one else []
                    open_one = Summary(r["conv_id"])
                open_one.add(r)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, batch.schema.field("conv_id").type if i == 0 else None) for i, c in enumerate(zip(*done))], names)
        if open_one:
            yield pa.RecordBatch.from_arrays([pa.array([c], batch.schema.field("conv_id").type if i == 0 else None) for i, c in enumerate(open_one.row())], names)

    rows = edited.select("conv_id", "at", "turn", "role", "text", "fault", "edits", "states")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(run, result.format(edited.schema["conv_id"].dataType.simpleString()))


class Summary:
    """What ``summarise`` returns for a conversation, from its rows in order."""

    COSTS = {"K": 0, "D": DELETE_COST, "R": REROLE_COST, "I": INSERT_COST}

    def __init__(self, conv_id: int | str | None) -> None:
        self.conv_id, self.first, self.last, self.turns = conv_id, None, None, 0
        self.faults, self.illegal, self.cost, self.audit = [0, 0, 0, 0], 0, 0, []
        self.initial, self.lines, self.digest = None, 0, hashlib.sha256()

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last, self.turns = row["turn"], self.turns + 1
        initial = row["role"][:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.faults[row["fault"]] += 1
        self.cost += TRUNCATED_COST * (row["fault"] == TRUNCATED and "D" not in row["edits"]) + sum(map(self.COSTS.get, row["edits"]))
        self.audit.append(row["edits"])
        for edit, state in zip(row["edits"], row["states"]):
            if edit != "D":
                role, text = row["role"] if edit == "K" else ROLES[int(state)], "" if edit == "I" else row["text"]
                self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
                self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults[BLANK:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())
