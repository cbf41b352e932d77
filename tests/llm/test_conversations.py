"""Conversation repair compared with a search through all edits, and its long conversations cut into stretches."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import numpy as np
import pytest

from loanlake.llm import conversations as c

WHITE = re.compile("[^\x20\x09-\x0D]")


def expected(rows: list[tuple]) -> tuple:
    """Tries every edit of one conversation: rows (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        marks = WHITE.findall(text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else "")
        seen.add((role, text))

    def fits(before: str, role: str) -> bool:
        return role != "" and before + role in ("s", "u", "su", "ua", "au")

    @lru_cache(maxsize=None)
    def best(i: int, before: str, inserted: int) -> tuple:
        found = []
        if i == len(rows) and before in ("", "a"):
            found.append((0, "", ()))

        def add(cost: int, letter: str, line: tuple, rest: tuple) -> None:
            found.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserted < 3:
            for role in ("user", "assistant"):
                if fits(before, role[0]):
                    add(2, "I", (f"{role}:",), best(i, role[0], inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(3, "D", (), best(i + 1, before, 0))
            if faults[i] in ("", "truncated"):
                more = int(faults[i] == "truncated")
                if fits(before, role[:1]):
                    add(more, "K", (f"{role}:{text}",), best(i + 1, role[:1], 0))
                for other in ("user", "assistant"):
                    if fits(before, other[0]):
                        add(2 + more, "R", (f"{other}:{text}",), best(i + 1, other[0], 0))
        return min(found, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, *_ in rows if t is not None]
    initials = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats() -> dict:
    """Made-up conversations with odd roles, repeated and missing turns, blank and unfinished texts."""
    pick = random.Random(5)
    texts = ["Hi.", "Yes!", "No", "Well?\n", " \t", "", "Go on. ", " "]
    found = {n: [(pick.choice([None, *range(9)]), pick.choice(["system", "user", "assistant", "assistant", "user", "tool", ""]),
                  pick.choice(texts) if pick.random() < 0.4 else f"Line {pick.random()}.") for _ in range(pick.choice([1, 2, 3, 5, 8, 12]))] for n in range(300)}
    found[None] = [(1, "user", "Hi."), (2, "assistant", "Yes!")]
    found[999] = [(i, pick.choice(["user", "assistant", "system"]), f"Line {i}{pick.choice('.,')}") for i in range(150)]
    return {k: sorted(v, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode())) for k, v in found.items()}


@pytest.mark.parametrize("partitions", [1, 40])
def test_repair_matches_a_search_through_all_edits(spark, chats, partitions):
    rows = [(k, *r, "x") for k, v in chats.items() for r in v]
    random.Random(1).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edited = c.repair(spark, spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")).cache()
        assert edited.count() == len(rows)
        got = {r["conv_id"]: tuple(r)[1:] for r in c.summarise(edited).collect()}
        lines: dict = {}
        for r in c.turns(edited).orderBy("at", "place").collect():
            lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {k: expected(v) for k, v in chats.items()}
    assert all(hashlib.sha256("\n".join(lines.get(k, [])).encode()).hexdigest() == v[-1] for k, v in got.items())


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert c.summarise(c.repair(spark, empty)).count() == 0
    edited = c.repair(spark, spark.createDataFrame([("a", None, None, None)], empty.schema))
    assert [tuple(r) for r in c.summarise(edited).collect()] == [("a", 0, 1, 0, 0, 0, 3, "D", hashlib.sha256(b"").hexdigest())]


def test_long_audits_are_ranked(chats):
    codes = np.array([1, *([2, 3] * 20_000)])
    (audit, states, last), = c.least_audits([(codes, c.END)], [(0, 0)])
    assert audit == "K" * 40_001 and last == 3 and states.startswith("12323")
