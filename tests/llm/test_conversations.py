"""Conversation repair against trying all edits. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from loglens.llm import conversations


def all_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The least cost and edits among all with at most two insertions in a place."""
    found = []
    inserts = ["", "I", "II"]

    def go(i: int, roles: str, cost: int, edits: str) -> None:
        if cost > 3 * len(turns):  # deleting everything costs no more
            return
        for more in inserts:
            for new in itertools.product("ua", repeat=len(more)):
                said, spent, done = roles + "".join(new), cost + 2 * len(more), edits + more
                if not re.fullmatch("(s?(ua)*u?)?", said):
                    continue
                if i == len(turns):
                    if re.fullmatch("(s?(ua)+)?", said):
                        found.append((spent, done))
                    continue
                initial, worthless, truncated = turns[i]
                go(i + 1, said, spent + 3, done + "D")
                if not worthless:
                    go(i + 1, said + (initial or "-"), spent + truncated, done + "K")
                    for role in "ua":
                        go(i + 1, said + role, spent + 2 + truncated, done + "R")

    go(0, "", 0, "")
    return min(found)


def test_edits_equal_trying_all():
    rng = random.Random(8)
    for _ in range(150):
        turns = [(rng.choice("ssuuuaaax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(5))]
        turns = [(role, worthless, truncated and not worthless) for role, worthless, truncated in turns]
        assert conversations.lightest_edits(turns) == all_edits(turns), turns


def test_sections_change_nothing(monkeypatch):
    rng = random.Random(9)
    for _ in range(40):
        turns = [(rng.choice("suuuaaax"), rng.random() < 0.1, rng.random() < 0.3) for _ in range(60)]
        whole = conversations.lightest_edits(turns)
        monkeypatch.setattr(conversations, "_SECTION", rng.randrange(1, 9))
        assert conversations.lightest_edits(turns) == whole
        monkeypatch.undo()


def test_repair(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Cut of"),  # a copy, a gap and no answers
        (3, 0, "assistant", " \n"), (3, None, None, None),  # nothing worth keeping
        (4, 0, "system", "Be kind."), (4, 1, "user", "Why?"), (4, 2, "assistant", "So!"), (4, 5, "user", "Why?"),
        (None, 7, "user", "No number."),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id int, turn int, role string, text string, audit string, place int")
    report, turns = conversations.repair(table)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 2, 6, "KDR"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (2, 0, 1, 0, 0, 3, "KKKD"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    said = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert said == {
        1: ["user:Hello.", "assistant:Hi."], 2: ["user:One.", "assistant:Cut of"],
        4: ["system:Be kind.", "user:Why?", "assistant:So!"], None: ["user:No number.", "assistant:"],
    }
    digests = {r.conv_id: r.sha256 for r in conversations.digests(turns).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in said.items()}


def test_one_long_conversation_and_none(spark):
    # Copies of one row, and a turn for each number: a conversation of 6,000 turns.
    long = spark.range(5000).selectExpr("7L conv_id", "id turn", "IF(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    copies = spark.range(1000).selectExpr("7L conv_id", "0L turn", "'user' role", "'0.' text")
    report, turns = conversations.repair(long.union(copies))
    row, = report.collect()
    assert (row.cost, row.duplicate, row.audit) == (3000, 1000, "K" + "D" * 1000 + "K" * 4999)
    assert turns.count() == 5000
    assert [t.collect() for t in conversations.repair(long.limit(0))] == [[], []]
