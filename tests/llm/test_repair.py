"""Repairs against a search over all edits, on small invented conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from encore.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cheapest edits by trying all of them: up to two inserts before each row and at the end."""
    faults, seen = [], set()
    for role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        faults.append("delete" if not visible or (role, text) in seen else "cut" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    inserts = [(("I", r, ""),) * 1 for r in ("user", "assistant")]
    inserts = [(), *inserts, *(a + b for a, b in itertools.product(inserts, repeat=2))]

    def choices(i):
        role, text = rows[i]
        options = [("D", None, None)]
        if faults[i] != "delete":
            options += [("K", role, text), ("R", "user", text), ("R", "assistant", text)]
        return options

    best = None
    slots = [p for i in range(len(rows)) for p in (inserts, [(c,) for c in choices(i)])] + [inserts]
    for pick in itertools.product(*slots):
        steps = [s for part in pick for s in part]
        if not SOUND.fullmatch("".join((r or " ")[0] for e, r, _ in steps if e != "D")):
            continue
        cost = sum({"D": 3, "K": 0, "R": 2, "I": 2}[e] for e, _, _ in steps)
        cost += sum(part[0][0] != "D" and f == "cut" for part, f in zip(pick[1::2], faults))
        text = "\n".join(f"{r}:{t}" for e, r, t in steps if e != "D")
        found = (cost, "".join(e for e, _, _ in steps), text)
        best = found if best is None else min(best, found)
    return best


@pytest.mark.parametrize("seed", range(3))
def test_cheapest_first_edits(spark, seed):
    rng = random.Random(seed)
    texts = ["One.", "Two?", "cut", " ", "Three! \n"]
    talks = {c: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 3))]
             for c in range(60)}
    rows = [(c, i, r, t, "x") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {r["conv_id"]: r for r in repair.report_repairs(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert set(got) == set(talks)
    for c, talk in talks.items():
        cost, audit, text = brute_force(talk)
        assert (got[c]["cost"], got[c]["audit"]) == (cost, audit), talk
        assert got[c]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_hand_worked_conversation(spark):
    # An invented conversation: a gap, a repeated row, a blank row and a cut reply.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "  "),
            (1, 5, "assistant", "I am"), (1, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = repair.report_repairs(turns).first()
    assert tuple(got)[:8] == (1, 2, 2, 1, 1, 3, 10, "DKKDDK")
    fixed = [tuple(r) for r in repair.repair_turns(turns).orderBy("position").collect()]
    assert fixed == [(1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hello?"), (1, 2, "K", "assistant", "I am")]


def test_no_rows_and_a_null_conversation(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.report_repairs(none).count() == 0
    ids = spark.createDataFrame([(None,), (7,), (7,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    got = sorted(map(tuple, repair.report_repairs(none, ids).collect()), key=str)
    assert got == [(7, 0, 0, 0, 0, 0, 0, "", empty), (None, 0, 0, 0, 0, 0, 0, "", empty)]


def test_a_conversation_larger_than_memory(spark, monkeypatch):
    monkeypatch.setattr(repair, "MEMORY_PER_CONVERSATION", 64)
    talk = repair.Conversation("1")
    for i in range(1000):
        talk.add(i, "user", f"Line {i}.", "")
    cost, edits, last = talk.edits()
    assert cost == 1000 and "".join(repair.EDITS[e] for e in edits) == "KR" * 500
    assert [r for _, r, _ in talk.repaired(edits, last)] == ["user", "assistant"] * 500
