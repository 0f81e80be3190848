"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or holds an optional system turn and then user and assistant in
turn, ending with the assistant. Its rows are kept, given another role or deleted, and empty
turns are inserted, so that the cheapest edits give a sound conversation.

Conversations are dealt over tasks and sorted by turn. Each task reads its rows as a stream and
carries four numbers from row to row: the least cost of every state that the repaired part can be
in. How each state was reached is noted in four bytes a row. These notes, and the rows until they
are written out repaired, go to a temporary file of the task once a conversation is large, so
memory does not grow with its length.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.words import map_texts

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SPACES = "\\t\\n\\u000b\\f\\r "
MEMORY_PER_CONVERSATION = 1 << 20
ROWS_OUT = 5000

# States of the repaired part: empty, after the system turn, after a user, after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER_NEXT = (USER, USER, ASSISTANT, USER)
EDITS = (DELETE, KEEP, REROLE, INSERT + KEEP, INSERT + REROLE)
# What a conversation that ends in a state still needs.
CLOSING = ("", INSERT * 2, INSERT, "")
LEGAL_PAIRS = {"su", "ua", "au"}

REPORT_SCHEMA = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
TURNS_SCHEMA = "conv_id string, position long, edit string, role string, text string"


def _moves(initial: str) -> list[tuple[int, int, int, int]]:
    """(state, edit, cost, new state) of every way to take in a row whose role begins with `initial`."""
    moves = []
    for state in range(4):
        inserted = AFTER_NEXT[state]
        for keep, rerole, at, cost in ((1, 2, state, 0), (3, 4, inserted, INSERT_COST)):
            if initial == NEXT_ROLE[at][0]:
                moves.append((state, keep, cost, AFTER_NEXT[at]))
            moves.append((state, rerole, cost + REROLE_COST, AFTER_NEXT[at]))
    return moves + [(EMPTY, 1, 0, SYSTEM)] * (initial == "s")


DELETIONS = [(state, 0, DELETE_COST, state) for state in range(4)]
MOVES = {initial: _moves(initial) for initial in ("s", "u", "a", "")}


class Conversation:
    """One conversation, fed row by row in order."""

    def __init__(self, conv_id: str | None):
        self.conv_id = conv_id
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = None
        self.turns = self.illegal = self.rows = 0
        self.initial = None
        # Per reachable state: the least cost, and the order of its edits among all states' edits.
        self.states = {EMPTY: (0, 0)}
        self.notes = tempfile.SpooledTemporaryFile(MEMORY_PER_CONVERSATION)
        self.texts = tempfile.SpooledTemporaryFile(MEMORY_PER_CONVERSATION)

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        if self.rows and self.initial + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.initial, self.rows = initial, self.rows + 1
        self.faults[fault] += 1
        pickle.dump((role, text), self.texts)

        # Edits of one state are never the beginning of another's, so the order of two edit
        # strings is the order of their states' strings, then that of the letters added here.
        best: dict[int, tuple[int, int, str, int]] = {}
        extra = TRUNCATED_COST * (fault == "truncated")
        sound = () if fault in ("blank", "duplicate") else MOVES.get(initial, MOVES[""])
        for moves, more in ((DELETIONS, 0), (sound, extra)):
            for state, edit, cost, new in moves:
                if state in self.states:
                    so_far, order = self.states[state]
                    way = (so_far + cost + more, order, EDITS[edit], state << 3 | edit)
                    if new not in best or way < best[new]:
                        best[new] = way
        self.notes.write(bytes(best[s][3] if s in best else 255 for s in range(4)))
        ranked = sorted(best, key=lambda s: best[s][1:3])
        self.states = {s: (best[s][0], ranked.index(s)) for s in best}

    def edits(self) -> tuple[int, list[int], int]:
        """The least cost, the edit of every row, and the state after the last row."""
        cost, _, _, state = min((c + INSERT_COST * len(CLOSING[s]), order, CLOSING[s], s)
                                for s, (c, order) in self.states.items())
        last, edits = state, bytearray(self.rows)
        block = MEMORY_PER_CONVERSATION // 4
        for lo in range((self.rows - 1) // block * block, -1, -block):
            self.notes.seek(4 * lo)
            notes = self.notes.read(4 * block)
            for i in range(len(notes) // 4 - 1, -1, -1):
                note = notes[4 * i + state]
                edits[lo + i], state = note & 7, note >> 3
        return cost, edits, last

    def repaired(self, edits: Iterable[int], last: int) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of every turn of the repaired conversation."""
        state = EMPTY
        self.texts.seek(0)
        for edit in edits:
            role, text = pickle.load(self.texts)
            for letter in EDITS[edit]:
                if letter == DELETE:
                    continue
                if letter == KEEP and role[:1] == "s":
                    state = SYSTEM
                    yield letter, role, text
                    continue
                yield letter, role if letter == KEEP else NEXT_ROLE[state], "" if letter == INSERT else text
                state = AFTER_NEXT[state]
        for letter in CLOSING[last]:
            yield letter, NEXT_ROLE[state], ""
            state = AFTER_NEXT[state]

    def close(self) -> None:
        self.notes.close()
        self.texts.close()

    def report(self) -> Iterator[tuple]:
        cost, edits, last = self.edits()
        digest, between = hashlib.sha256(), b""
        for _, role, text in self.repaired(edits, last):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        gaps = 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        yield (self.conv_id, min(gaps, 2**63 - 1), self.faults["blank"], self.faults["duplicate"], self.faults["truncated"],
               self.illegal, cost, "".join(map(EDITS.__getitem__, edits)) + CLOSING[last], digest.hexdigest())

    def rows_out(self) -> Iterator[tuple]:
        _, edits, last = self.edits()
        for position, turn in enumerate(self.repaired(edits, last)):
            yield self.conv_id, position, *turn


def _stream(result, schema: pa.Schema):
    """A task's conversations one after another; only the one at hand is held."""
    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        talk = None
        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if talk is None or conv_id != talk.conv_id:
                    if talk is not None:
                        yield from result(talk)
                        talk.close()
                    talk = Conversation(conv_id)
                if fault is not None:
                    talk.add(turn, role, text, fault)
        if talk is not None:
            yield from result(talk)
            talk.close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in finished(batches):
            rows.append(row)
            size += len(row[-1])
            if len(rows) >= ROWS_OUT or size >= MEMORY_PER_CONVERSATION:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    return run


def _sorted_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows in order within their conversation's task, each with its first fault ('' for none).

    A row without a fault value stands for a conversation that may have no turns.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        text("role"), text("text"), F.lit(True).alias("is_turn"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("string").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    # The window needs rows of a conversation together, as they are already.
    said = Window.partitionBy("conv_id", "is_turn", F.sha2(F.to_json(F.struct("role", "text")), 256)).orderBy("turn")
    last = F.expr(f"right(trim(TRAILING '{SPACES}' FROM text), 1)")
    fault = (F.when(~F.col("is_turn"), F.lit(None).cast("string")).when(last == "", "blank")
             .when(F.col("n_said") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.repartition("conv_id").withColumn("n_said", F.row_number().over(said)).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "n_said")
            .select("conv_id", "turn", "role", "text", "fault"))


def _arrow(schema: str) -> pa.Schema:
    types = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def report_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation of `turns` (conv_id, turn, role, text): its faults and the cheapest repair.

    - gaps: turn numbers missing between the first and the last.
    - blank, duplicate, truncated: rows by their first fault. A blank row has no visible
      character, a duplicate one repeats an earlier row's role and text, a truncated one does not
      end with a full stop, exclamation or question mark.
    - illegal: neighbouring rows whose roles do not follow each other in a sound conversation.
    - cost and audit: the cheapest edits in order (K keep, R change role, D delete, I insert an
      empty turn); of equally cheap ones the first in alphabetical order.
    - repaired_sha256: digest of the repaired `role:text` lines.

    Rows are ordered by turn, those without a turn first, then by role and text. Null roles and
    texts are empty, and rows with a null conv_id are one conversation. `conversations` (conv_id)
    names conversations to report even if they have no turns. Other columns are ignored.
    """
    out = map_texts(_sorted_turns(turns, conversations), _stream(Conversation.report, _arrow(REPORT_SCHEMA)), REPORT_SCHEMA)
    return out.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), edit (K, R or I), role and text.

    Input and rules are those of `report_repairs`.
    """
    out = map_texts(_sorted_turns(turns, None), _stream(Conversation.rows_out, _arrow(TURNS_SCHEMA)), TURNS_SCHEMA)
    return out.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
