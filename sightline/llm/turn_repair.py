"""Repair of conversations whose turns are missing, repeated, cut off or by the wrong speaker.

A sound conversation is an optional system message followed by pairs of a user
and an assistant message.  For every conversation the cheapest edits that make
it sound are found by dynamic programming from its last row to its first.  One
whole number stands for a way to edit the rest of a conversation: its high
digits are the cost, and below them each edit's letter has a digit of its own
in the order of the edits, with zeros behind the last.  The smaller number is
the cheaper way or, at equal cost, the one whose letters come first, so taking
minima decides everything.

Rows without a role or text must be given as text (an empty one, for example).
A conversation's rows are gone through in order, a batch at a time: tasks hold
one short digest per row of a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import staged
from sightline.session import ship_package

# Edits by their letter's digit: delete, insert, keep, change the role.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DIGIT_BITS = 3
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

# Where a conversation can stand: nothing yet, or after a message of a role.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that each of them lacks next, and the places that the rows' own initials lead to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
OWN = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FITTING = {"su", "ua", "au"}

SOUND, UNUSABLE, CUT_OFF = range(3)
BATCH_BYTES = 1 << 24
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = ", ".join(f"{name} long" for name in COUNTS) + ", audit string"


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for rows with these role initials and faults."""
    digits = 4 * (len(faults) + 1)  # no way needs more than three inserted messages between two rows
    width = DIGIT_BITS * digits
    top, letters = width - DIGIT_BITS, (1 << width) - 1

    def first(edit: int, rest: int, extra: int = 0) -> int:
        return ((rest >> width) + COSTS[edit] + extra << width) + (edit << top) + ((rest & letters) >> DIGIT_BITS)

    never = 1 << width + 64

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(3):
            best = [min(best[at], first(INSERT, best[NEXT[at]])) for at in range(4)]
        return best

    best = with_inserts([0, never, never, 0])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        ways = [[first(DELETE, rest)] for rest in best]
        if fault != UNUSABLE:
            extra = TRUNCATED_COST if fault == CUT_OFF else 0
            for at, options in enumerate(ways):
                options.append(first(REROLE, best[NEXT[at]], extra))
                if initial in OWN[at]:
                    options.append(first(KEEP, best[OWN[at][initial]], extra))
        best = with_inserts([min(options) for options in ways])
    # Each letter is one octal digit.
    audit = format(best[START] & letters, f"0{digits}o").rstrip("0")
    return best[START] >> width, audit.translate({ord(str(i + 1)): letter for i, letter in enumerate(LETTERS)})


class _Conversation:
    """What one conversation's rows, seen in order, say about it."""

    def __init__(self, conv_id: object):
        self.conv_id, self.first_turn, self.last_turn, self.turns = conv_id, None, None, 0
        self.blank = self.duplicate = 0
        self.initials: list[str] = []
        self.faults = bytearray()
        self.said: set[tuple[str, bytes]] = set()

    def add(self, turn: int | None, role: str, digest: bytes, fault: int) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if fault == UNUSABLE:
            self.blank += 1
        elif (role, digest) in self.said:
            self.duplicate += 1
            fault = UNUSABLE
        self.said.add((role, digest))
        self.initials.append(role[:1] or " ")
        self.faults.append(fault)

    def report(self) -> dict:
        cost, audit = cheapest_edits("".join(self.initials), bytes(self.faults))
        return {
            "conv_id": self.conv_id,
            "gaps": self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0,
            "blank": self.blank,
            "duplicate": self.duplicate,
            "truncated": self.faults.count(CUT_OFF),
            "illegal": sum(a + b not in FITTING for a, b in zip(self.initials, self.initials[1:])),
            "cost": cost,
            "audit": audit,
        }


def _in_order(messages: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, in order of turns; rows of one turn by role and text."""
    order = [F.asc_nulls_first(c) for c in ("conv_id", *first, "turn", "role", "digest")]
    return messages.repartition("conv_id").sortWithinPartitions(*order)


def _messages(rows: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def find_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and the cheapest edits.

    ``rows`` has conv_id, turn, role and text; other columns are ignored, null
    roles and texts are empty, and rows without a conv_id are one conversation.
    Returns conv_id; gaps (turn numbers missing between the first and the
    last); the numbers of rows that are blank, else a duplicate of an earlier
    row, else truncated (no closing mark at the end); illegal (neighbouring
    roles that cannot follow each other); cost and audit, the edits' letters.
    """
    ship_package(rows.sparkSession)
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", UNUSABLE).when(last.isin(*".!?"), SOUND).otherwise(CUT_OFF)
    light = _messages(rows).select("conv_id", "turn", "role", "digest", fault.alias("fault"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, talk, kind = [], None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if talk is None or row[0] != talk.conv_id:
                    if talk is not None:
                        out.append(talk.report())
                    talk = _Conversation(row[0])
                talk.add(*row[1:])
            yield _batch(out, kind)
            out = []
        if talk is not None:
            yield _batch([talk.report()], kind)

    def _batch(reports: list[dict], kind: pa.DataType) -> pa.RecordBatch:
        counts = [(name, pa.int64()) for name in COUNTS]
        return pa.RecordBatch.from_pylist(reports, pa.schema([("conv_id", kind), *counts, ("audit", pa.string())]))

    return _in_order(light).mapInArrow(judge, f"{_id_column(rows)}, {REPORT}")


def _id_column(rows: DataFrame) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[str, str]]]]:
    """Per conversation: its report, and the roles and texts of its repaired messages, to be read before the next."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def repaired(audit: str) -> Iterator[tuple[str, str]]:
        at = START
        for letter in audit:
            role, text = ("", "") if letter == "I" else next(rows)[-2:]
            if letter == "K":
                at = OWN[at][role[:1]]
                yield role, text
            elif letter != "D":
                at = NEXT[at]
                yield ROLES[at], text

    for *report, _role, _text in rows:
        yield tuple(report), repaired(report[-1])


def _with_reports(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation's report, followed by its messages in order."""
    names = [name for name in repairs.columns if name != "conv_id"]
    reports = repairs.withColumn("row", F.lit(0))
    both = reports.unionByName(_messages(rows).withColumn("row", F.lit(1)), allowMissingColumns=True)
    return _in_order(both, "row").select("conv_id", *names, "role", "text")


def repaired_messages(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, position, role and text.

    ``repairs`` is what ``find_repairs`` returns for the same rows.  Inserted messages are empty.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        out, size = [], 0
        for report, messages in _edited(chain([first], batches)):
            for position, (role, text) in enumerate(messages):
                out.append({"conv_id": report[0], "position": position, "role": role, "text": text})
                size += 100 + len(text)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    return _with_reports(rows, repairs).mapInArrow(edit, f"{_id_column(rows)}, position long, role string, text string")


def repair_digests(rows: DataFrame) -> DataFrame:
    """``find_repairs`` with repaired_sha256: the hash of the repaired ``role:text``, one message per line."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([*list(first.schema)[:-2], ("repaired_sha256", pa.string())])
        out = []
        for report, messages in _edited(chain([first], batches)):
            whole = hashlib.sha256()
            for position, (role, text) in enumerate(messages):
                whole.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            out.append(dict(zip(schema.names, (*report, whole.hexdigest()))))
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    repairs = staged(find_repairs(rows), "repairs")
    return _with_reports(rows, repairs).mapInArrow(digest, f"{_id_column(rows)}, {REPORT}, repaired_sha256 string")
