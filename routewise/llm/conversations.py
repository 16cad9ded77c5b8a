"""Repair the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Turns can be kept, given to the other speaker, deleted, or
inserted. Which edits are cheapest is decided by one minimum over integers: a weight's high
digits hold the cost, its low digits the edits' letters, one digit each, first letter
highest and zeros behind the last. So the smaller weight is the cheaper repair or, at equal
cost, the one whose letters come first in the alphabet.

Turns are sorted within their conversation and pass through a task twice, first as narrow
rows without text, from which the edits are planned, then with their text. A task holds
only the narrow rows of one conversation at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import shuffle_partitions

_BLANKS = " \t\n\x0b\x0c\r"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
_LETTERS = "\0DIKR"  # delete, insert, keep, rerole; a letter's place is its digit
_DIGIT_BITS = 3
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)  # the last role so far
_KEPT = {(_EMPTY, "s"): _SYSTEM, (_EMPTY, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_NEXT = [_USER, _USER, _ASSISTANT, _USER]  # the role that must follow
_FAULTS = ["blank", "duplicate", "truncated"]
_REPORT = ["gaps", *_FAULTS, "illegal", "cost"]


def cheapest_edits(initials: str, faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns with these role initials and faults."""
    # No best repair of a part costs more than deleting it and inserting two turns.
    n = len(initials)
    low = _DIGIT_BITS * (n + (DELETE_COST * n + 2 * INSERT_COST) // INSERT_COST)
    letters = (1 << low) - 1

    def then(cost: int, letter: str, rest: int) -> int:
        first = _LETTERS.index(letter) << (low - _DIGIT_BITS)
        return ((rest >> low) + cost << low) | first | (rest & letters) >> _DIGIT_BITS

    def with_inserts(best: dict[int, int]) -> dict[int, int]:
        for state in (_USER, _EMPTY, _SYSTEM, _ASSISTANT):
            if _NEXT[state] in best:
                inserted = then(INSERT_COST, "I", best[_NEXT[state]])
                best[state] = min(best.get(state, inserted), inserted)
        return best

    # From the last turn to the first: the least weight of what follows, by the role before it.
    best = with_inserts({_EMPTY: 0, _ASSISTANT: 0})
    for initial, fault in zip(reversed(initials), reversed(faults)):
        here = {}
        for state in range(4):
            here[state] = then(DELETE_COST, "D", best[state])
            if fault in (None, "truncated"):
                extra = TRUNCATED_COST if fault else 0
                here[state] = min(here[state], then(REROLE_COST + extra, "R", best[_NEXT[state]]))
                if (state, initial) in _KEPT:
                    here[state] = min(here[state], then(extra, "K", best[_KEPT[state, initial]]))
        best = with_inserts(here)
    weight = best[_EMPTY]
    digits = ((weight >> at) & 7 for at in range(low - _DIGIT_BITS, -1, -_DIGIT_BITS))
    return weight >> low, "".join(_LETTERS[digit] for digit in digits if digit)


class _Conversation:
    """One conversation: first its narrow rows, then its texts."""

    def __init__(self) -> None:
        self.initials, self.faults, self.seen = [], [], set()
        self.turns, self.first, self.last = 0, None, None
        self.report = self.digest = None
        self.at = self.place = 0
        self.state = _EMPTY

    def note(self, turn: int | None, role: str, blank: bool, open_end: bool, same: bytes) -> None:
        fault = "blank" if blank else "duplicate" if same in self.seen else "truncated" if open_end else None
        self.seen.add(same)
        self.initials.append(role[:1] or " ")
        self.faults.append(fault)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def plan(self) -> None:
        initials = "".join(self.initials)
        cost, self.audit = cheapest_edits(initials, self.faults)
        pairs = zip(initials, initials[1:])
        self.report = {fault: self.faults.count(fault) for fault in _FAULTS} | {
            "gaps": self.last - self.first + 1 - self.turns if self.turns else 0,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairs),
            "cost": cost,
        }
        self.digest = hashlib.sha256()

    def repaired(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """The rows up to and with this turn: (place, turn, role, text, edit)."""
        yield from self.inserted()
        letter = self.audit[self.at]
        self.at += 1
        if letter == "K":
            self.state = _KEPT[self.state, role[:1]]
            yield self._row(turn, role, text, "K")
        elif letter == "R":
            yield self._row(turn, self._expected(), text, "R")

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._row(None, self._expected(), "", "I")

    def _expected(self) -> str:
        self.state = _NEXT[self.state]
        return "assistant" if self.state == _ASSISTANT else "user"

    def _row(self, turn: int | None, role: str, text: str, letter: str) -> tuple:
        self.digest.update(f"{chr(10) * (self.place > 0)}{role}:{text}".encode())
        self.place += 1
        return self.place - 1, turn, role, text, letter


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of (conv_id, turn, role, text).

    Returns the repaired turns in their ``place`` from 0, each with its ``edit`` (K kept, R
    given to the other speaker, I inserted), and one more row per conversation, without a
    place, that holds its ``report``: gaps in the turn numbers, first faults of the turns by
    kind, illegal successions of roles, and cost, letters (``audit``) and SHA-256 of the repair.

    Turns are taken by number, null first. Null counts as one space in role and text. A turn
    without words or with the role and text of an earlier one has to go; one whose end is
    cut off may stay at a cost. Rows with the same number come in the order of their digest.
    Null is a conversation of its own; an empty table gives an empty result.
    """
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    end = F.right(F.rtrim(text, F.lit(_BLANKS)), F.lit(1))
    narrow = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        (end == "").alias("blank"),
        (~end.isin(".", "!", "?")).alias("open_end"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("same"),
    )
    twice = narrow.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("whole")).withColumn(
        "text", F.when(F.col("whole"), F.col("text"))
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, talk, found, id_type = None, None, [], None

        def close() -> None:
            if talk:
                found.extend((current, *row, None) for row in talk.inserted())
                report = talk.report | {"audit": talk.audit, "sha256": talk.digest.hexdigest()}
                found.append((current, None, None, None, None, None, report))

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            columns = ("conv_id", "turn", "role", "text", "blank", "open_end", "same", "whole")
            for conv_id, turn, role, text, blank, open_end, same, whole in zip(*(batch.column(c).to_pylist() for c in columns)):
                if talk is None or conv_id != current:
                    close()
                    current, talk = conv_id, _Conversation()
                if not whole:
                    talk.note(turn, role, blank, open_end, same)
                    continue
                if talk.report is None:
                    talk.plan()
                found.extend((conv_id, *row, None) for row in talk.repaired(turn, role, text))
            yield written(found, id_type)
            found = []
        close()
        if found:
            yield written(found, id_type)

    report_type = pa.struct([(name, pa.int64()) for name in _REPORT] + [("audit", pa.string()), ("sha256", pa.string())])
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), report_type]
    names = ["conv_id", "place", "turn", "role", "text", "edit", "report"]

    def written(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(values, t) for values, t in zip(columns, [kind, *types])], names)

    order = ["conv_id", "whole", "turn", "same"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    report = ", ".join(f"{name}: bigint" for name in _REPORT)
    return (
        twice.repartition(shuffle_partitions(turns.sparkSession), "conv_id")
        .sortWithinPartitions(*order)
        .mapInArrow(
            repair,
            f"conv_id {kind}, place long, turn long, role string, text string, edit string, "
            f"report struct<{report}, audit: string, sha256: string>",
        )
    )
