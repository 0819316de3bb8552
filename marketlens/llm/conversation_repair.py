"""Repair of conversations with missing, repeated, cut or misattributed turns, at the least cost.

A repaired conversation has an optional system turn and then pairs of a user and an assistant turn, or no turns at
all.  Turns can be kept, given another role or deleted, and empty ones inserted; each edit has a cost and a letter.
The letters of the edits in order are the audit of the repair.

The cheapest repair is a shortest path through rows and states of that pattern.  The weight of a path is one integer:
its high digits hold the cost, and below them every letter has a digit of its own, from the left, with zeros after the
last.  The smaller of two integers is therefore the cheaper repair or, at equal cost, the one whose audit sorts first,
and a plain minimum decides both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added where a turn that breaks off is not deleted.
TRUNCATED_COST = 5

#: Letters as digits in the order of their characters; zero is left for the end.
_DIGITS = {letter: i for i, letter in enumerate(sorted(COSTS), 1)}
_LETTERS = {i: letter for letter, i in _DIGITS.items()}
_BITS = 3

#: State after each initial of a role: 0 at the start, 1 after the system turn, 2 after a user turn, 3 after a pair.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}

_SPACE = " \t\n\x0b\x0c\r"
_FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
#: Conversations in a batch of results.
_BATCH = 256


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: ``blank``, ``duplicate`` of an earlier one, ``truncated`` or None."""
    seen, found = set(), []
    for turn in turns:
        end = turn[1].rstrip(_SPACE)[-1:]
        found.append("blank" if not end else "duplicate" if turn in seen else None if end in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_repair(turns: list[tuple[str, str]], found: list[str | None]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and turns of the cheapest repair; of equally cheap ones, that whose audit sorts first."""
    # No path inserts more than two turns in one place: three would lead to a state that it has been in.
    width = _BITS * (3 * len(turns) + 2)
    letters = (1 << width) - 1

    def before(letter: str, weight: int, extra: int = 0) -> int:
        """The weight of a path with one more edit in front."""
        return ((weight >> width) + COSTS[letter] + extra << width) + (_DIGITS[letter] << width - _BITS) + ((weight & letters) >> _BITS)

    def with_inserts(best: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            for state, after in enumerate(_NEXT):
                paths = [before(INSERT, best[to]) for initial, to in after.items() if initial in _ROLES and to in best]
                if paths:
                    best[state] = min([*paths, *([best[state]] if state in best else [])])
        return best

    # From the last turn to the first, the least weight from each state to an end.
    best = with_inserts(dict.fromkeys(_ENDS, 0))
    for (role, _), fault in zip(reversed(turns), reversed(found)):
        now = {}
        for state, after in enumerate(_NEXT):
            paths = [before(DELETE, best[state])] if state in best else []
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault == "truncated" else 0
                paths += [before(REROLE, best[to], extra) for initial, to in after.items() if initial in _ROLES and to in best]
                if after.get(role[:1]) in best:
                    paths.append(before(KEEP, best[after[role[:1]]], extra))
            if paths:
                now[state] = min(paths)
        best = with_inserts(now)

    audit = "".join(_LETTERS[d] for at in range(width - _BITS, -1, -_BITS) if (d := best[0] >> at & (1 << _BITS) - 1))
    # The audit settles the roles: only a kept turn can be the system's, and the others take turns.
    repaired, state, rest = [], 0, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        initial = role[:1] if letter == KEEP else next(i for i in _NEXT[state] if i in _ROLES)
        repaired.append((role if letter == KEEP else _ROLES[initial], text))
        state = _NEXT[state][initial]
    return best[0] >> width, audit, repaired


def _report(conversation: object, rows: list[tuple]) -> tuple:
    numbers = [r[1] for r in rows if r[1] is not None]
    turns = [(r[2], r[3]) for r in rows]
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit, repaired = cheapest_repair(turns, found)
    return (conversation, max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *map(found.count, ("blank", "duplicate", "truncated")), sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
            cost, audit, [{"role": r, "text": t} for r, t in repaired])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    types = [first.schema.field(0).type, *[pa.int64()] * len(_FIGURES), pa.string(), _TURNS]
    rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
    reports = (_report(key, list(group)) for key, group in groupby(rows, key=lambda r: r[0]))
    while some := list(islice(reports, _BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], [first.schema.field(0).name, *_FIGURES, "audit", "turns"])


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired ``turns``.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault, ``illegal`` the neighbours whose roles may not follow each other.  ``cost`` and
    ``audit`` describe the repair.

    Turns are taken in the order of their numbers, those without a number first, and equal numbers by role and text.  A
    NULL role or text is empty.  An empty conversation is not in the result; if nothing of one can stay, its ``turns``
    are empty.  Rows without a conversation id make one conversation.  A conversation is read in one task, a row after
    the other, and held there until it is repaired.
    """
    turns = rows.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((role_col, "role"), (text_col, "text"))])
    kind = turns.schema["conversation"].dataType.simpleString()
    figures = ", ".join(f"{f} long" for f in _FIGURES)
    ordered = turns.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInArrow(_repair, f"conversation {kind}, {figures}, audit string, turns array<struct<role string, text string>>").withColumnRenamed("conversation", id_col)
