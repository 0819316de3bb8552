"""Chat records of different layouts as canonical turns and as text for training.

The nested field paths of a record are hashed to a fingerprint of its schema,
and the fingerprint selects a declarative mapping from the layout to turns.
The text template marks turns with tags and escapes the characters of tags
inside texts, so that no text can end its turn or start another, and every
turn can be read back unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

#: Role whose text is learned.
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Mapping:
    """How a layout holds its turns.

    ``each`` names a list of turns with its ``role`` and ``text`` fields;
    ``roles`` renames roles.  Layouts without a list have ``turns``: a role
    and the fields whose texts, joined by an empty line, make the turn.
    """

    name: str
    each: str | None = None
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> list[set[str]]:
        """The sets of field paths that records of this layout have."""
        if self.each:
            return [{self.each, f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"}, {self.each}]
        return [{f for _, fields in self.turns for f in fields}]

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.each:
            return [(self.roles.get(t.get(self.role), t.get(self.role)) or "", t.get(self.text) or "") for t in record[self.each]]
        return [(role, "\n\n".join(filter(None, (record[f] for f in fields)))) for role, fields in self.turns]


#: Layouts in common use.
MAPPINGS = (
    Mapping("messages", each="messages", role="role", text="content"),
    Mapping("conversations", each="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Mapping("prompt", turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Mapping("completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Mapping("instruction", turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Mapping("instruction with input", turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Mapping("question", turns=(("user", ("question",)), ("assistant", ("answer",)))),
)


def field_paths(value, prefix: str = "") -> set[str]:
    """Paths of all fields in a record, with ``[]`` for the elements of a list."""
    if isinstance(value, dict):
        paths = set()
        for name, inner in value.items():
            path = f"{prefix}.{name}" if prefix else name
            paths |= {path} | field_paths(inner, path)
        return paths
    if isinstance(value, list):
        return set().union(*(field_paths(x, f"{prefix}[]") for x in value))
    return set()


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the character ranges to learn from, end exclusive."""
    out, spans, at = [], [], 0
    for role, text in turns:
        opening, body = f"<turn {_escape(role)}>", _escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(opening), at + len(opening) + len(body)))
        out.append(f"{opening}{body}</turn>\n")
        at += len(out[-1])
    return "".join(out), spans


def _escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*+)>((?:[^\\<>]|\\.)*+)</turn>\n")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, exactly as they went in."""
    return [(_unescape(role), _unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record", mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """Format JSON records of any known layout.

    Returns the id, ``layout`` (the mapping's name), ``fingerprint``,
    ``formatted`` and ``loss_spans``, the ranges of assistant texts.  A record
    of unknown layout keeps its fingerprint, for which a mapping can then be
    declared, and has NULL for the rest; so has a record that is NULL or no
    JSON, without a fingerprint.  Missing roles and texts are empty, and a
    conversation without turns is an empty text.  Repeated rows are formatted
    one by one.
    """
    known = {fingerprint(p): m for m in mappings for p in m.paths()}
    id_type = records.schema[id_col].dataType.simpleString()

    def one(text: str | None) -> tuple:
        try:
            record = json.loads(text or "")
        except ValueError:
            return None, None, None, None
        found = fingerprint(field_paths(record))
        mapping = known.get(found)
        if mapping is None or not isinstance(record, dict) or mapping.each and not isinstance(record[mapping.each], list):
            return None, found, None, None
        formatted, spans = format_turns(mapping.read(record))
        return mapping.name, found, formatted, [{"start": a, "end": b} for a, b in spans]

    types = [pa.string(), pa.string(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def format_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(one, batch.column(1).to_pylist()))) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                [id_col, "layout", "fingerprint", "formatted", "loss_spans"])

    return records.select(id_col, record_col).mapInArrow(
        format_batch, f"`{id_col}` {id_type}, layout string, fingerprint string, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_chats(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: id, ``turns`` with role and text, and ``loss_text``, all text to learn from."""
    id_type = formatted.schema[id_col].dataType.simpleString()
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [None if t is None else [{"role": r, "text": x} for r, x in read_turns(t)] for t in texts]
            loss = [None if t is None else "".join(_unescape(t[s["start"]:s["end"]]) for s in ss) for t, ss in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, turn), pa.array(loss, pa.string()), batch.column(1)],
                                             [id_col, "turns", "loss_text", "formatted"])

    return formatted.select(id_col, "formatted", "loss_spans").mapInArrow(
        read, f"`{id_col}` {id_type}, turns array<struct<role: string, text: string>>, loss_text string, formatted string")
