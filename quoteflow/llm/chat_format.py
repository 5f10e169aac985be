"""Chat formatting: records of many layouts become turns, and turns become marked training text.

The field paths of a record (such as ``messages[].role``) are hashed to its fingerprint, which
selects one of the mappings in LAYOUTS. A mapping only states where roles and texts stand, so a new
layout is a new entry. Turns are written between marks, texts with marks of their own are escaped
in a way that can be undone, and the assistant's texts are what a model is trained to say (the loss
mask). Every turn is a row, so that a conversation of any length is spread over tasks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """Where turns stand: a text's path, and its role as a fixed name or the path of one."""

    text: str
    role: str = ""
    role_path: str = ""
    #: Path of the turn's number; without one, turns count on from the place in the record.
    number: str = ""
    optional: bool = False


LAYOUTS: dict[str, tuple[Part, ...]] = {
    "messages": (Part("system", "system", optional=True), Part("messages[].content", role_path="messages[].role")),
    "speakers": (Part("system", "system", optional=True), Part("conversations[].value", role_path="conversations[].from")),
    "instruction": (Part("system", "system", optional=True), Part("instruction", "user"), Part("input", "user", optional=True),
                    Part("output", "assistant")),
    "prompt and response": (Part("system", "system", optional=True), Part("prompt", "user"), Part("response", "assistant")),
    "prompt and completion": (Part("prompt", "user"), Part("completion", "assistant")),
    "question and answer": (Part("question", "user"), Part("answer", "assistant")),
    "one turn": (Part("text", role_path="role", number="turn"),),
    "one message": (Part("message.content", role_path="message.role", number="index"),),
}
#: Other names of roles; any other role stays as it is.
SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _paths(part: Part) -> set[str]:
    """The paths of a mapping's part with those of the objects around them."""
    full = [p for p in (part.text, part.role_path, part.number) if p]
    return {p[:i] for p in full for i in [*(m.start() for m in re.finditer(r"\[\]|\.", p)), len(p)]} | {
        p[:m.end()] for p in full for m in re.finditer(r"\[\]", p)}


KNOWN_PATHS = {path for parts in LAYOUTS.values() for part in parts for path in _paths(part)}


def fingerprint(paths: set[str]) -> int:
    """A signed 64-bit hash of the paths that any mapping knows; other fields don't count."""
    text = "\n".join(sorted(paths & KNOWN_PATHS))
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _fingerprints() -> dict[int, str]:
    known = {}
    for name, parts in LAYOUTS.items():
        free = [p for p in parts if p.optional]
        for some in (c for n in range(len(free) + 1) for c in combinations(free, n)):
            known[fingerprint(set().union(*(_paths(p) for p in parts if not p.optional or p in some)))] = name
            # A list without entries shows no paths inside.
            lists = {path for p in parts for path in _paths(p) if path.endswith("[]")}
            if lists:
                outside = {path for p in parts if not p.optional or p in some for path in _paths(p)}
                known[fingerprint({path for path in outside if not any(path.startswith(a) for a in lists)})] = name
    return known


BY_FINGERPRINT = _fingerprints()


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Paths of all fields of a JSON value; entries of a list share one path."""
    if isinstance(value, dict):
        found = set()
        for key, inner in value.items():
            path = f"{prefix}.{key}" if prefix else key
            found |= {path} | field_paths(inner, path)
        return found
    if isinstance(value, list) and value:
        return {f"{prefix}[]"}.union(*(field_paths(inner, f"{prefix}[]") for inner in value))
    return set()


def _at(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _text(value: object) -> str:
    """A JSON value as text; half a surrogate pair, which no text can hold, becomes U+FFFD."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)
    return _HALF_PAIR.sub("\ufffd", text)


def turns_of(record: object, layout: str) -> list[tuple[int | None, str, str]]:
    """(turn number, role, text) of a record whose layout is known."""
    turns: list[tuple[int | None, str, str]] = []
    for part in LAYOUTS[layout]:
        if part.optional and _at(record, part.text) is None:
            continue
        outer, _, inner = part.text.rpartition("[].")
        for item in (_at(record, outer) or []) if outer else [record]:
            role = part.role or _text(_at(item, part.role_path.removeprefix(f"{outer}[].")))
            number = _at(item, part.number) if part.number else len(turns)
            turns.append((number if isinstance(number, int) and abs(number) < 1 << 63 else None, SPEAKERS.get(role, role), _text(_at(item, inner))))
    return turns


def canonical_turns(records: DataFrame, id_column: str = "conv_id", record: str = "record") -> DataFrame:
    """Turns of JSON records: conv_id, turn, role, text, layout and fingerprint.

    A record holds a whole conversation or one turn of it. Null texts and roles are empty, and fields
    that no mapping knows are passed over. A record that is null, isn't JSON or has an unknown layout
    gives one row with null turn, role, text and layout, so that nothing is lost unseen; its
    fingerprint tells which mapping is missing.
    """
    rows = records.select(F.col(f"`{id_column}`").cast("long").alias("conv_id"), F.col(f"`{record}`").alias("record"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                try:
                    value = json.loads(text.as_py() or "null")
                    key = fingerprint(field_paths(value))
                except (ValueError, RecursionError):
                    value, key = None, fingerprint(set())
                layout = BY_FINGERPRINT.get(key) if isinstance(value, dict) else None
                out += [(conv, *turn, layout, key) for turn in (turns_of(value, layout) if layout else [(None, None, None)])]
            columns = list(zip(*out)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["conv_id", "turn", "role", "text", "layout", "fingerprint"])

    return rows.mapInArrow(run, "conv_id long, turn long, role string, text string, layout string, fingerprint long")


TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string, of this template and of other well-known ones.
_CONTROL = r"\|\w+\|>|/?s>|</?SYS>>|/?INST\]"


def escape(text):
    """The text column with a backslash (one more, if there are some) inside every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_CONTROL}))", r"$1\\$2")


_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_CONTROL}))", re.ASCII)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Marked text of every turn: conv_id, turn, formatted, loss_start and loss_length.

    A conversation is the concatenation of its rows by turn, null turns first and equal turns by their
    formatted text. The
    loss mask covers ``loss_length`` characters after the first ``loss_start`` of a row: the whole text
    of a turn whose role is ``trained``. Null roles and texts count as empty. Rows without turn, role
    and text (see ``canonical_turns``) are left out.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    return (turns.where("turn IS NOT NULL OR role IS NOT NULL OR text IS NOT NULL")
            .select("conv_id", "turn", head.alias("head"), text.alias("body"), role.isin(*trained).alias("trained"))
            .select("conv_id", "turn", F.concat("head", "body", F.lit(END)).alias("formatted"),
                    F.length("head").cast("long").alias("loss_start"),
                    F.when(F.col("trained"), F.length("body")).otherwise(0).cast("long").alias("loss_length")))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = formatted[len(TURN):-len(END)].partition(TEXT)
    return unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what a reader gets back from its formatted text.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for every turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars. Turns pass by
    in order, one at a time, so that memory doesn't grow with a conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> list[tuple]:
            return [(current, n, turns.hexdigest(), chars, loss.hexdigest(), total)] if n else []

        current, n, chars, total = None, 0, 0, 0
        for batch in batches:
            done = []
            for conv, text, start, length in zip(*(batch.column(c) for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
                conv, text, start = conv.as_py(), text.as_py(), start.as_py()
                if not n or conv != current:
                    done += closed()
                    current, n, chars, total, turns, loss = conv, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, said = read_turn(text)
                masked = unescape(text[start:start + length.as_py()])
                turns.update(f"{role}\n{said}\n".encode())
                loss.update(masked.encode())
                n, chars, total = n + 1, chars + len(masked), total + len(text)
            yield _digest_rows(done)
        yield _digest_rows(closed())

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)],
                                      ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
