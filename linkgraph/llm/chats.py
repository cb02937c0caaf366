"""Bring chat records of different layouts into one form and format them for training.

A record is a JSON object.  Its layout is recognised by a fingerprint: a hash of
the set of nested field paths that hold its turns.  Each known fingerprint
selects a declarative mapping that reads the turns.

Every turn becomes a piece of text between two marks.  Marks, and control strings
of other common templates, are escaped inside texts, so the pieces of a
conversation can be joined and read back without loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# Names that data sets give the speakers, and the roles they mean.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "chatbot": "assistant", "model": "assistant"}

# Control strings of common templates, cut behind their first character; any number of backslashes may stand there.
_CONTROL_END = r"(\|[^|<>\s]*\|>|/?s>|/?INST\]|</?SYS>>)"

_HALF_PAIR = re.compile("[\ud800-\udfff]")


@dataclass(frozen=True)
class Turns:
    """Turns to read: one for each item of the list `each`, or one from the record itself.

    `role` names a field, or a role after an equals sign.  The texts at the paths
    `text` are joined by blank lines; empty ones are left out.
    """

    role: str
    text: tuple[str, ...]
    each: str = ""

    def paths(self) -> set[str]:
        start = f"{self.each}[]." if self.each else ""
        return {start + path for path in self.text} | ({start + self.role} if self.role[0] != "=" else set())

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for item in values_at(record, f"{self.each}[]") if self.each else [record]:
            role = self.role[1:] if self.role[0] == "=" else next(map(as_text, values_at(item, self.role)), "")
            texts = [as_text(value) for path in self.text for value in values_at(item, path)]
            yield ROLE_NAMES.get(role, role), "\n\n".join(filter(None, texts))


# Known layouts by name.  Fields that no layout names do not count for the fingerprint.
LAYOUTS = {
    "turn": [Turns("role", ("text",))],
    "message": [Turns("role", ("content",))],
    "messages": [Turns("role", ("content",), "messages")],
    "messages in parts": [Turns("role", ("content[].text",), "messages")],
    "conversation": [Turns("from", ("value",), "conversations")],
    "conversation with system text": [Turns("=system", ("system",)), Turns("from", ("value",), "conversations")],
    "prompt and completion": [Turns("=user", ("prompt",)), Turns("=assistant", ("completion",))],
    "prompt and response": [Turns("=user", ("prompt",)), Turns("=assistant", ("response",))],
    "system text, prompt and response": [Turns("=system", ("system",)), Turns("=user", ("prompt",)), Turns("=assistant", ("response",))],
    "question and answer": [Turns("=user", ("question",)), Turns("=assistant", ("answer",))],
    "instruction": [Turns("=user", ("instruction",)), Turns("=assistant", ("output",))],
    "instruction with input": [Turns("=user", ("instruction", "input")), Turns("=assistant", ("output",))],
    "instruction with context": [Turns("=user", ("instruction", "context")), Turns("=assistant", ("response",))],
}


def as_text(value: object) -> str:
    """A JSON value as text: null is empty, anything but a string is written as JSON; half a surrogate pair becomes U+FFFD."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)
    return _HALF_PAIR.sub("\ufffd", text)


def values_at(value: object, path: str) -> Iterator[object]:
    """The values at a path such as `messages[].role`."""
    name, _, rest = path.partition(".")
    found = value.get(name.removesuffix("[]")) if isinstance(value, dict) else None
    for item in (found or []) if name.endswith("[]") else [found]:
        if rest:
            yield from values_at(item, rest)
        else:
            yield item


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all values in a JSON document that hold no others."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


@cache
def known_layouts() -> tuple[frozenset[str], dict[str, str]]:
    """All field paths that the layouts name, and the layout of each fingerprint."""
    paths = {name: set().union(*(turns.paths() for turns in layout)) for name, layout in LAYOUTS.items()}
    return frozenset().union(*paths.values()), {fingerprint(own): name for name, own in paths.items()}


def read_record(text: str | None) -> tuple[str, str | None, list[tuple[str, str]]]:
    """The fingerprint of a record, its layout if that is known, and its turns."""
    named, layouts = known_layouts()
    try:
        record = json.loads(text or "null")
    except ValueError:
        record = None
    mark = fingerprint(named.intersection(field_paths(record)))
    layout = layouts.get(mark)
    return mark, layout, [turn for turns in LAYOUTS.get(layout, ()) for turn in turns.read(record)]


def canonical_turns(records: DataFrame) -> DataFrame:
    """(id, place, layout, fingerprint, role, text) for each turn of a table (id, position, record).

    Records of one id form a conversation in the order of their positions; `place`
    orders the turns of a conversation.  A record whose layout is unknown, that is
    no JSON object or holds no turns gives one row without layout, role and text.
    """
    rows = records.select("id", "record", F.struct("position", F.xxhash64("record").alias("content"), F.monotonically_increasing_id().alias("row")).alias("at"))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, number, marks, layouts, roles, texts = columns = [[] for _ in range(6)]
            for i, record in enumerate(batch.column("record").to_pylist()):
                mark, layout, turns = read_record(record)
                for j, (role, text) in enumerate(turns or [(None, None)]):
                    for column, value in zip(columns, (i, j, mark, layout if turns else None, role, text), strict=True):
                        column.append(value)
            row = pa.array(row, pa.int32())
            yield pa.record_batch([batch.column("id").take(row), batch.column("at").take(row), pa.array(number, pa.int32()),
                                   *(pa.array(column, pa.string()) for column in (layouts, marks, roles, texts))],
                                  ["id", "at", "number", "layout", "fingerprint", "role", "text"])

    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "at")}
    turns = rows.mapInArrow(mapped, f"id {kinds['id']}, at {kinds['at']}, number int, layout string, fingerprint string, role string, text string")
    return turns.select("id", F.struct("at.*", "number").alias("place"), "layout", "fingerprint", "role", "text")


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_END, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_END, "$1$2$3")


def format_turns(turns: DataFrame) -> DataFrame:
    """(id, place, formatted, loss_start, loss_end) for each turn of a known layout.

    A conversation's training text is its `formatted` pieces joined in the order of
    `place`.  The loss counts for the characters from `loss_start` up to
    `loss_end` of a piece: the text of an assistant's turn, without marks.
    """
    # A role stands on a line of its own.
    role = escape(F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
    text = escape(F.coalesce("text", F.lit("")))
    start = F.length("name") + len(TURN_START) + 1
    learned = F.col("role") == LEARNED_ROLE
    return turns.where("layout is not null").select("id", "place", "role", role.alias("name"), text.alias("body")).select(
        "id", "place", F.concat(F.lit(TURN_START), "name", F.lit("\n"), "body", F.lit(TURN_END)).alias("formatted"),
        F.when(learned, start).alias("loss_start"), F.when(learned, start + F.length("body")).alias("loss_end"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """`formatted` with the role, text and learned text that its pieces hold."""
    inside = F.substring("formatted", F.lit(len(TURN_START) + 1), F.length("formatted") - len(TURN_START + TURN_END))
    # What stands between double backslashes holds no backslash but those before an n.
    parts = F.split(unescape(F.substring_index(inside, "\n", 1)), r"\\\\")
    role = F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")
    body = F.substring(inside, F.instr(inside, "\n") + 1, F.length(inside))
    learned = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.withColumns({"role": role, "text": unescape(body), "learned": F.coalesce(unescape(learned), F.lit(""))})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """(id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars) of each conversation, read back from its pieces.

    The first digest is that of every turn's role and text, each followed by a line
    feed; the second that of all learned texts, joined.  A conversation is read as a
    sorted stream, so its length needs no memory.
    """
    turns = read_turns(formatted).select(
        "id", "place", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turn"), "learned",
        F.length("learned").alias("loss_chars"), F.length("formatted").alias("formatted_chars"))
    turns = turns.repartition("id").sortWithinPartitions("id", "place")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, open_row = None, None

        def closed(row: list) -> list:
            return [row[0], row[1], row[2].hexdigest(), row[3], row[4].hexdigest(), row[5]]

        for batch in batches:
            done = []
            columns = (batch.column(name).to_pylist() for name in ("id", "turn", "learned", "loss_chars", "formatted_chars"))
            for key, turn, learned, loss_chars, chars in zip(*columns, strict=True):
                if open_row is None or key != current:
                    done += [closed(open_row)] if open_row else []
                    current, open_row = key, [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                open_row[1] += 1
                open_row[2].update(turn.encode())
                open_row[3] += loss_chars
                open_row[4].update(learned.encode())
                open_row[5] += chars
            id_type = batch.schema.field("id").type
            if done:
                yield _table(done, names, id_type)
        if open_row:
            yield _table([closed(open_row)], names, id_type)

    kind = formatted.schema["id"].dataType.simpleString()
    return turns.mapInArrow(digested, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _table(rows: list[list], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
