"""Formatting of chat records of many layouts as one training template.

The layout of a record is recognised by a fingerprint: a hash over the sorted
paths of its nested fields.  The fingerprint selects a declarative mapping that
says where the turns, roles and texts lie, and every record becomes the same list
of turns.  The template then marks turns with control strings.  Where a text
itself holds such a string it is escaped, and reading the output undoes that.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

#: A turn is <s>role[INST]text[/INST]</s>.
START, TEXT, TEXT_END, END = "<s>", "[INST]", "[/INST]", "</s>"
#: A control string with any number of backslashes after its first sign; escaping adds one.
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.S)
#: Roles whose texts a model learns to write.
LEARNT = frozenset({"assistant"})


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of messages, or one field for each turn."""

    name: str
    messages: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> list[set[str]]:
        """The sets of field paths that records of this layout can have."""
        if not self.messages:
            return [{name for name, _ in self.fields}]
        return [{self.messages}, {f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}]

    def turns(self, record: dict) -> list[tuple[str, str]]:
        if not self.messages:
            return [(role, record[name] or "") for name, role in self.fields]
        found = [(turn.get(self.role) or "", turn.get(self.text) or "") for turn in record[self.messages] or []]
        return [(self.roles.get(role, role), text) for role, text in found]


LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("conversations", "conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("instruction", fields=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves of a record; list places count as one."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(inner, f"{at}.{name}" if at else name) for name, inner in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(inner, f"{at}[]") for inner in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def mappings(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[str, Layout]:
    return {fingerprint(paths): layout for layout in layouts for paths in layout.paths()}


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def render(turns: list[tuple[str, str]], learnt: frozenset[str] = LEARNT) -> tuple[str, list[int]]:
    """The template's text and its loss mask: start and end of each span to learn, flat."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role in learnt:
            spans += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, TEXT_END + END]
        at += len(head) + len(body) + len(TEXT_END + END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted record."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_column(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Format JSON records: struct of layout, formatted and loss_spans.

    The spans are in code points of ``formatted``.  A record that is null, isn't
    JSON or has an unknown layout gives nulls, so it can be found and mapped.
    """

    @F.arrow_udf("struct<layout: string, formatted: string, loss_spans: array<int>>")
    def format_records(records: pa.Array) -> pa.Array:
        known, rows = mappings(layouts), []
        for value in records:
            try:
                parsed = json.loads(value.as_py() or "null")
            except ValueError:
                parsed = None
            layout = known.get(fingerprint(field_paths(parsed))) if isinstance(parsed, dict) else None
            text, spans = render(layout.turns(parsed)) if layout else (None, None)
            rows.append((layout.name if layout else None, text, spans))
        names, texts, spans = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.int32()))],
            ["layout", "formatted", "loss_spans"],
        )

    return format_records(record)


def format_chats(records: DataFrame) -> DataFrame:
    """Replace the column ``record`` (JSON) by layout, formatted and loss_spans; other columns and all rows stay."""
    kept = [name for name in records.columns if name not in ("record", "layout", "formatted", "loss_spans")]
    return records.select(*kept, format_column(F.col("record")).alias("_chat")).select(*kept, "_chat.*")


def output_digests(chats: DataFrame) -> DataFrame:
    """Read formatted records back and digest what they say and what a model learns from them.

    Adds n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars.
    """

    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, span in zip(texts.to_pylist(), spans.to_pylist()):
            if text is None:
                rows.append(None)
                continue
            turns = read_back(text)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            learnt = "".join(unescape(text[a:b]) for a, b in zip(span[::2], span[1::2]))
            sha = [hashlib.sha256(s.encode("utf-8", "replace")).hexdigest() for s in (said, learnt)]
            rows.append({"n_turns": len(turns), "turns_sha256": sha[0], "loss_chars": len(learnt), "loss_sha256": sha[1], "formatted_chars": len(text)})
        kinds = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        return pa.array(rows, pa.struct(kinds))

    kept = [name for name in chats.columns if name not in ("layout", "formatted", "loss_spans")]
    return chats.select(*kept, "layout", digest("formatted", "loss_spans").alias("_read")).select(*kept, "layout", "_read.*")
