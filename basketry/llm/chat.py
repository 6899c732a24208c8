"""Chat formatting: conversations as marked-up text with a loss flag on every segment.

A declarative template says which roles may follow which, what stands before
and after each turn, and whose text the model is trained on.  A finite-state
machine walks the turns and reports the first one out of order.  Control
strings inside a text are escaped with a backslash, so the output can always
be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string


@dataclass(frozen=True)
class Turn:
    """Markers around a role's text, whether it counts for the loss, and the roles that may come next."""

    before: str
    after: str
    loss: bool
    next: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    turns: dict[str, Turn]
    first: tuple[str, ...]
    #: Turns of any other role: ``before`` + role + ``named`` + text + ``after``; they are always out of order.
    other: Turn = field(default=Turn("<role>", "</role>", False, ()))
    named: str = "</name>"

    def controls(self) -> re.Pattern:
        marks = {self.named, self.other.before, self.other.after}
        marks |= {m.strip() for t in self.turns.values() for m in (t.before, t.after)}
        return re.compile("|".join(map(re.escape, ["\\", *sorted(marks - {""}, key=lambda m: (-len(m), m))])))


INSTRUCT = Template(
    turns={
        "system": Turn("<<SYS>>\n", "\n<</SYS>>\n", False, ("user",)),
        "user": Turn("[INST] ", " [/INST]", False, ("assistant",)),
        "assistant": Turn("<s> ", " </s>\n", True, ("user",)),
    },
    first=("system", "user"),
)

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def format_turn(template: Template, controls: re.Pattern, role: str, text: str) -> list[tuple[str, bool]]:
    """Segments (text, loss) of one turn: its opening marker, its escaped text, its closing marker."""
    turn = template.turns.get(role)
    body = controls.sub(lambda m: "\\" + m[0], text)
    if turn is None:
        name = controls.sub(lambda m: "\\" + m[0], role)
        return [(template.other.before + name + template.named, False), (body, False), (template.other.after, False)]
    return [(turn.before, False), (body, turn.loss), (turn.after, False)]


def read_turn(template: Template, formatted: str) -> tuple[str, str]:
    """(role, text) of one formatted turn, escapes undone."""
    for role, turn in template.turns.items():
        if formatted.startswith(turn.before):
            return role, _ESCAPED.sub(r"\1", formatted[len(turn.before) : len(formatted) - len(turn.after)])
    body = formatted[len(template.other.before) : len(formatted) - len(template.other.after)]
    cut = re.match(r"(?:\\.|(?!" + re.escape(template.named) + r")[^\\])*", body, re.DOTALL).end()
    return _ESCAPED.sub(r"\1", body[:cut]), _ESCAPED.sub(r"\1", body[cut + len(template.named) :])


def _by_conversation(df: DataFrame, order: list[str], schema: str, start) -> DataFrame:
    """``step(conv_id, row) -> rows`` over each conversation's rows in order, streamed: none is held as a whole."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, finish = start()
        for batch in batches:
            yield pa.RecordBatch.from_pylist([out for row in batch.to_pylist() for out in step(row)], schema=arrow)
        yield pa.RecordBatch.from_pylist(list(finish()), schema=arrow)

    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


FORMATTED = "conv_id long, position long, segments array<struct<text: string, loss: boolean>>, in_order boolean"


def format_conversations(rows: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """conv_id, position, segments, in_order: one row per turn, its text in segments with a loss flag each.

    Turns are taken by ``turn`` (nulls first), equal ones by role and text;
    repeated rows are turns of their own.  Null text and null role count as
    empty.  ``in_order`` is false from the first turn whose role may not stand
    there; such turns are formatted all the same.  Other columns are ignored.
    """

    def start():
        controls = template.controls()
        state = {"conv": None, "position": 0, "may": (), "ok": True}

        def step(row):
            if state["position"] == 0 or row["conv_id"] != state["conv"]:
                state.update(conv=row["conv_id"], position=0, may=template.first, ok=True)
            role = row["role"] or ""
            state["ok"] = state["ok"] and role in state["may"]
            state["may"] = template.turns[role].next if role in template.turns else ()
            segments = [{"text": t, "loss": loss} for t, loss in format_turn(template, controls, role, row["text"] or "")]
            yield {"conv_id": row["conv_id"], "position": state["position"], "segments": segments, "in_order": state["ok"]}
            state["position"] += 1

        return step, lambda: ()

    needed = rows.select("conv_id", "turn", "role", "text")
    return _by_conversation(needed, ["turn", "role", "text"], FORMATTED, start)


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " in_order boolean"
)


def digest_conversations(formatted: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Per conversation, digests of its turns and of its loss text, both read back from the formatted segments."""

    def start():
        state: dict = {}

        def result():
            if state:
                yield {
                    "conv_id": state["conv_id"], "n_turns": state["n_turns"], "turns_sha256": state["turns"].hexdigest(),
                    "loss_chars": state["loss_chars"], "loss_sha256": state["loss"].hexdigest(),
                    "formatted_chars": state["formatted_chars"], "in_order": state["in_order"],
                }

        def step(row):
            if not state or row["conv_id"] != state["conv_id"]:
                yield from result()
                state.update(conv_id=row["conv_id"], n_turns=0, loss_chars=0, formatted_chars=0)
                state.update(turns=hashlib.sha256(), loss=hashlib.sha256())
            whole = "".join(s["text"] for s in row["segments"])
            role, text = read_turn(template, whole)
            state["turns"].update(f"{role}\n{text}\n".encode())
            learned = _ESCAPED.sub(r"\1", "".join(s["text"] for s in row["segments"] if s["loss"]))
            state["loss"].update(learned.encode())
            state["loss_chars"] += len(learned)
            state["n_turns"] += 1
            state["formatted_chars"] += len(whole)
            state["in_order"] = row["in_order"]

        return step, result

    return _by_conversation(formatted, ["position"], DIGESTS, start)
