"""Formatting conversations for training, with any chat template used as a black box.

A template is a function from a list of turns to text. Where a turn's text lies in the output is found
by rendering one turn more each time and comparing with the output before. A template that changes
what it wrote for earlier turns is detected, as its spans could not be trusted.
"""

from __future__ import annotations

import hashlib
import itertools
import os.path
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[Sequence["Turn"]], str]
#: Where a template treats each turn alone, a longer conversation is rendered in parts of so many turns.
PART_TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Turn(NamedTuple):
    role: str
    text: str


class Rendered(NamedTuple):
    text: str
    spans: list[tuple[int, int]]  # of each turn, marks included
    contents: list[tuple[int, int]]  # of each turn's text
    rewritten: bool  # whether the template changed earlier turns


def escaped(text: str) -> str:
    r"""Text in which no control string starts: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: every turn between marks, headed by its role, control strings escaped."""
    roles = (escaped(t.role.replace("\\", "\\\\").replace("\n", "\\n")) for t in turns)
    return "".join(f"{START}{role}\n{escaped(t.text)}{END}\n" for role, t in zip(roles, turns, strict=True))


def read_marked_turns(text: str) -> list[Turn]:
    """The turns that `marked_turns` wrote."""
    out = []
    for role, content in re.findall(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", text, re.DOTALL):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        out.append(Turn(role, unescaped(content)))
    return out


def _common(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def render_incrementally(turns: Sequence[Turn], template: Template = marked_turns) -> Rendered:
    """Render successive prefixes of a conversation and locate each turn by what it adds.

    Two more renderings, with other texts for the last turn, show what surrounds its text.
    """
    before, spans, contents, rewritten = template([]), [], [], False
    for i, turn in enumerate(turns):
        now = template(turns[:i + 1])
        start = len(before) if now.startswith(before) else _common(before, now)
        rewritten |= start < len(before)
        a, b = (template([*turns[:i], Turn(turn.role, probe)]) for probe in "ab")
        head, tail = _common(a, b), _common(a[::-1], b[::-1])
        spans.append((start, len(now)))
        contents.append((head, len(now) - tail))
        before = now
    return Rendered(before, spans, contents, rewritten)


def _conversations(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> Iterator[tuple]:
    """Each id with an iterator over its rows, which follow each other."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns), strict=True))
    return itertools.groupby(rows, key=lambda row: row[0])


def formatted_conversations(turns: DataFrame, template: Template = marked_turns, trained_role: str = "assistant",
                            id_col: str = "conv_id", turn_col: str = "turn",
                            turns_alone: bool | None = None) -> DataFrame:
    """Conversations as training text, with the spans that count for the loss.

    `turns_alone` declares that the template writes each turn without regard to the others, as the default one
    does. Such conversations come in parts of at most 64 turns, which bounds memory and work. With any other
    template a conversation is one part, and each turn is rendered with all turns before it.

    Returns the id, `part` (from 0), `n_turns`, `formatted`, `loss_spans` (start and end, in code points, of the
    texts of `trained_role`) and `rewritten` (whether the template changed earlier turns). The parts of a
    conversation follow each other in one partition; joined they are the whole conversation, as what
    the template writes for no turns at all is only kept at the start.

    Turns are put in order by number, then role, then text; nulls come first. Repeated rows are turns of
    their own. Null roles and texts count as empty. Null ids form one conversation.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = len(template([]))
        alone = template is marked_turns if turns_alone is None else turns_alone
        for conversation, rows in _conversations(batches, ("id", "role", "text")):
            for part, some in enumerate(itertools.batched(rows, PART_TURNS) if alone else [rows]):
                own = [Turn(role, text) for _, role, text in some]
                out = render_incrementally(own, template)
                skip = opening if part else 0
                spans = [{"start": a - skip, "end": b - skip}
                         for t, (a, b) in zip(own, out.contents, strict=True) if t.role == trained_role]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conversation], pa.int64()), pa.array([part], pa.int32()), pa.array([len(own)], pa.int32()),
                     pa.array([out.text[skip:]]), pa.array([spans], _SPANS), pa.array([out.rewritten])],
                    ["id", "part", "n_turns", "formatted", "loss_spans", "rewritten"])

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return (turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), text("role"), text("text"))
            .repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(render, "id long, part int, n_turns int, formatted string, "
                                "loss_spans array<struct<start int, end int>>, rewritten boolean")
            .withColumnRenamed("id", id_col))


def conversation_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Check values of formatted conversations, read back from the text that training would see.

    Returns a row for each conversation: the id, `n_turns`, `turns_sha256` (over role, newline, text, newline of
    each turn), `loss_chars` and `loss_sha256` (over all text that counts for the loss) and `formatted_chars`.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, parts in _conversations(batches, (id_col, "formatted", "loss_spans")):
            all_turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, spans in parts:
                chars += len(text)
                for turn in read_marked_turns(text):
                    n_turns += 1
                    all_turns.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in spans:
                    trained = unescaped(text[span["start"]:span["end"]])
                    loss_chars += len(trained)
                    loss.update(trained.encode())
            yield pa.RecordBatch.from_pylist([{
                id_col: conversation, "n_turns": n_turns, "turns_sha256": all_turns.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}], schema=schema)

    schema = pa.schema([(id_col, pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted_conversations(turns, id_col=id_col).mapInArrow(
        read, f"{id_col} long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
