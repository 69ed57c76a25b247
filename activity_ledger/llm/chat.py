"""Conversations formatted with a chat template, with the place of every turn.

The template is a black box: a function from a list of turns to one string.
Each successive prefix of a conversation is rendered, and what a prefix adds
to the one before it is its last turn's span.  Two more renderings of that
turn, with its text left out and with a probe in its place, tell the text from
the markup around it.  Where a prefix does not begin with the one before it,
the template has rewritten history, and no span of the conversation can be
trusted; such conversations are reported instead of masked.

A loss mask built from these spans covers the assistant's texts exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

PROBE = "\x00"  # begins no markup

FORMATTED = (
    "conv_id bigint, formatted string, rewrites_history boolean, "
    "spans array<struct<start:int,text_start:int,text_end:int,end:int,loss:boolean>>"
)


def escape(text: str) -> str:
    """Break up control strings in a text; ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """Template that opens each turn with its role and closes it with an end mark."""
    return "".join(f"<|im_start|>{escape(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_turn(formatted: str, start: int, text_start: int, text_end: int) -> Turn:
    """Role and text of a turn formatted by ``marked_turns``."""
    role = formatted[start + len("<|im_start|>") : text_start - 1]
    return unescape(role), unescape(formatted[text_start:text_end])


def locate_turns(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """Render a conversation and find each turn's (start, text start, text end, end).

    The spans are None if the template rewrites history.
    """
    spans, before = [], template([])
    for i, (role, text) in enumerate(turns):
        now = template(turns[: i + 1])
        empty = template([*turns[:i], (role, "")])
        probed = template([*turns[:i], (role, PROBE)])
        start = len(before)
        if not now.startswith(before) or not empty.startswith(before):
            return template(turns), None
        head = start
        while head < len(empty) and empty[head] == probed[head]:
            head += 1
        spans.append((start, head, len(now) - (len(empty) - head), len(now)))
        before = now
    return before, spans


def format_conversations(turns: DataFrame, template: Template = marked_turns, *, learn_from: str = "assistant") -> DataFrame:
    """Format each conversation of a (conv_id, turn, role, text) table.

    Returns one row per conversation: ``conv_id``, the ``formatted`` string,
    whether the template ``rewrites_history``, and ``spans`` with one entry per
    turn in code points; ``loss`` marks the turns of the role to learn from.

    Turns are ordered by ``turn``; NULL comes first, and turns with the same
    number are ordered by role and text.  NULL roles and texts count as empty.
    A row without a conv_id is a conversation of its own, as nothing tells what
    it belongs to.  An empty table gives no rows, and further columns are not
    read.  A template sees a whole conversation at once, so each conversation
    must fit into a task's memory, and time grows with the square of its turns.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv in batch.to_pylist():
                said = [(t["role"], t["text"]) for t in conv["turns"]]
                text, spans = locate_turns(template, said)
                marked = [
                    dict(zip(("start", "text_start", "text_end", "end"), span, strict=True), loss=role == learn_from)
                    for span, (role, _) in zip(spans or [], said, strict=bool(spans))
                ]
                rows.append((conv["conv_id"], text, spans is None, marked))
            yield pa.RecordBatch.from_pydict(
                {
                    "conv_id": pa.array([r[0] for r in rows], pa.int64()),
                    "formatted": pa.array([r[1] for r in rows], pa.string()),
                    "rewrites_history": pa.array([r[2] for r in rows], pa.bool_()),
                    "spans": pa.array([r[3] for r in rows], SPANS),
                }
            )

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    grouped = turns.where(conv_id.isNotNull()).groupBy(conv_id).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    alone = turns.where(conv_id.isNull()).select(conv_id, F.array(said).alias("turns"))
    return grouped.unionByName(alone).mapInArrow(formatted, FORMATTED)


SPANS = pa.list_(
    pa.struct([*((name, pa.int32()) for name in ("start", "text_start", "text_end", "end")), ("loss", pa.bool_())])
)
