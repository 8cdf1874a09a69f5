"""Chat conversations as training text that reads back to the same turns.

A turn is written as ``<|im_start|>role``, a new line, the text and ``<|im_end|>``. After
writing, a deterministic parser reads the conversation back. Where the turns it finds
differ from the source, the texts at fault are escaped, and the check is repeated until
both are identical. Escaping puts a backslash between ``<`` and ``|``, or one more where
there are some already; the parser takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
LEARNED_ROLE = "assistant"

Turn = tuple[str, str]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[Turn], escaped: set[int]) -> str:
    """The conversation as text; turns whose position is in ``escaped`` have their control strings escaped."""
    parts = []
    for k, (role, text) in enumerate(turns):
        if k in escaped:
            role, text = escape(role).replace("\n", NEWLINE), escape(text)
        parts.append(f"{START}{role}\n{text}{END}\n")
    return "".join(parts)


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text and the span of the written text for each turn; None if it isn't a conversation."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(END, line)
        if not formatted.startswith(START, at) or line < 0 or end < 0 or formatted[end + len(END):end + len(END) + 1] != "\n":
            return None
        role = unescape(formatted[at + len(START):line].replace(NEWLINE, "\n"))
        turns.append((role, unescape(formatted[line + 1:end]), line + 1, end))
        at = end + len(END) + 1
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the texts to learn from."""
    same = lambda found, source: found is not None and [t[:2] for t in found] == source
    escaped: set[int] = set()
    while True:
        formatted = render(turns, escaped)
        found = parse(formatted)
        if same(found, turns):
            return formatted, [(a, b) for role, _, a, b in found if role == LEARNED_ROLE]
        at_fault = {k for k, turn in enumerate(turns) if not same(parse(render([turn], set())), [turn])}
        escaped = at_fault if at_fault - escaped else set(range(len(turns)))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss_spans`` (start, end in characters).

    ``rows`` has conv_id, turn, role and text, one row per turn. Turns stand by ``turn``, null
    last, then by role and text; repeated rows are repeated turns; null role and text are
    empty; rows without conv_id form one conversation. A conversation is one training text
    and is put together in one task.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"),
                    *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in c]) for c in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([m[0] for m in made], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in m[1]] for m in made], spans)],
                ["conv_id", "formatted", "loss_spans"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return whole.select("conv_id", turns.alias("turns")).mapInArrow(
        run, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")
