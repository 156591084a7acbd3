"""Chat formatting: conversations as training windows within a token budget.

A window holds whole turns.  It begins with the conversation's system turn and
some of the turns before it, repeated as context, and goes on with new turns
while the running token count stays within the budget.  Only the text of new
assistant turns is trained on, so each is a target exactly once.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

END = "</turn>"
# One turn: "### role: text</turn>" and a line feed.  A backslash escapes the character after it.
TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def escape(text: str) -> str:
    """Marks that the template uses become ordinary text."""
    return text.replace("\\", "\\\\").replace("###", "\\###").replace(END, "\\" + END)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


def estimate_tokens(text: str) -> int:
    """About four characters a token, and four tokens for the marks of a turn."""
    return len(text) // 4 + 4


@dataclass
class Turn:
    role: str
    body: str  # escaped
    tokens: int

    def header(self) -> str:
        return f"### {escape(self.role).replace(':', chr(92) + ':')}: "


def conversation_windows(
    turns: Iterator[tuple[str | None, str | None]], budget: int, history: int, count_tokens: Callable[[str], int]
) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Text, number of repeated turns and loss spans (start, length) of each window.

    The running sum of tokens decides where a window ends; only one window's
    turns are held.  A turn larger than the budget gets a window of its own.
    """
    system: Turn | None = None
    context: list[Turn] = []
    fresh: list[Turn] = []
    recent: deque[Turn] = deque()
    total = window_start = recent_tokens = 0
    for number, (role, text) in enumerate(turns):
        turn = Turn(role or "", escape(text or ""), count_tokens(text or ""))
        held = sum(t.tokens for t in context)
        if fresh and total - window_start + held + turn.tokens > budget:
            yield render(context, fresh)
            room = min(history, budget - turn.tokens - (system.tokens if system else 0))
            while recent and recent_tokens > room:
                recent_tokens -= recent.popleft().tokens
            context = [*([system] if system else []), *recent]
            fresh, window_start = [], total
        total += turn.tokens
        fresh.append(turn)
        if number == 0 and turn.role == "system":
            system = turn
        else:
            recent.append(turn)
            recent_tokens += turn.tokens
            while recent_tokens > history:
                recent_tokens -= recent.popleft().tokens
    if fresh:
        yield render(context, fresh)


def render(context: list[Turn], fresh: list[Turn]) -> tuple[str, int, list[tuple[int, int]]]:
    parts, spans, at = [], [], 0
    for i, turn in enumerate([*context, *fresh]):
        header = turn.header()
        if i >= len(context) and turn.role == "assistant" and turn.body:
            spans.append((at + len(header), len(turn.body)))
        parts.append(f"{header}{turn.body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), len(context), spans


def format_conversations(
    turns: DataFrame, budget: int = 1024, history: int = 256, count_tokens: Callable[[str], int] = estimate_tokens
) -> DataFrame:
    """Windows of all conversations from rows (conv_id, turn, role, text).

    Turns are taken in the order of ``turn``, nulls first, ties by role and text;
    repeated rows are turns of their own.  A null role or text counts as empty.
    Rows are sorted by conversation and read as a stream, so a conversation of
    any length needs the memory of one window.  Returns conv_id, window, text,
    n_repeated and loss (array of start and length in code points).
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((c, r, t) for b in batches for c, r, t in zip(b.conv_id, b.role, b.text))
        out = []
        for conv, group in _runs(rows):
            for number, (text, repeated, spans) in enumerate(conversation_windows(group, budget, history, count_tokens)):
                out.append((conv, number, text, repeated, [{"start": s, "length": n} for s, n in spans]))
                if len(out) >= 1000:
                    yield pd.DataFrame(out, columns=COLUMNS)
                    out = []
        yield pd.DataFrame(out, columns=COLUMNS)

    ordered = (
        turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    )
    return ordered.mapInPandas(
        windows, "conv_id long, window int, text string, n_repeated int, loss array<struct<start:int,length:int>>"
    )


COLUMNS = ["conv_id", "window", "text", "n_repeated", "loss"]


def _runs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Neighbouring rows with the same first field, as (field, iterator over the rest)."""
    for key, group in groupby(rows, key=lambda row: row[0]):
        yield key, (tuple(x if isinstance(x, str) else None for x in row[1:]) for row in group)


def window_turns(text: str, repeated: int) -> list[tuple[str, str]]:
    """The new turns (role, text) that a window holds, unescaped."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)][repeated:]


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: turns, their digest, and what the loss masks cover."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, current = [], None
        for batch in batches:
            for conv, text, repeated, loss in zip(batch.conv_id, batch.text, batch.n_repeated, batch.loss):
                if not current or current[0] != conv:
                    if current:
                        out.append(_finish(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in window_turns(text, repeated):
                    current[1] += 1
                    current[2].update(f"{role}\n{body}\n".encode())
                for span in loss:
                    target = unescape(text[span["start"] : span["start"] + span["length"]])
                    current[3] += len(target)
                    current[4].update(target.encode())
                current[5] += len(text)
        if current:
            out.append(_finish(current))
        yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _finish(state: list) -> tuple:
    return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in state)
