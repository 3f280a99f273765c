"""Chat formatting with a loss mask, for any template that renders a list of turns.

The template is a black box. Its output for the first n turns is compared with that for
the first n - 1: what was added is the n-th turn. If an earlier part has changed, the
template rewrites history, and the turn says how much of the text before it no longer
holds. Rendering a turn with two other texts shows where in it the text lies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Strings that chat vocabularies read as control tokens, with the backslashes that mark them as text.
CONTROL = re.compile(r"([<\[])(\\*)(\|im_(?:start|end)\|>|/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])(\\*)\\(\|im_(?:start|end)\|>|/?s>|/?INST\])")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Put a backslash into each control string; one that has some already gets one more."""
    return CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render_turns(turns: list[Turn]) -> str:
    """The standard template: start mark, role, text, end mark. Line breaks in roles are written as escapes."""
    return "".join(f"<|im_start|>{escape(role.encode('unicode_escape').decode())}\n{escape(text)}<|im_end|>\n"
                   for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """Roles and texts from the standard template's output."""
    return [(unescape(role).encode().decode("unicode_escape"), unescape(text))
            for role, text in TURN.findall(formatted)]


def common_start(a: str, b: str) -> int:
    """Length of the longest common prefix, found by halving."""
    same, end = 0, min(len(a), len(b))
    while same < end:
        middle = (same + end + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            end = middle - 1
    return same


def text_span(render: Callable[[list[Turn]], str], before: list[Turn], turn: Turn, now: str, same: int) -> tuple[int, int]:
    """Where the text of a turn starts and ends in its output ``now``, counted from ``same``."""
    # Two texts without a character in common differ from the start of the text to its end.
    one, other = (render([*before, (turn[0], text)]) for text in "01")
    start, tail = common_start(one, other) - same, common_start(one[::-1], other[::-1])
    return max(start, 0), len(now) - same - tail


def render_next(render: Callable[[list[Turn]], str], before: list[Turn], turn: Turn) -> tuple[str, int, int, int]:
    """What a turn adds to the output, where its text starts and ends there, and how many
    characters at the end of the output before it the template has replaced."""
    earlier, now = render(before), render([*before, turn])
    same = common_start(earlier, now)
    return now[same:], *text_span(render, before, turn, now, same), len(earlier) - same


def format_conversations(conversations: DataFrame, render: Callable[[list[Turn]], str] = render_turns,
                         trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format each turn of ``conversations`` (conv_id, turn, role, text), in order.

    Returns conv_id, turn, formatted (what the turn adds), loss_start and loss_end (its
    text within that, only for the ``trained`` roles), and replaced (characters before it
    that the template has rewritten, normally 0). Null roles and texts count as empty;
    rows without conv_id form one conversation; turns of equal number are ordered by role
    and text. Each turn is rendered with all turns before it, as a template may look at any
    of them, so the time for a conversation grows with the square of its length.
    """

    def render_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before, earlier = None, [], ""
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if not before or conv_id != current:
                    current, before, earlier = conv_id, [], render([])
                said = role or "", text or ""
                now = render([*before, said])
                same = common_start(earlier, now)
                span = text_span(render, before, said, now, same) if role in trained else (None, None)
                rows.append((conv_id, turn, now[same:], *span, len(earlier) - same))
                before.append(said)
                earlier = now
            yield pd.DataFrame(rows, columns=["conv_id", "turn", "formatted", "loss_start", "loss_end", "replaced"]) \
                .astype({"conv_id": "Int64", "turn": "Int64", "loss_start": "Int64", "loss_end": "Int64"})

    return conversations.select("conv_id", "turn", "role", "text").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "role", "text") \
        .mapInPandas(render_rows, "conv_id long, turn long, formatted string, loss_start long, loss_end long, replaced long")


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format with the standard template and read each conversation back from the output.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each
    turn), loss_chars and loss_sha256 (of all text under the loss mask), formatted_chars.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                conv_id = None if pd.isna(row.conv_id) else int(row.conv_id)
                if state is None or state[0] != conv_id:
                    if state:
                        done.append(state)
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = read_turns(row.formatted)
                state[1] += len(turns)
                for role, text in turns:
                    state[2].update(f"{role}\n{text}\n".encode())
                if pd.notna(row.loss_start):
                    learned = unescape(row.formatted[int(row.loss_start):int(row.loss_end)])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(row.formatted)
            yield table(done)
        if state:
            yield table([state])

    def table(states: list) -> pd.DataFrame:
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in s] for s in states]
        return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    return format_conversations(conversations).mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
