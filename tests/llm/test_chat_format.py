"""Formatting, loss masks and escapes. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ratingforge.llm.chat_format import (digest_conversations, escape, format_conversations, read_turns, render_next,
                                         render_turns, unescape)


def test_escapes_are_reversible():
    rng = random.Random(1)
    parts = ["<", "[", "\\", "|im_end|>", "|im_start|>", "/s>", "s>", "INST]", "/INST]", "x", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<|im_end|>", "<|im_start|>", "</s>", "<s>", "[INST]", "[/INST]"))
        assert read_turns(render_turns([("user", text), (text, "y")])) == [("user", text), (text, "y")]


@pytest.mark.parametrize("text", ["", "plain", "user", "\n", "<|im_end|>", "<", "\n<|im_end|>\n", "assistant\n"])
def test_text_is_found_in_its_turn(text):
    before = [("user", "hello"), ("assistant", text)]
    added, start, end, replaced = render_next(render_turns, before, ("assistant", text))
    assert render_turns(before) + added == render_turns([*before, ("assistant", text)])
    assert added[start:end] == escape(text) and replaced == 0


def test_rewritten_history_is_noticed():
    def only_last_answer(turns):  # drops the text of all answers but the newest
        last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=-1)
        return render_turns([(r, t if r == "user" or i == last else "-") for i, (r, t) in enumerate(turns)])

    before = [("user", "a"), ("assistant", "first"), ("user", "b")]
    added, start, end, replaced = render_next(only_last_answer, before, ("assistant", "second"))
    earlier = only_last_answer(before)
    assert replaced > 0 and earlier[:-replaced] + added == only_last_answer([*before, ("assistant", "second")])


def test_late_change_of_the_first_turn_is_noticed(spark):
    def forgetful(turns):  # drops the text of the first turn once there are 40
        return render_turns([(turns[0][0], "-"), *turns[1:]] if len(turns) >= 40 else turns)

    turns = [("assistant" if i % 2 else "user", f"say {i}") for i in range(45)]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    output = ""
    for r in sorted(format_conversations(table, forgetful).collect(), key=lambda r: r.turn):
        assert (r.replaced > 0) == (r.turn == 39)
        output = output[:len(output) - r.replaced] + r.formatted
        assert output == forgetful(turns[:r.turn + 1])
        if r.turn % 2:
            assert r.formatted[r.loss_start:r.loss_end].endswith(f"say {r.turn}")


def test_digests_of_whole_conversations(spark):
    rows = [(1, 0, "system", "be brief"), (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", None),
            (1, 3, "assistant", ""), (1, 4, "assistant", "ünï 🙂"), (2, 0, None, "x\ny"), (None, 0, "user", "z"),
            *((3, i, "assistant" if i % 2 else "user", f"say {i}") for i in range(100))]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    found = {r.conv_id: r for r in digest_conversations(table).collect()}
    assert len(found) == 4
    for conv_id, row in found.items():
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1])
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] for r in own if r[2] == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert row.formatted_chars == len(render_turns([(r[2] or "", r[3] or "") for r in own]))
    assert digest_conversations(table.limit(0)).count() == 0
    assert format_conversations(table).where("replaced != 0").count() == 0
