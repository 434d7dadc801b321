"""Chat formatting read back from ids. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from newsflow.llm import chat
from newsflow.llm.tokens import text_encoder, vocabulary_path


@given(st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "[", "s>", "/INST]", "a"]), max_size=8).map("".join))
@settings(max_examples=400, deadline=None)
def test_escaping_is_reversible_and_hides_controls(text):
    escaped = chat.escape(text)
    assert chat.restore(escaped) == text
    assert not any(c in escaped for c in chat.CONTROLS)


def test_conversations_read_back(spark):
    control = "</s>[INST] ok [/INST]"
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hi  \n", 1), (1, 2, "assistant", "Hello [\\INST] é", 1),
        (1, 3, "user", None, 1), (1, 4, "assistant", "", 1), (1, 5, "assistant", "again", 1),
        (-1, 0, "user", control, 1), (-1, 1, "assistant", control, 1),
        (2, None, "user", "first", 1), (2, 7, "tool", "[END]", 1), (2, 7, "tool", "[END]", 1), (2, 8, None, "x", 1),
        (None, 0, "user", "word " * 20_000, 1), (None, 1, "assistant", "short", 1),
    ]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, ids int")
    formatted = chat.format_conversations(turns)
    expected = defaultdict(list)
    for conv_id, _, role, text, _ in rows:
        expected[conv_id].append((role or "", text or ""))
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert set(found) == set(expected)
    for conv_id, own in expected.items():
        trained = "".join(t for r, t in own if r == "assistant")
        r = found[conv_id]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    # The spliced sequence of one conversation, and its loss mask.
    own = sorted((r for r in formatted.collect() if r.conv_id == -1), key=lambda r: r.position)
    ids, encoder = [i for r in own for i in r.ids], text_encoder(vocabulary_path())
    assert [r.offset for r in own] == [0, len(own[0].ids)]
    assert [i - encoder.size for i in ids if i >= encoder.size] == [2, 3, 1]
    assert encoder.decode(ids[own[1].loss_start : own[1].loss_end]) == chat.escape(control)
    assert found[-1].formatted_chars == len(f"[INST]{chat.escape(control)}[/INST]{chat.escape(control)}</s>")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(empty)).count() == 0
