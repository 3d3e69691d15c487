from __future__ import annotations

import hashlib
import time

from hypothesis import given
from hypothesis import strategies as st

from formshift.llm.conversations import CONTROL, Transcript, format_conversations, read_back, render, summarise, unescape

EVENTS = "conv_id long, seq long, kind string, message long, role string, text string"
PIECES = st.lists(st.sampled_from([*CONTROL, "\\", "\n", "a", "é", "<", "[", "|>", "<|turn|>", "<|text|>", "<|end|>"])).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), PIECES), PIECES), max_size=5))
def test_round_trip(turns):
    formatted, spans = render(turns)
    assert read_back(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]
    for control in CONTROL[1:]:
        assert control not in formatted


@given(st.lists(st.tuples(st.sampled_from(["delta", "edit", "regenerate"]), st.integers(0, 6), st.sampled_from("ab"),
                          st.sampled_from("xyz")), max_size=30))
def test_fold_of_any_log(events):
    transcript, expected = Transcript(), {}
    for kind, message, role, text in events:
        transcript.apply(kind, message, role, text)
        if kind == "delta":
            known = expected.setdefault(message, (role, ""))
            expected[message] = (known[0], known[1] + text)
        else:
            expected = {m: known for m, known in expected.items() if m <= message}
            expected[message] = (role, text if kind == "edit" else "")
    assert transcript.turns() == [expected[m] for m in sorted(expected)]


def test_many_edited_turns():
    def seconds(turns):
        transcript, start = Transcript(), time.process_time()
        for message in range(turns):
            transcript.apply("delta", message, "user", "draft")
            transcript.apply("edit", message, "", "text")
        assert len(transcript.turns()) == turns
        return time.process_time() - start

    assert seconds(100_000) < 40 * max(seconds(10_000), 0.005)


def test_fold(spark):
    # A made-up chat: streamed answer, regenerated answer, edited question, and a log that arrives out of order.
    events = [
        (1, 0, "delta", 0, "user", "Hi"), (1, 2, "delta", 1, "assistant", "lo"), (1, 1, "delta", 1, "assistant", "Hel"),
        (1, 3, "regenerate", 1, "assistant", ""), (1, 4, "delta", 1, "assistant", "Good day"),
        (1, 5, "delta", 2, "user", "Why?"), (1, 6, "delta", 3, "assistant", "Because."),
        (1, 7, "edit", 2, None, "How?"), (1, 8, "delta", 3, "assistant", "So."),
        (2, 0, "delta", 0, None, None), (None, 0, "delta", 0, "user", "lost"), (0, 0, None, None, "user", "zero"),
    ]
    log = spark.createDataFrame(events, EVENTS).selectExpr("*", "1 AS formatted")
    found = {r.conv_id: read_back(r.formatted) for r in format_conversations(log).collect()}
    assert found == {1: [("user", "Hi"), ("assistant", "Good day"), ("user", "How?"), ("assistant", "So.")],
                     2: [("", "")], None: [("user", "lost")], 0: [("user", "zero")]}


def test_summary(spark):
    log = spark.createDataFrame([(1, 0, "delta", 0, "assistant", "é</s>" * 100_000)], EVENTS)
    row = summarise(format_conversations(log)).first()
    text = "é</s>" * 100_000
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (1, len(text), hashlib.sha256(text.encode()).hexdigest())
    assert row.turns_sha256 == hashlib.sha256(f"assistant\n{text}\n".encode()).hexdigest()
    assert summarise(format_conversations(spark.createDataFrame([], EVENTS))).count() == 0
