"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what a chat service recorded: pieces of streamed messages, edits
and regenerations.  Events are dealt out by conversation and sorted by sequence
number, then folded in one pass that keeps only the messages as they stand:

- ``delta`` adds its text to the end of message ``message``, which it starts if need be;
- ``edit`` replaces the message's text and removes every later message;
- ``regenerate`` empties the message, removes every later one, and waits for new deltas.

The rendered text marks where a turn, its text and its end are.  The same marks
and the control strings of common chat formats inside a role or text are broken
up by a backslash, which reading back removes, so no text can pose as a turn.
The loss spans cover the texts of the assistant and nothing else.

A null text or role is empty.  Repeated events are applied again, in the order
of their content if they share a sequence number.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and other chat formats.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")
_TO_ESCAPE = re.compile(r"\\|" + "|".join(re.escape(c[0]) + f"(?={re.escape(c[1:])})" for c in CONTROL))
LEARNED_ROLE = "assistant"
BATCH_CHARS = 1 << 22


def escape(text: str) -> str:
    """Double each backslash and put one behind the first character of each control string."""
    return _TO_ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans (in code points) that the loss covers."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        before, inside = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(before), at + len(before) + len(inside)))
        parts += [before, inside, END]
        at += len(before) + len(inside) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = (turn.removesuffix(END).partition(TEXT) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, _, text in turns]


class Transcript:
    """The messages of one conversation as they stand after the events so far."""

    def __init__(self) -> None:
        self.messages: dict[int, tuple[str, list[str]]] = {}
        self.order: list[int] = []

    def apply(self, kind: str, message: int, role: str, text: str) -> None:
        if message not in self.messages:
            insort(self.order, message)
            self.messages[message] = ("", []) if kind != "delta" else (role, [])
        if kind == "delta":
            self.messages[message][1].append(text)
            return
        while self.order[-1] > message:  # each message is removed once, so a log takes time in proportion to its length
            del self.messages[self.order.pop()]
        self.messages[message] = (role or self.messages[message][0], [text] if kind == "edit" else [])

    def turns(self) -> list[tuple[str, str]]:
        return [(role, "".join(parts)) for role, parts in map(self.messages.__getitem__, self.order)]


FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>"


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted events; only the conversation at hand and some finished ones are in memory."""
    current, transcript, done, held = None, None, [], 0

    def finished() -> tuple:
        formatted, spans = render(transcript.turns())
        return current[0], formatted, [{"start": a, "end": b} for a, b in spans]

    def frame() -> pd.DataFrame:
        return pd.DataFrame(done, columns=["conv_id", "formatted", "loss_spans"]).astype({"conv_id": "Int64"})

    for batch in batches:
        for conv_id, missing, kind, message, role, text in batch.itertuples(index=False):
            key = (None if missing else int(conv_id), missing)
            if key != current:
                if transcript:
                    done.append(finished())
                    held += len(done[-1][1])
                    if held > BATCH_CHARS:
                        yield frame()
                        done, held = [], 0
                current, transcript = key, Transcript()
            transcript.apply(kind, int(message), role, text)
    if transcript:
        done.append(finished())
    if done:
        yield frame()


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, formatted, loss_spans) from its log.

    ``events`` has conv_id, seq, kind, message (its place in the conversation), role and text.
    """
    conv = F.coalesce("conv_id", F.lit(0)).cast("bigint")
    rows = events.select(conv.alias("conv_id"), F.col("conv_id").isNull().alias("missing"), "seq",
                         F.coalesce("kind", F.lit("delta")).alias("kind"),
                         F.coalesce("message", F.lit(0)).alias("message"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id", "missing")
            .sortWithinPartitions("conv_id", "missing", "seq", "message", "kind", "role", "text").drop("seq")
            .mapInPandas(_fold, FORMATTED))


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    for batch in batches:
        rows = []
        for conv_id, formatted, spans in batch[["conv_id", "formatted", "loss_spans"]].itertuples(index=False):
            turns = read_back(formatted)
            learned = "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans)
            rows.append((conv_id, len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                         len(learned), digest(learned), len(formatted)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in SUMMARY.split(", ")]).astype({"conv_id": "Int64"})


def summarise(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what each formatted conversation says when it is read back."""
    return formatted.mapInPandas(_summarise, SUMMARY)
