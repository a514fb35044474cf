"""Training text from logs of chat events.

A conversation is kept as the events that made it. Each event names its ``conversation``,
``message`` and ``sequence`` number, and has a ``kind``:

- ``start`` gives the message its ``role``;
- ``delta`` adds ``text``;
- ``edit`` puts ``text`` in place of all there was;
- ``regenerate`` discards what there was, before new deltas come.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", " </turn>\n"
#: Marks of a turn are broken up inside texts and roles by a backslash before their last part.
_MARKS = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*) </turn>\n", re.S)
BATCH_CHARS = 1 << 20


def escape(text: str) -> str:
    """The text without any mark of a turn in it; ``unescape`` gives it back."""
    return _MARKS.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as it stands in the output, and where its text starts and ends there."""
    head, body = f"{OPEN}{escape(role).replace(':', chr(92) + ':')}: ", escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def parse(turn: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = _TURN.fullmatch(turn).groups()
    return unescape(role), unescape(text)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of about ``BATCH_CHARS`` by ``size(row)``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row) + 50
        if chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)


_TURNS = pa.schema([("conversation", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()),
                    ("loss_start", pa.int64()), ("loss_end", pa.int64())])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final messages from events that are sorted by conversation, message and sequence."""
    def turns():
        key, role, pieces = None, "", []

        def turn():
            text, start, end = render(role, "".join(pieces))
            return (*key, text, *((start, end) if role == "assistant" else (None, None)))

        for batch in batches:
            for conversation, message, kind, named, text in zip(*(column.to_pylist() for column in batch.columns)):
                if (conversation, message) != key:
                    if key:
                        yield turn()
                    key, role, pieces = (conversation, message), "", []
                if kind == "start":
                    role = named or ""
                elif kind in ("edit", "regenerate"):
                    pieces = []
                if kind in ("delta", "edit"):
                    pieces.append(text or "")
        if key:
            yield turn()

    yield from _batches(turns(), _TURNS, lambda row: len(row[2]))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row for each final message: its part of the conversation's ``formatted`` text.

    A conversation's text is its parts in the order of ``message``. The loss mask covers the
    characters ``loss_start`` to ``loss_end`` (exclusive) of a part: the text of assistant
    turns; elsewhere both are null. Events are dealt out by message, not by conversation, so a
    very long conversation is shared among tasks. Null texts and roles count as empty, events of
    other kinds are ignored, repeated events are applied again, and those of equal sequence go
    by kind and text.
    """
    return (events.select("conversation", "message", "kind", "role", "text", "sequence")
            .repartition("conversation", "message")
            .sortWithinPartitions("conversation", "message", "sequence", F.desc("kind"), "text")
            .drop("sequence").mapInArrow(_fold, "conversation long, message long, formatted string, "
                                                "loss_start long, loss_end long"))


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        key, seen = None, False
        for batch in batches:
            for conversation, _, part, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if not seen or conversation != key:
                    if seen:
                        yield key, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                    key, seen, count, loss_chars, chars = conversation, True, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                role, text = parse(part)
                turns.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    masked = unescape(part[start:end])
                    loss.update(masked.encode())
                    loss_chars += len(masked)
                count += 1
                chars += len(part)
        if seen:
            yield key, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    yield from _batches(rows(), _DIGESTS, lambda row: 200)


def conversation_digests(events: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text under
    its loss mask, as lengths and SHA-256 digests. A conversation is read turn by turn."""
    return (format_conversations(events).repartition("conversation")
            .sortWithinPartitions("conversation", "message")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
