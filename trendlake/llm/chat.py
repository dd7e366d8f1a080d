"""Formats conversations for training and proves each turn by reading it back.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break.  Every rendered turn is parsed again; where
the parser recovers anything but the source, the content that got in the way
is escaped and the turn rendered anew.  The escape adds one backslash between
``<`` and ``|``, however many stand there, and reading removes one, so any
text comes back whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, STOP = "<|im_start|>", "<|im_end|>"
END = f"{STOP}\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
FORMATTED = "conv_id long, turn long, formatted string, loss_start long, loss_end long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped_role(role: str) -> str:
    return escaped(role.replace("%", "%25").replace("\n", "%0A"))


def unescaped_role(role: str) -> str:
    return unescaped(role).replace("%0A", "\n").replace("%25", "%")


def parsed(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted conversation, or None if anything in it is not a turn.

    A role or text never holds a marker itself: a model would learn it as the real one.
    """
    turns, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn or any(marker in part for marker in (START, STOP) for part in turn.groups()):
            return None
        turns.append((unescaped_role(turn[1]), unescaped(turn[2])))
        at = turn.end()
    return turns


def rendered(role: str, text: str) -> str:
    """One turn that reads back as exactly ``role`` and ``text``."""
    for turn in (f"{START}{role}\n{text}{END}", f"{START}{escaped_role(role)}\n{escaped(text)}{END}"):
        if parsed(turn) == [(role, text)]:
            return turn
    raise ValueError(f"turn of {len(text)} characters does not read back")


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Each row of ``conversations`` (conv_id, turn, role, text) as template text.

    A conversation's training text is its ``formatted`` pieces by turn, ties by
    content.  ``loss_start`` and ``loss_end`` bound, in characters of the
    piece, what an assistant said; they are null for other roles.  Null roles
    and texts are empty; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [x or "" for x in batch.column("role").to_pylist()]
            pieces = [rendered(role, text or "") for role, text in zip(roles, batch.column("text").to_pylist(), strict=True)]
            learned = [role == "assistant" for role in roles]
            starts = [piece.index("\n") + 1 if x else None for piece, x in zip(pieces, learned, strict=True)]
            ends = [len(piece) - len(END) if x else None for piece, x in zip(pieces, learned, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(pieces, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    rows = conversations.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "cast(role as string) role", "cast(text as string) text")
    return rows.mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted turns back and returns one row per conversation.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask.  Rows
    stream through in order, so a conversation of any length takes no more
    memory than a short one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv, piece, start, end in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if current is None or conv != current[0]:
                    done += [current] if current else []
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parsed(piece):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    learned = unescaped(piece[start:end])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(piece)
            if done:
                yield as_batch(done)
        if current:
            yield as_batch([current])

    def as_batch(rows: list[list]) -> pa.RecordBatch:
        columns = zip(*((conv, n, turns.hexdigest(), chars, loss.hexdigest(), size) for conv, n, turns, chars, loss, size in rows), strict=True)
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types, strict=True)], names=[x.split()[0] for x in DIGESTS.split(", ")])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(run, DIGESTS)
