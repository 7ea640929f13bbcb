"""Rebuild conversations from their event logs and format them for training.

A log tells how messages came about: streamed in pieces, edited, written anew. The events of each conversation are sorted and folded
into the final messages, one at a time, and each message is rendered as a marked turn. Marks inside texts are escaped, so the turns can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PIECE_CHARS = 1 << 20  # a longer conversation is stored in several rows
TRAINED = "assistant"

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Part every ``<`` from a ``|`` after it by one more backslash, so that no mark is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where in it the text begins and ends."""
    head, body = f"{START}{quote(role, safe=' >|')}\n" if re.search(r"[\n%<]", role) else f"{START}{role}\n", escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that were rendered."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class _Piece:
    texts: list[str] = field(default_factory=list)
    size: int = 0
    begin: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)


def formatted(events: DataFrame, conversation: str, order: list[Column], kind: str, role: str, text: str) -> DataFrame:
    """Fold the events of each conversation and render its messages.

    ``order`` sorts a conversation's events so that those of a message stand together, in sequence. Kinds: ``message`` opens a message, ``delta`` adds to its text,
    ``edit`` replaces it, ``regenerate`` empties it for what follows. An event of another kind, or none, changes nothing; one before
    any message opens it. A NULL text or role is empty, NULL is a conversation like any other.

    Returns rows of ``conversation``, ``piece`` (from 0), ``formatted`` and the loss mask: arrays ``loss_begin`` and ``loss_end``, the ranges of the assistant's texts.
    The rows of a conversation stand together, in order, in one partition. A conversation is read as a stream, so only a
    message and a piece of about a million characters are held at a time.
    """

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, number, piece, message = None, 0, _Piece(), None

        def row() -> pa.RecordBatch:
            values = [([now], pa.int64()), ([number], pa.int64()), (["".join(piece.texts)], pa.string()), ([piece.begin], pa.list_(pa.int64())), ([piece.end], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in values], names=["conversation", "piece", "formatted", "loss_begin", "loss_end"])

        def close() -> None:
            if message:
                turn, begin, end = render(message[0], "".join(message[1]))
                if message[0] == TRAINED:
                    piece.begin.append(piece.size + begin)
                    piece.end.append(piece.size + end)
                piece.texts.append(turn)
                piece.size += len(turn)

        for batch in batches:
            for of, what, who, said in zip(*(batch.column(c).to_pylist() for c in ("conversation", "kind", "role", "text")), strict=True):
                if of != now or what == "message":
                    close()
                    message = None
                    if piece.texts and (of != now or piece.size >= PIECE_CHARS):
                        yield row()
                        number, piece = number + 1, _Piece()
                    if of != now:
                        now, number = of, 0
                if what not in ("message", "delta", "edit", "regenerate"):
                    continue
                if message is None:
                    message = (who or "", [])
                if what in ("edit", "regenerate"):
                    message[1].clear()
                message[1].append(said or "")
        close()
        if piece.texts:
            yield row()

    rows = events.select(F.col(conversation).cast("long").alias("conversation"), F.col(kind).alias("kind"), F.col(role).alias("role"), F.col(text).alias("text"), *[c.alias(f"order_{k}") for k, c in enumerate(order)])
    dealt = rows.repartition("conversation").sortWithinPartitions("conversation", *[f"order_{k}" for k in range(len(order))])
    return dealt.select("conversation", "kind", "role", "text").mapInArrow(fold, "conversation long, piece long, formatted string, loss_begin array<long>, loss_end array<long>")


def read_back(pieces: DataFrame) -> DataFrame:
    """What :func:`formatted` holds, read from its output alone, one row per conversation: turns, and text under the loss mask, as counts and checksums."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, chars, trained, all_turns, all_trained = None, 0, 0, 0, sha256(), sha256()

        def row() -> pa.RecordBatch:
            values = [now, turns, all_turns.hexdigest(), trained, all_trained.hexdigest(), chars]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            for piece in batch.to_pylist():
                if piece["piece"] == 0:
                    if turns:
                        yield row()
                    now, turns, chars, trained, all_turns, all_trained = piece["conversation"], 0, 0, 0, sha256(), sha256()
                chars += len(piece["formatted"])
                for role, text in parse(piece["formatted"]):
                    turns += 1
                    all_turns.update(f"{role}\n{text}\n".encode())
                for begin, end in zip(piece["loss_begin"], piece["loss_end"], strict=True):
                    text = unescape(piece["formatted"][begin:end])
                    trained += len(text)
                    all_trained.update(text.encode())
        if turns:
            yield row()

    return pieces.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
