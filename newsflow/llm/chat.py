"""Chat formatting on the level of tokens.

A conversation becomes one token sequence. Texts are encoded by themselves, turn by
turn; the marks of the template are reserved ids beyond the vocabulary, spliced in
between, so no text can produce one. In the readable form a mark is a control string.
Where such a string stands in a text, a backslash goes behind its first character
(and one more where backslashes stand there already), which reading back removes.

    system    <s>[SYS]text[/SYS]
    user      [INST]text[/INST]
    assistant text</s>
    others    [ROLE]role[/ROLE]text[END]

Each turn is one row with its segment of the sequence. Offsets and the loss mask come
from running sums over the segments' lengths; a conversation of any length is never
gathered in one place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.tokens import TextEncoder, text_encoder, vocabulary_path

# Control strings; the n-th has the id vocabulary size + n.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]", "[END]")
_BEGIN, _EOS, _USER, _USER_END, _SYSTEM, _SYSTEM_END, _ROLE, _ROLE_END, _END = range(len(CONTROLS))

_NAMES = "|".join(re.escape(c[1:]) for c in CONTROLS)
_TO_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_NAMES})")
_TO_RESTORE = re.compile(rf"([<\[])\\(\\*)(?={_NAMES})")


def escape(text: str) -> str:
    """Marks every control string in a text as ordinary; see :func:`restore`."""
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def restore(text: str) -> str:
    return _TO_RESTORE.sub(r"\1\2", text)


def _segment(encoder: TextEncoder, role: str | None, text: str) -> tuple[np.ndarray, int, int]:
    """(ids, start, end): a turn's ids, and where its text stands among them."""
    mark = lambda *controls: np.array([encoder.size + c for c in controls], dtype=np.int64)
    encoded = lambda s: np.frombuffer(encoder.encode(escape(s)), dtype="<u4").astype(np.int64)
    before, after = {
        "system": (mark(_BEGIN, _SYSTEM), mark(_SYSTEM_END)),
        "user": (mark(_USER), mark(_USER_END)),
        "assistant": (mark(), mark(_EOS)),
    }.get(role) or (np.concatenate((mark(_ROLE), encoded(role or ""), mark(_ROLE_END))), mark(_END))
    ids = encoded(text)
    return np.concatenate((before, ids, after)), len(before), len(before) + len(ids)


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            rows = [
                _segment(encoder, role, text or "")
                for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)
            ]
            ids, starts, ends = map(list, zip(*rows, strict=True)) if rows else ([], [], [])
            trained = [role == "assistant" for role in batch["role"].to_pylist()]
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "_turn": batch["_turn"],
                    "ids": pa.array(ids, pa.list_(pa.int32())),
                    "loss_start": pa.array([s if t else 0 for s, t in zip(starts, trained, strict=True)], pa.int32()),
                    "loss_end": pa.array([e if t else 0 for e, t in zip(ends, trained, strict=True)], pa.int32()),
                }
            )

    return encode


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token segments of all conversations (conv_id, turn, role, text, ...).

    One row per turn: conv_id, position (from 0), offset of its ids in the
    conversation's sequence, ids, and loss_start and loss_end, the part of the whole
    sequence that is trained on: an assistant's text, without marks. Turns stand in
    the order of turn (null first), then role and text. Null texts are empty; a null
    role is a role without a name. Rows with a null conv_id form a conversation.
    Repeated rows are turns like others, and other columns are not read.
    """
    ordered = turns.select(
        "conv_id", "role", "text", F.struct(F.col("turn"), F.col("role"), F.xxhash64("text").alias("key")).alias("_turn")
    )
    encoded = ordered.mapInArrow(
        _encode(vocabulary or vocabulary_path()),
        f"conv_id long, _turn {ordered.schema['_turn'].dataType.simpleString()}, ids array<int>, loss_start int, loss_end int",
    )
    order = Window.partitionBy("conv_id").orderBy("_turn")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.sum(F.size("ids").cast("long")).over(upto) - F.size("ids")
    return encoded.select(
        "conv_id", (F.row_number().over(order) - 1).cast("long").alias("position"), offset.alias("offset"), "ids",
        (offset + F.col("loss_start")).alias("loss_start"), (offset + F.col("loss_end")).alias("loss_end"),
    )


def _read_turn(encoder: TextEncoder, ids: list[int]) -> tuple[str, str, str]:
    """(role, text, readable form) of one segment, by its marks alone."""
    marks = [(i, n - encoder.size) for i, n in enumerate(ids) if n >= encoder.size]
    kinds = [m for _, m in marks]
    piece = lambda a, b: encoder.decode(ids[a:b])
    bounds = [-1, *[i for i, _ in marks]]
    readable = "".join(piece(a + 1, i) + CONTROLS[m] for a, (i, m) in zip(bounds, marks, strict=False))
    text = restore(piece(marks[-2][0] + 1 if len(marks) > 1 else 0, marks[-1][0]))
    if kinds[-1] == _END:
        return restore(piece(marks[0][0] + 1, marks[1][0])), text, readable
    return {_SYSTEM_END: "system", _USER_END: "user", _EOS: "assistant"}[kinds[-1]], text, readable


def _digest(path: str):
    """Reads sorted segments in a stream; only running hashes are kept of a conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, now, done = text_encoder(path), None, []

        def close() -> None:
            if now:
                done.append((now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]))

        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now[0] != row["conv_id"]:
                    close()
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, readable = _read_turn(encoder, row["ids"])
                start, end = row["loss_start"] - row["offset"], row["loss_end"] - row["offset"]
                trained = restore(encoder.decode(row["ids"][start:end]))
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(trained)
                now[4].update(trained.encode())
                now[5] += len(readable)
            yield _digests(done)
            done = []
        close()
        yield _digests(done)

    return digest


_DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_DIGEST)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _DIGEST, strict=True)], schema=_DIGEST)


def conversation_digests(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Turns and trained text of formatted conversations, read back from their ids:
    counts and SHA-256 of role and text of all turns, and of all text under the loss mask."""
    return (
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            _digest(vocabulary or vocabulary_path()),
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
