"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared piece lengths). Pieces are placed from long to short. Of the open sequences
with room in every dimension, a piece goes to the best one: either the one whose
remaining room it matches best (the weighted dot product of need and room, over the
room's length), or the one with the least room left after it (the weighted norm of
the residual).

Packing needs only lengths, so tokens are counted once, then the small table of
pieces is split at random into shares of equal size, each packed in a task of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import documents, stored
from newsflow.llm.tokens import text_encoder, vocabulary_path
from newsflow.llm.workers import frees_memory

END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
# Pieces packed together in one task.
PIECES_PER_SHARE = 10_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each dimension weighs in the choice."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: str = "residual"  # or "dot"


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, numbered from 0. A piece that alone exceeds a
    capacity gets a sequence of its own."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    scale = np.array(capacity.weights) / limits
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    numbers = np.zeros(len(lengths) + 1, dtype=np.int64)  # of the open sequences
    room = np.zeros((len(lengths) + 1, 3))
    used, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = room[:opened] - need
        fits = (left >= 0).all(axis=1)
        if fits.any():
            if capacity.rule == "dot":
                have = room[:opened] * scale
                score = -(have @ (need * scale)) / np.maximum(np.sqrt((have**2).sum(axis=1)), 1e-12)
            else:
                score = ((left * scale) ** 2).sum(axis=1)
            best = int(np.argmin(np.where(fits, score, np.inf)))
        else:
            best, opened = opened, opened + 1
            numbers[best], room[best] = used, limits
            used += 1
        sequence[i] = numbers[best]
        offset[i] = limits[0] - room[best, 0]
        room[best] -= need
        if room[best].min() < 1:  # full: the last open one takes its place
            opened -= 1
            numbers[best], room[best] = numbers[opened], room[opened]
    return sequence, offset


def _pieces(path: str, size: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(path), np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encoder.encode_with_added(text or "") + end
                # The first piece takes what does not fill a sequence.
                start, stop = 0, len(ids) // 4 % size or size
                piece = 0
                while start * 4 < len(ids):
                    own = ids[start * 4 : stop * 4]
                    rows.append((doc_id, piece, start, len(own) // 4, zlib.crc32(own), own if with_ids else None))
                    piece, start, stop = piece + 1, stop, stop + size
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.record_batch(arrays[: 5 + with_ids], names=names[: 5 + with_ids])

    return cut


def document_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32 and, if
    asked for, ids (little-endian unsigned 32-bit numbers)."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(frees_memory(_pieces(vocabulary, size, with_ids)), schema)


def _pack_share(capacity: Capacity):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = best_fit(table["length"].to_numpy(), capacity)
        share = table["_share"].to_numpy()
        table = table.append_column("sequence_id", pa.array((share << 32) + sequence)).append_column("offset", pa.array(offset))
        return table.drop_columns(["_share"])

    return pack


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, capacity: Capacity = Capacity(), with_ids: bool = False
) -> DataFrame:
    """Places all tokens of ``docs`` (doc_id, text, ...) in sequences.

    A document is its text's ids and an end mark. Documents of more than
    ``capacity.tokens`` are cut into whole sequences; their first piece takes the
    rest. Returns one row per piece with sequence_id and its offset there. Null and
    empty texts give the end mark alone; repeated rows are packed as often as they
    stand, and null doc_ids like others. Other columns are not read.
    """
    pieces = stored(
        document_pieces(docs, vocabulary or vocabulary_path(), capacity.tokens, with_ids), "token-pieces"
    )
    shares = max(1, -(-pieces.count() // PIECES_PER_SHARE))
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return shared.groupBy("_share").applyInArrow(_pack_share(capacity), f"{schema}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(documents(spark, sf_dir))
