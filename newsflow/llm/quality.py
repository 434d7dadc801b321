"""Quality rules by compressibility.

Repetitive text compresses far better than prose of its length, random text far
worse. Both show in the zstandard ratio of the whole text and of its fixed chunks,
so junk inside a long document is seen too. Short texts compress badly whatever they
say; the limits therefore depend on length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import documents
from newsflow.llm.words import SPACED, Words, byte_hashes, word_slices

# Bytes from which a band holds, and its least and greatest ratio of compressed to plain bytes.
BANDS = ((0, 0.0, 9.0), (200, 0.35, 0.95), (1_000, 0.28, 0.80), (5_000, 0.20, 0.72), (50_000, 0.15, 0.68))
CHUNK_BYTES = 2_048
# A text goes when more than this share of its chunks lies outside the band.
CHUNK_SHARE = 0.25
LEVEL = 3

REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80  # one for each code point


def _in_band(plain: int, packed: int) -> bool:
    _, least, most = next(band for band in reversed(BANDS) if plain >= band[0])
    return least * plain <= packed <= most * plain


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """(ratio of the whole text, share of chunks outside their band, whether it is kept)."""
    if not text:
        return 0.0, 0.0, True
    packed = len(compressor.compress(text))
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    outside = sum(not _in_band(len(c), len(compressor.compress(c))) for c in chunks) / len(chunks)
    return packed / len(text), outside, _in_band(len(text), packed) and outside <= CHUNK_SHARE


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    if not len(words.data):
        return np.zeros(len(words.counts), dtype=np.int64)
    starts = np.unique(np.concatenate((np.flatnonzero(words.data == 10) + 1, words.bounds[:-1])))
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data)).astype(np.int64)
    ends = ends - (words.data[ends - 1] == 10)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    text = np.searchsorted(words.bounds, starts[worded], side="right") - 1
    lines = byte_hashes(words.data, starts[worded], ends[worded])
    _, first = np.unique(lines + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
    size = len(words.counts)
    return np.bincount(text, minlength=size) - np.bincount(text[first], minlength=size)


def _repeated_words(words: Words) -> np.ndarray:
    """Words in windows of eight that their text has twice or more."""
    windows, first = words.windows(REPEAT_WORDS)
    text = np.repeat(np.arange(len(words.counts)), np.diff(first))
    _, number, times = np.unique(
        windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True
    )
    start = (np.arange(len(windows)) - first[text] + words.first[text])[times[number] > 1]
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    change[start] += 1
    np.add.at(change, start + REPEAT_WORDS, -1)
    return _totals(np.cumsum(change[:-1]) > 0, words.first)


_ADDED = ("_n_words", "_word_chars", "_n_symbols", "_n_dup_lines", "_n_repeat_words")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        parts, verdicts = [[np.zeros(0, np.int64)] for _ in _ADDED], []
        for _, words in word_slices(batch["text"]):
            measured = (
                words.counts, _totals(SPACED[words.data] & _FIRST_BYTES[words.data], words.bounds),
                _totals(_SYMBOLS[words.data], words.bounds), _repeated_lines(words), _repeated_words(words),
            )
            for part, values in zip(parts, measured, strict=True):
                part.append(values)
            plain = words.data.tobytes()
            verdicts += [
                compression_verdict(plain[a:b], compressor)
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)
            ]
        ratio, outside, kept = zip(*verdicts, strict=True) if verdicts else ((), (), ())
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names}
            | {name: np.concatenate(part).astype(np.int64) for name, part in zip(_ADDED, parts, strict=True)}
            | {
                "_ratio": pa.array(ratio, pa.float64()),
                "_chunks_outside": pa.array(outside, pa.float64()),
                "_in_band": pa.array(kept, pa.bool_()),
            }
        )


def quality_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, their characters, symbols, repeated lines and
    words in repeated windows, the compression ratio, the share of chunks outside the
    band, and ``_in_band``, the verdict.

    Null and empty texts count nothing and are in band. Repeated rows are judged
    alike, texts of any length whole, and other columns pass through.
    """
    added = {name: F.lit(0).cast("long") for name in _ADDED}
    schema = docs.withColumns(added | {"_ratio": F.lit(0.0), "_chunks_outside": F.lit(0.0), "_in_band": F.lit(True)}).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(_measure, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept: with at least 20 words,
    no more than 30 % of them in repeated windows, and a compression ratio in band."""
    failed = (F.col("_n_words") < LEAST_WORDS) | (
        100 * F.col("_n_repeat_words") > MOST_REPEATED_PERCENT * F.col("_n_words")
    )
    return quality_measures(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", *[F.col(name).alias(name[1:]) for name in _ADDED], failed.alias("base_failed"),
        (~failed & F.col("_in_band")).alias("kept"), F.col("_ratio").alias("compression_ratio"),
    )
