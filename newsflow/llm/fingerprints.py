"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Whether
a shingle is kept depends on the shingle alone, so sketches of parts merge into that
of the whole by union, and a short document's share in a long one can be estimated:
of its kept hashes, so many are in the other sketch. The fraction is large, since short
texts have few shingles. If all hashes of a text lie above it, the smallest is kept, so
that different texts don't share an empty sketch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import documents
from newsflow.llm.words import distinct_in_runs, word_slices

SHINGLE_WORDS = 5
# Share of the shingle hashes that is kept.
KEPT = 7 / 8
_FIRST = -(2**63)  # stands for a null doc_id
_LIMIT = np.uint64(int(2**64 * KEPT) - 1)


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """Sorted kept shingle hashes of each text; words are lower-cased and parted at white space."""
    found = []
    for _, words in word_slices(texts, lower=True):
        hashes, first = distinct_in_runs(*words.shingles(SHINGLE_WORDS))
        found += map(_kept, np.split(hashes, first[1:-1]))
    return found


def _kept(hashes: np.ndarray) -> np.ndarray:
    """Those of a text's sorted hashes that its sketch has."""
    return hashes[: max(int(np.searchsorted(hashes, _LIMIT, side="right")), 1)]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of two texts' shingles together."""
    return _kept(np.union1d(a, b))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has; 0 for an empty sketch."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 0.0


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 0 if both sketches are empty."""
    union = len(np.union1d(a, b))
    return len(np.intersect1d(a, b, assume_unique=True)) / union if union else 0.0


def _written(sketch: np.ndarray) -> str:
    return sketch.astype(">u8").tobytes().hex()


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following one's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads documents in order; each is compared with the next row of its range."""
    last = None  # a row that still waits for the next one
    for batch in batches:
        rows = list(zip(*[batch[c].to_pylist() for c in ("_range", "doc_id", "text", "_ahead")], sketches(batch["text"]), strict=True))
        rows = [(r, i, t or "", a, s) for r, i, t, a, s in rows]
        rows = [last, *rows] if last else rows
        pairs = [(x, y) for x, y in zip(rows[:-1], rows[1:], strict=True) if x[0] == y[0] and not x[3]]
        last = rows[-1] if rows else None
        changed = [edited(x[2], y[2]) for x, y in pairs]
        made = []
        for (x, y), text, sketch in zip(pairs, changed, sketches(pa.array(changed, pa.string())), strict=True):
            same, follows = text == x[2], y[2] == x[2]
            made.append(
                (x[1], len(x[2]), hashlib.sha256(text.encode()).hexdigest(), _written(x[4]), _written(sketch),
                 1.0 if same else likeness(x[4], sketch), 1.0 if follows else likeness(x[4], y[4]),
                 1.0 if same else containment(x[4], sketch))
            )
        columns = list(zip(*made, strict=True)) or [()] * len(_RESULT)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _RESULT, strict=True)], schema=_RESULT)


_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
     ("contained_in_edited", pa.float64())]
)
_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, contained_in_edited double"
)


def compared_with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are, and
    how like the next document's, by ascending doc_id.

    Documents are split into ranges of doc_id that are sorted and read each in one
    task; the first document of a range is also sent to the end of the range before,
    and the first of all follows the last. Null texts are empty; a null doc_id comes
    first; rows of the same doc_id are ordered by text. Texts without words have an
    empty fingerprint, which is like nothing but an equal text.
    Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts)) if shares else []
    number = F.lit(0)
    if cuts:
        # Steps through the sorted cuts by halves, so the expression stays shallow.
        def step(low: int, high: int):
            if low == high:
                return F.lit(low)
            middle = (low + high) // 2
            return F.when(F.col("doc_id") > cuts[middle], step(middle + 1, high)).otherwise(step(low, middle))

        number = F.when(F.col("doc_id").isNull(), 0).otherwise(step(0, len(cuts)))
    placed = docs.withColumns({"_range": number, "_id": F.coalesce("doc_id", F.lit(_FIRST))})
    # One row per range: its first document, sent ahead to the range before.
    begins = {r[1]: r[0] for r in placed.groupBy("_range").agg(F.min("_id")).collect()}
    if not begins:
        return spark.createDataFrame([], _SCHEMA)
    numbers = sorted(begins.values())
    before = {number: numbers[i - 1] for i, number in enumerate(numbers)}
    texts = placed.where(F.col("_id").isin(list(begins))).groupBy("_id").agg(F.min("text")).collect()
    ahead = spark.createDataFrame(
        [(None if i == _FIRST else i, text, before[begins[i]], True) for i, text in texts],
        "doc_id long, text string, _range int, _ahead boolean",
    )
    rows = placed.select("doc_id", "text", "_range", F.lit(False).alias("_ahead")).unionByName(ahead)
    return (
        rows.repartitionByRange(len(numbers), "_range").sortWithinPartitions("_range", "_ahead", "doc_id", "text")
        .mapInArrow(_compare, _SCHEMA)
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with its edited text and the next document."""
    return compared_with_next(documents(spark, sf_dir))
