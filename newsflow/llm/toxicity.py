"""Toxicity scores from subword embeddings.

A text is read in spans of a few words. A span's vector is the mean of the vectors
of its character n-grams (over bytes, word ends included), and a linear softmax turns
it into a probability; vectors and softmax are trained together. Misspelt words share
most n-grams with the words they stand for, so they score alike unseen.

Labels are given per document, but often few of its words are toxic. Training
therefore runs twice: first every span carries its document's label, then only those
spans of toxic documents count as toxic that a first model, trained on other
documents, finds likely, against the spans of clean documents that it finds most likely. A text's score is that of
its worst span, fitted to the documents' labels by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import documents
from newsflow.llm.words import ALPHANUMERIC, text_slices
from newsflow.llm.workers import frees_memory
from newsflow.sources.tables import read_table

SPAN_WORDS = 3
NGRAM_BYTES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
THRESHOLD = 0.7
# Most labelled documents of each class that training reads.
TRAINING_ROWS = 1_000
FIRST_STEPS, SECOND_STEPS = 100, 150
_SPANS_PER_STEP = 4_096


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(spans, buckets, text): for each n-gram its span and bucket, and for each span its text."""
    # A separator before and after each text marks its first and last word's ends.
    sizes = np.diff(bounds)
    at = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes) + 1
    line = np.full(len(data) + len(sizes) + 2, 32, dtype=np.uint32)
    line[at] = np.where(ALPHANUMERIC[data], data, 32)
    inside = line != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    word = np.cumsum(begins) - 1  # of each byte inside one
    text_of_word = _texts(np.flatnonzero(begins), bounds)
    counts = np.bincount(text_of_word, minlength=len(sizes))
    spans = -(-counts // SPAN_WORDS)
    place = np.arange(len(text_of_word)) - np.repeat(np.cumsum(counts) - counts, counts)
    span_of_word = np.repeat(np.cumsum(spans) - spans, counts) + place // SPAN_WORDS
    found, buckets = [], []
    outside = np.cumsum(~inside)
    for n in NGRAM_BYTES:
        if len(line) < n:
            continue
        value = np.zeros(len(line) - n + 1, dtype=np.uint32)
        for k in range(n):
            value = value * np.uint32(0x01000193) + line[k : len(line) - n + 1 + k] + np.uint32(1)
        # Only the first and last byte may be a separator.
        whole = np.flatnonzero(outside[n - 2 : len(line) - 1] == outside[: len(line) - n + 1])
        value = (value[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        found.append(span_of_word[word[whole + 1]])
        buckets.append(value.astype(np.int32))
    return np.concatenate(found), np.concatenate(buckets), np.repeat(np.arange(len(sizes)), spans)


def _texts(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Text of each place in the line with one separator before every text."""
    return np.searchsorted(bounds[1:] + np.arange(1, len(bounds)), places, side="left")


@dataclass
class SpanModel:
    """What scoring needs of a trained model: each n-gram's share in the difference of
    the two classes' logits, and the curve from the worst span to the document."""

    shares: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def span_logits(self, spans: np.ndarray, buckets: np.ndarray, number: int) -> np.ndarray:
        total = np.bincount(spans, weights=self.shares[buckets], minlength=number)
        return total / np.maximum(np.bincount(spans, minlength=number), 1) + self.bias

    def worst(self, texts: pa.Array) -> np.ndarray:
        """Highest span logit of each text; a text without words has the logit of an empty span."""
        parts = [np.zeros(0)]
        for _, data, bounds in text_slices(texts, lower=True):
            spans, buckets, text = _ngrams(data, bounds)
            worst = np.full(len(bounds) - 1, min(self.bias, 0.0))
            seen, start = np.unique(text, return_index=True)
            if len(seen):
                worst[seen] = np.maximum.reduceat(self.span_logits(spans, buckets, len(text)), start)
            parts.append(worst)
        return np.concatenate(parts)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.shift, -30, 30)))


@dataclass
class _Spans:
    """Training spans: n-gram buckets of each, one after another."""

    buckets: np.ndarray
    first: np.ndarray
    doc: np.ndarray

    def take(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.first[chosen + 1] - self.first[chosen]
        starts = np.cumsum(sizes) - sizes
        return self.buckets[np.repeat(self.first[chosen] - starts, sizes) + np.arange(sizes.sum())], sizes


def _training_spans(texts: pa.ChunkedArray) -> _Spans:
    buckets, sizes, docs = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, data, bounds in text_slices(texts, lower=True):
        spans, grams, text = _ngrams(data, bounds)
        order = np.argsort(spans.astype(np.uint32), kind="stable")
        buckets.append(grams[order])
        sizes.append(np.bincount(spans, minlength=len(text)))
        docs.append(row + text)
    return _Spans(np.concatenate(buckets), np.concatenate(([0], np.cumsum(np.concatenate(sizes)))), np.concatenate(docs))


def _fit(spans: _Spans, chosen: np.ndarray, toxic: np.ndarray, steps: int, rng: np.random.Generator) -> SpanModel:
    """Trains vectors and softmax together on the chosen spans; both classes weigh the same."""
    size = 1 << BUCKET_BITS
    vectors = rng.normal(0, 0.1, (DIMENSIONS, size)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias, seen = np.zeros(2), [np.full_like(vectors, 1e-8), np.full_like(softmax, 1e-8), np.full(2, 1e-8)]
    weight = np.where(toxic, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    for _ in range(-(-steps * _SPANS_PER_STEP // max(len(chosen), 1))):
        order = rng.permutation(len(chosen))
        for step in range(0, len(order), _SPANS_PER_STEP):
            own = order[step : step + _SPANS_PER_STEP]
            buckets, sizes = spans.take(chosen[own])
            span = np.repeat(np.arange(len(own)), sizes)
            mean = np.stack([np.bincount(span, weights=v[buckets], minlength=len(own)) for v in vectors], axis=1)
            mean /= np.maximum(sizes, 1)[:, None]
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.stack([~toxic[own], toxic[own]], axis=1)) * weight[own, None] / len(own)
            back = (error @ softmax.T) / np.maximum(sizes, 1)[:, None]
            slopes = (
                np.stack([np.bincount(buckets, weights=back[span, k], minlength=size) for k in range(DIMENSIONS)]),
                mean.T @ error, error.sum(axis=0),
            )
            for value, slope, squares, rate in zip((vectors, softmax, bias), slopes, seen, (0.5, 0.1, 0.1), strict=True):
                squares += slope**2
                value -= rate * slope / np.sqrt(squares)
    lean = softmax[:, 1] - softmax[:, 0]
    return SpanModel((lean @ vectors).astype(np.float32), float(bias[1] - bias[0]))


def _curve(worst: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of the logistic curve from worst logits to labels where ``share``
    of all documents is toxic, by Newton's method with steps that only lower the loss."""
    centre, spread = worst.mean(), worst.std() + 1e-6
    x = np.stack([(worst - centre) / spread, np.ones_like(worst)], axis=1)
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    loss = lambda f: (weight * np.logaddexp(0, np.where(toxic, -1, 1) * (x @ f))).sum() + 0.5 * (f**2).sum()
    fit, now = np.zeros(2), np.inf
    while loss(fit) < now - 1e-6:
        now = loss(fit)
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (toxic - chance)) - fit
        step = np.linalg.solve((x * (weight * chance * (1 - chance))[:, None]).T @ x + np.eye(2), slope)
        while loss(fit + step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        fit = fit + step
    slope = max(float(fit[0]) / spread, 0.0)
    return slope, float(fit[1]) - slope * centre


def train(texts: pa.ChunkedArray, toxic: np.ndarray, share: float | None = None, seed: int = 11) -> SpanModel:
    """Trains on labelled texts; ``share`` of such texts is toxic in the corpus (default: as here). With one class only, every text gets that class's share, smoothed."""
    if not len(toxic) or toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return SpanModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    rng, spans = np.random.default_rng(seed), _training_spans(texts)
    label = toxic[spans.doc]
    bad, clean = np.flatnonzero(label), np.flatnonzero(~label)
    # Two first models, each judging the half of the documents that it has not seen: a
    # span counts as likely only by what it shares with other documents.
    sizes, logits = np.diff(spans.first), np.zeros(len(spans.doc))
    half = rng.integers(0, 2, len(toxic))[spans.doc] == 1
    chosen = np.concatenate((bad, rng.permutation(clean)[: max(len(bad), 1000)]))
    for own in (half, ~half):
        seen = chosen[own[chosen]]
        first = _fit(spans, seen, label[seen], FIRST_STEPS, rng)
        found = np.add.reduceat(np.append(first.shares[spans.buckets], 0), spans.first[:-1]) / np.maximum(sizes, 1)
        logits[~own] = found[~own] + first.bias
    # Spans likelier than nearly all clean ones carry a toxic document's label.
    likely = bad[logits[bad] > np.quantile(logits[clean], 0.998)]
    many = 5 * max(len(likely), 1000)
    hard = clean[np.argsort(-logits[clean], kind="stable")[:many]]
    chosen = np.concatenate((likely, hard, rng.permutation(clean)[:many]))
    model = _fit(spans, chosen, np.arange(len(chosen)) < len(likely), SECOND_STEPS, rng) if len(likely) else first
    model.slope, model.shift = _curve(model.worst(texts), toxic, share or toxic.mean())
    return model


def _held_out():
    """Documents whose labels no training sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> tuple[pa.Table, float | None]:
    """(doc_id, text, toxic) of up to ``most`` documents of each class, chosen by hash,
    and the share of toxic ones among all labels that may be learnt from. A document
    with several labels is toxic if one says so."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~_held_out()).groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("_toxic")
    )
    chosen = known.where("_toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).unionByName(
        known.where("not _toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows.select("doc_id", "text", F.col("_toxic").alias("toxic")).toArrow().sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ), known.agg(F.avg(F.col("_toxic").cast("int"))).first()[0]


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_held_out``, ``_score`` (0 to 1) and ``_toxic`` (score of at least 0.7).

    Trains on at most TRAINING_ROWS labelled documents of each class whose id is not
    held out, and scores every whole text by its words alone. Null, empty and
    wordless texts score as texts without any likely span. Other columns pass through,
    except that the three new ones replace columns of the same name.
    """
    docs = docs.drop("_score")
    rows, share = training_rows(docs, labels)
    model = train(rows["text"], rows["toxic"].to_numpy().astype(bool), share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("_score", pa.array(model.score(batch["text"]), pa.float64()))

    schema = docs.withColumn("_score", F.lit(0.0)).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(frees_memory(score), schema).withColumns(
        {"_held_out": _held_out(), "_toxic": F.col("_score") >= THRESHOLD}
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity_scores(documents(spark, sf_dir).select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return scored.select(
        "doc_id", F.col("_held_out").alias("held_out"), F.col("_score").alias("score"),
        F.col("_toxic").cast("int").alias("predicted"),
    )
