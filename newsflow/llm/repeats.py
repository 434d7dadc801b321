"""Removal of passages that stand in several documents.

A passage counts from 50 words on. The repeats come from suffix trees, split so
that each part fits into one task: a document's suffixes are dealt out by a word
sequence near their start, the one of ten words with the smallest hash among those
that the suffix's first 50 words hold. Equal beginnings choose the same sequence,
and neighbouring suffixes mostly do too, so they travel as one short stretch of
words. Sequences that stand in one document only are left out beforehand. Where a
sequence stands in too many documents for one task, its suffixes are dealt out by
a longer prefix, all 50 words; such a group is one deep node already.

In each part the subtrees grow level by level: the nodes at depth 1, 2, 4 ... 50
are the groups of suffixes with as many words in common. Those with two or more
suffixes at the last level are the deep internal nodes. All of a node's suffixes
but those of its smallest document are repeats; overlapping ones merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import documents, stored
from newsflow.llm.words import Words, run_hashes, word_slices
from newsflow.llm.workers import frees_memory

PASSAGE_WORDS = 50
ANCHOR_WORDS = 10
# Documents that may share a sequence before its suffixes go by their longer prefix.
DOCUMENTS_PER_SUBTREE = 2_000
# Stretches of words that one task gets.
STRETCHES_PER_TASK = 20_000

_REACH = PASSAGE_WORDS - ANCHOR_WORDS + 1  # sequences that start and end within a passage
_LAST = 2**63 - 1  # stands for a null doc_id
_KEY = ["_doc_key", "_text_key"]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each passage start: its text, its word in the text, and the least hash among its sequences."""
    sequences, first = words.windows(ANCHOR_WORDS)
    least = sliding_min(sequences, _REACH)
    counts = np.maximum(words.counts - PASSAGE_WORDS + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, place, least[first[text] + place]


@frees_memory
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, anchors, sizes = [], [], [], []
        for _, words in word_slices(batch["text"]):
            text, _, least = _anchors(words)
            order = np.lexsort((least, text))
            text, least = text[order], least[order]
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (least[1:] != least[:-1])
            counts.append(words.counts)
            keys.append(run_hashes(words.hashes, words.first[:-1], words.first[1:]))
            anchors.append(least[new])
            sizes.append(np.bincount(text[new], minlength=len(words.counts)))
        joined = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)]).astype(kind)
        offsets = np.concatenate(([0], np.cumsum(joined(sizes, np.int64)))).astype(np.int32)
        yield pa.record_batch(
            {
                "_doc_key": batch["_doc_key"],
                "_text_key": batch["_text_key"],
                "n_words": joined(counts, np.int64),
                "words_key": joined(keys, np.uint64).view(np.int64),
                "anchors": pa.ListArray.from_arrays(offsets, joined(anchors, np.uint64).view(np.int64)),
            }
        )


def _marked(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return np.unique(batch[name].flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def _within(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


@frees_memory
def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes that share a sequence, each run as the 32-bit word hashes that its passages cover."""
    for batch in batches:
        marked = _marked(batch, "anchors")
        for row, words in word_slices(batch["text"]):
            text, place, least = _anchors(words)
            start = np.ones(len(text), dtype=bool)
            start[1:] = (text[1:] != text[:-1]) | (least[1:] != least[:-1])
            start = np.flatnonzero(start)
            count = np.diff(np.append(start, len(text)))
            kept = _within(least[start], marked)
            start, count = start[kept], count[kept]
            sizes = count + PASSAGE_WORDS - 1
            ends = np.cumsum(sizes)
            at = np.repeat(words.first[text[start]] + place[start] - (ends - sizes), sizes) + np.arange(sizes.sum())
            codes = words.hashes[at].astype(np.uint32)
            offsets = np.concatenate(([0], 4 * ends)).astype(np.int32)
            take = pa.array(row + text[start])
            yield pa.record_batch(
                {
                    "_doc_key": batch["_doc_key"].take(take),
                    "_text_key": batch["_text_key"].take(take),
                    "anchor": least[start].view(np.int64),
                    "start": place[start],
                    "words": pa.Array.from_buffers(
                        pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
                    ),
                }
            )


@frees_memory
def _deep_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes whose sequence is too frequent for one task, with the hash of all their 50 first words."""
    for batch in batches:
        marked = _marked(batch, "frequent")
        for row, words in word_slices(batch["text"]):
            text, place, least = _anchors(words)
            kept = _within(least, marked)
            take = pa.array(row + text[kept])
            prefixes, _ = words.windows(PASSAGE_WORDS)
            yield pa.record_batch(
                {
                    "_doc_key": batch["_doc_key"].take(take),
                    "_text_key": batch["_text_key"].take(take),
                    "prefix": prefixes[kept].view(np.int64),
                    "start": place[kept],
                }
            )


_SPAN = "_doc_key long, _text_key long, start long, length long"


def _named(*parts: np.ndarray) -> np.ndarray:
    """Numbers for the distinct combinations of the parts' values."""
    name = np.unique(parts[0], return_inverse=True)[1].astype(np.uint64)
    for part in parts[1:]:
        name = np.unique((name << np.uint64(32)) | part, return_inverse=True)[1].astype(np.uint64)
    return name


def deep_nodes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of the node at depth 50 of each suffix in ``starts``; all of them have that many words."""
    names, depth = _named(codes), 1
    while depth < PASSAGE_WORDS:
        step = min(depth, PASSAGE_WORDS - depth)
        longer = np.zeros_like(names)
        longer[: len(names) - step] = _named(names[:-step], names[step:])
        names, depth = longer, depth + step
    return _named(names[starts])


def _subtrees(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    codes = np.frombuffer(b"".join(table["words"].to_pylist()), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(w) // 4 for w in table["words"].to_pylist()], dtype=np.int64)
    counts = sizes - PASSAGE_WORDS + 1
    stretch = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    nodes = deep_nodes(codes, (np.cumsum(sizes) - sizes)[stretch] + within)
    docs = table["_doc_key"].to_numpy()[stretch]
    least = np.full(int(nodes.max()) + 1, _LAST, dtype=np.int64)
    np.minimum.at(least, nodes, docs)
    repeated = docs > least[nodes]
    stretch, within = stretch[repeated], within[repeated]
    first = np.ones(len(stretch), dtype=bool)
    first[1:] = (stretch[1:] != stretch[:-1]) | (within[1:] != within[:-1] + 1)
    first = np.flatnonzero(first)
    take = stretch[first]
    return pa.table(
        {
            "_doc_key": table["_doc_key"].to_numpy()[take],
            "_text_key": table["_text_key"].to_numpy()[take],
            "start": table["start"].to_numpy()[take] + within[first],
            "length": np.diff(np.append(first, len(stretch))) + PASSAGE_WORDS - 1,
        }
    )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"_doc_key": F.coalesce("doc_id", F.lit(_LAST)), "_text_key": F.xxhash64("text")})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (start, length in words) of each text of ``_keyed`` documents that a
    document with a smaller doc_id has too; spans may overlap."""
    described = stored(
        docs.select(*_KEY, "text").mapInArrow(
            _describe, "_doc_key long, _text_key long, n_words long, words_key long, anchors array<long>"
        ),
        "passage-anchors",
    ).where(F.col("n_words") >= PASSAGE_WORDS)
    # Of equal texts only those of the smallest document stay; the others are repeats as a whole.
    first = described.groupBy("words_key").agg(F.min("_doc_key").alias("_first"))
    judged = described.join(first, "words_key")
    copies = judged.where("_doc_key > _first").select(*_KEY, F.lit(0).cast("long").alias("start"), F.col("n_words").alias("length"))
    held = judged.where("_doc_key = _first").select(*_KEY, F.explode("anchors").alias("anchor"))
    shared = stored(
        held.groupBy("anchor").agg(F.min("_doc_key").alias("_min"), F.max("_doc_key").alias("_max"), F.count("*").alias("held"))
        .where("_min < _max").select("anchor", "held"),
        "shared-anchors",
    )
    few = F.col("held") <= DOCUMENTS_PER_SUBTREE
    marked = held.join(shared, "anchor").groupBy(*_KEY).agg(
        F.collect_list(F.when(few, F.col("anchor"))).alias("anchors"),
        F.collect_list(F.when(~few, F.col("anchor"))).alias("frequent"),
    )
    texts = docs.join(marked, _KEY)
    stretches = shared.where(few).agg(F.sum("held")).first()[0] or 0
    parts = max(1, -(-stretches // STRETCHES_PER_TASK))
    spans = (
        texts.select(*_KEY, "text", "anchors")
        .mapInArrow(_stretches, "_doc_key long, _text_key long, anchor long, start long, words binary")
        .groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInArrow(_subtrees, _SPAN)
    )
    suffixes = texts.where(F.size("frequent") > 0).select(*_KEY, "text", "frequent").mapInArrow(
        _deep_suffixes, "_doc_key long, _text_key long, prefix long, start long"
    )
    nodes = suffixes.groupBy("prefix").agg(F.min("_doc_key").alias("_first"))
    deep = suffixes.join(nodes, "prefix").where("_doc_key > _first").select(
        *_KEY, "start", F.lit(PASSAGE_WORDS).cast("long").alias("length")
    )
    return copies.unionByName(spans).unionByName(deep)


@frees_memory
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        spans = batch["_spans"].to_pylist()
        for row, words in word_slices(batch["text"]):
            for i, count in enumerate(words.counts.tolist()):
                own = spans[row + i] or []
                change = np.zeros(count + 1, dtype=np.int64)
                np.add.at(change, [s["start"] for s in own], 1)
                np.add.at(change, [s["start"] + s["length"] for s in own], -1)
                kept = np.cumsum(change[:-1]) == 0
                totals.append(count)
                removed.append(count - int(kept.sum()))
                if kept.all():
                    texts.append(batch["text"][row + i].as_py())
                    continue
                edges = np.diff(np.concatenate(([0], kept, [0])))
                starts = words.starts[words.first[i] + np.flatnonzero(edges == 1)]
                ends = words.ends[words.first[i] + np.flatnonzero(edges == -1) - 1]
                texts.append(b" ".join(words.data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)).decode())
        columns = {name: batch[name] for name in batch.schema.names if name != "_spans"}
        yield pa.record_batch(
            columns
            | {
                "text": pa.array(texts, pa.string()),
                "_n_words": pa.array(totals, pa.int64()),
                "_n_removed": pa.array(removed, pa.int64()),
            }
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that a document with a smaller doc_id has too.

    A passage is a run of 50 or more words, parted at ASCII white space and
    otherwise compared as they stand. What stays of a text keeps its own spacing;
    a space joins the pieces around a removed one. Adds ``_n_words`` and
    ``_n_removed``, the words before and removed. Null texts stay null and count no
    words. Repeats within one document, or between rows of the same doc_id, stay.
    A null doc_id counts as larger than all others. Other columns pass through.
    """
    keyed = _keyed(docs)
    spans = repeated_spans(keyed).groupBy(*_KEY).agg(
        F.collect_list(F.struct("start", "length")).alias("_spans")
    )
    joined = keyed.join(spans, _KEY, "left").drop(*_KEY)
    schema = joined.drop("_spans").withColumns(
        {"_n_words": F.lit(0).cast("long"), "_n_removed": F.lit(0).cast("long")}
    ).schema
    for field in schema:
        field.nullable = True
    return joined.mapInArrow(_cut, schema)


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document, and the hash of what stays, joined by single spaces."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
