"""License notices in texts: an exact set-similarity join of text blocks with templates.

Blocks are overlapping runs of 64 words over the whole text, since notices are often
wrapped over several lines. A template is found where a block holds enough of its distinct words (containment). Template words are ordered by
how often the whole corpus has them. If enough of a template is in a block, one of the
template's few rarest words must be (prefix filter), the block must hold as many
template words as the match needs (length filter), and enough of them must stand from
that word on in the common order (positional filter). Only blocks that pass are
compared word by word. There the words must also stand close together. Related notices,
such as CC BY and CC BY-NC, share most words: a template is left out if a better one
accounts for all its words in the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import documents
from newsflow.llm.words import ALPHANUMERIC, LOWER, Words, split_words, word_slices

# Names of licenses whose words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices by which common licenses are granted.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "Licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)
# Least share of a template's words in a block, in percent.
CONTAINMENT_PERCENT = 90
BLOCK_WORDS = 64
# Length of the run of words that must hold them, in percent of the template's distinct words.
SPREAD_PERCENT = 150


def _hashes(text: str) -> np.ndarray:
    data = LOWER[np.frombuffer(text.encode(), dtype=np.uint8)]
    return split_words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes


_TEMPLATE_WORDS = [np.unique(_hashes(text)) for _, text in TEMPLATES]
_UNIVERSE = np.unique(np.concatenate(_TEMPLATE_WORDS))
_PHRASE_WORDS = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]


def _template_hits(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words that some template has, and their number among those."""
    at = np.minimum(np.searchsorted(_UNIVERSE, words.hashes), len(_UNIVERSE) - 1)
    places = np.flatnonzero(_UNIVERSE[at] == words.hashes)
    return places, at[places]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros(len(_UNIVERSE), dtype=np.int64)
        for _, words in word_slices(batch["text"], ALPHANUMERIC, lower=True):
            counts += np.bincount(_template_hits(words)[1], minlength=len(_UNIVERSE))
        yield pa.record_batch({"word": np.arange(len(_UNIVERSE)), "n": counts})


def template_word_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each template word by its frequency in all of ``docs``, rarest first."""
    counts = np.zeros(len(_UNIVERSE), dtype=np.int64)
    for row in docs.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    ranks = np.empty(len(counts), dtype=np.int64)
    ranks[np.lexsort((_UNIVERSE, counts))] = np.arange(len(counts))
    return ranks


def _least(size: int) -> int:
    return -(-size * CONTAINMENT_PERCENT // 100)


def _blocks(words: Words, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ranks, first, start): the sorted distinct template words of every block that has
    any, as ranks with the index of each block's first, and the block's first word."""
    places, numbers = _template_hits(words)
    start = words.first[np.searchsorted(words.first, places, side="right") - 1]
    step = BLOCK_WORDS // 2
    half = (places - start) // step
    # A word lies in the block that starts with its half and in the one before.
    blocks = np.concatenate((start + half * step, (start + (half - 1) * step)[half > 0]))
    keys = np.unique(blocks * len(ranks) + np.concatenate((ranks[numbers], ranks[numbers[half > 0]])))
    block = keys // len(ranks)
    first = np.flatnonzero(np.concatenate((np.ones(min(len(block), 1), dtype=bool), block[1:] != block[:-1])))
    return keys % len(ranks), np.append(first, len(keys)), block[first]


def _together(hashes: np.ndarray, template: np.ndarray) -> int:
    """Most distinct words of ``template`` in a run of words short enough to be its notice."""
    places = np.flatnonzero(np.isin(hashes, template))
    ends = np.searchsorted(places, places + len(template) * SPREAD_PERCENT // 100)
    return max((len(np.unique(hashes[places[i:end]])) for i, end in enumerate(ends.tolist())), default=0)


def _notices(words: Words, ranks: np.ndarray, templates: list[np.ndarray]) -> list[tuple[int, int, float]]:
    """(first word, template, containment) of every block that holds enough of a template."""
    held, first, start = _blocks(words, ranks)
    sizes, found = np.diff(first), {}
    block_of = np.repeat(np.arange(len(sizes)), sizes)
    for number, template in enumerate(templates):
        least = _least(len(template))
        prefix = np.isin(held, template[: len(template) - least + 1])
        # Words from this one on in the common order, itself included.
        enough = (first[1:][block_of] - np.arange(len(held)) >= least) & prefix
        for block in np.unique(block_of[enough]).tolist():
            if len(np.intersect1d(held[first[block] : first[block + 1]], template, assume_unique=True)) < least:
                continue
            begin = int(start[block])
            end = min(begin + BLOCK_WORDS, int(words.first[np.searchsorted(words.first, begin, side="right")]))
            overlap = _together(words.hashes[begin:end], _TEMPLATE_WORDS[number])
            if overlap >= least:
                own = frozenset(np.intersect1d(words.hashes[begin:end], _TEMPLATE_WORDS[number]).tolist())
                found.setdefault(begin, {})[number] = (own, overlap / len(template))
    # Of templates that account for the same words, the shorter one fits better.
    better = lambda a, b, held: held[a][0] > held[b][0] or held[a][0] == held[b][0] and len(templates[a]) < len(templates[b])
    return [
        (begin, n, share) for begin, held in found.items() for n, (_, share) in held.items()
        if not any(better(other, n, held) for other in held)
    ]


def _phrase_places(words: Words) -> list[tuple[int, str]]:
    found, ends = [], np.repeat(words.first[1:], words.counts)
    for phrase, label in _PHRASE_WORDS:
        at = np.flatnonzero(words.hashes == phrase[0])
        at = at[at + len(phrase) <= ends[at]]
        for k in range(1, len(phrase)):
            at = at[words.hashes[at + k] == phrase[k]]
        found += [(int(i), label) for i in at]
    return found


def license_notices(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_n_words``, ``_phrases`` (start, label) and ``_notices`` (start,
    label, containment), starts in words from 0.

    Words are runs of lower-cased letters, digits and characters beyond ASCII.
    ``_phrases`` has every place of a license's name; ``_notices`` every block of
    words that holds at least 90 % of a template's close together. Null, empty and wordless texts
    have none. Repeated rows count like others, and other columns pass through.
    """
    ranks = template_word_ranks(docs)
    templates = [np.sort(ranks[np.searchsorted(_UNIVERSE, words)]) for words in _TEMPLATE_WORDS]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, phrases, notices = [], [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for row, words in word_slices(batch["text"], ALPHANUMERIC, lower=True):
                counts.append(words.counts)
                text = lambda place: int(np.searchsorted(words.first, place, side="right")) - 1
                for place, label in _phrase_places(words):
                    own = text(place)
                    phrases[row + own].append({"start": place - int(words.first[own]), "label": label})
                for place, number, share in _notices(words, ranks, templates):
                    own = text(place)
                    notices[row + own].append(
                        {"start": place - int(words.first[own]), "label": TEMPLATES[number][0], "containment": share}
                    )
            place = pa.struct([("start", pa.int64()), ("label", pa.string())])
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names}
                | {
                    "_n_words": np.concatenate([*counts, np.zeros(0, np.int64)]),
                    "_phrases": pa.array(phrases, pa.list_(place)),
                    "_notices": pa.array(notices, pa.list_(pa.struct([*place, ("containment", pa.float64())]))),
                }
            )

    added = "_n_words long, _phrases array<struct<start:long,label:string>>, _notices array<struct<start:long,label:string,containment:double>>"
    schema = docs.sparkSession.createDataFrame([], added).schema
    for field in docs.schema:
        schema.add(field.name, field.dataType)
    return docs.mapInArrow(scan, type(schema)(schema.fields[3:] + schema.fields[:3]))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names and notices of every document; the score is the best containment,
    1 where a license is named."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return license_notices(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", F.col("_n_words").alias("n_words"), F.size("_phrases").cast("long").alias("n_base"),
        F.array_min("_phrases.start").alias("first_word"), F.array_max("_phrases.start").alias("last_word"),
        joined(F.col("_phrases.label")).alias("base_labels"),
        joined(F.concat("_phrases.label", "_notices.label")).alias("labels"),
        F.when(F.size("_phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("_notices.containment"), F.lit(0.0))).alias("score"),
    )
