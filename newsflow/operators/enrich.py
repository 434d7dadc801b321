"""Text enrichment of current items: fold, keywords, entities and topic.

All steps are per-row Catalyst expressions: they need no shuffle and no Python worker.

The stop-word list enters as a scalar subquery. The gazetteer is compiled into the
expression; the caller can choose a join instead (:func:`with_entities`).
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from types import ModuleType

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions import text as tx
from newsflow.operators.entities_large import with_entities_large
from newsflow.sources.tables import gazetteer_entries, stop_word_array


def with_folded(df: DataFrame, cols=("title", "summary")) -> DataFrame:
    """Replace ``cols`` by their ASCII-folded text."""
    return df.withColumns({c: tx.fold(c) for c in cols})


def with_keywords(df: DataFrame, stop_words: DataFrame, text_col: str = "summary", out: str = "key_words") -> DataFrame:
    """Add ``out``: sorted distinct non-stop-word tokens of the folded ``text_col``."""
    words = tx.keyword_array(F.col(text_col), F.col("_stops"))
    return df.withColumn("_stops", stop_word_array(stop_words)).withColumn(
        out, tx.join_or(words, tx.NO_KEYWORDS)
    ).drop("_stops")


def with_keyword_array(df: DataFrame, stop_words: DataFrame, text_col: str = "summary", out: str = "kw") -> DataFrame:
    """Add ``out``: the keyword list of the folded ``text_col`` as a sorted array."""
    return df.withColumn("_stops", stop_word_array(stop_words)).withColumn(
        out, tx.keyword_array(F.col(text_col), F.col("_stops"))
    ).drop("_stops")


def entity_matcher(gazetteer: DataFrame):
    """A function Column -> Column giving the entity list of a folded text, with the
    whole gazetteer compiled into one expression."""
    rows = gazetteer_entries(gazetteer).orderBy("name").collect()
    regex = tx.gazetteer_regex([r.name for r in rows])
    labels = F.create_map(*[
        x
        for r in rows
        for x in (F.lit(r.name), F.lit(f"{r.name} ({r.entity_type})" if r.entity_type in tx.KEPT_ENTITY_TYPES else ""))
    ]) if rows else None

    def entities(folded):
        if labels is None:
            return F.lit(tx.NO_ENTITIES)
        found = F.coalesce(F.regexp_extract_all(folded, F.lit(regex), 0), F.array().cast("array<string>"))
        labelled = F.filter(F.transform(found, lambda m: F.try_element_at(labels, m)), lambda v: v != F.lit(""))
        return tx.join_or(labelled, tx.NO_ENTITIES)

    return entities


def with_entities(df: DataFrame, gazetteer: DataFrame, text_col: str = "summary",
                  out: str = "entities", method: str = "expression") -> DataFrame:
    """Add ``out``: gazetteer people, organizations and places in text order.

    ``method="expression"`` ships the gazetteer inside the plan and needs no
    shuffle; ``method="join"`` joins with it and suits gazetteers of any size.
    """
    if method == "join":
        return with_entities_large(df, gazetteer, text_col, out)
    return df.withColumn(out, entity_matcher(gazetteer)(F.col(text_col)))


Tagger = Callable[[str], list[tuple[str, str]]]
_HELD = "newsflow_tagger_in_use"


def _loaded_tagger(load: str, make_tagger: Callable[[], Tagger]) -> Tagger:
    """The tagger of ``load`` in this worker process, made at first use.

    This package travels to workers by value, so its own variables last for one task. The
    process's table of modules lasts as long as the worker."""
    held = sys.modules.setdefault(_HELD, ModuleType(_HELD))
    if getattr(held, "load", None) != load:
        held.tagger, held.load = make_tagger(), load
    return held.tagger


def with_tagged_entities(df: DataFrame, make_tagger: Callable[[], Tagger], kept_types=tx.KEPT_ENTITY_TYPES,
                         text_col: str = "summary", out: str = "entities") -> DataFrame:
    """Add ``out``: the entities that a tagger of the caller's own finds, in its order.

    A tagger takes a text and returns (name, type) pairs, of which ``kept_types`` stay.
    ``make_tagger`` builds one, for example by reading a model; it is called once in each
    worker process, however many tasks and texts the worker handles. Null and
    empty texts have no entities and are not shown to the tagger."""
    load, kept = uuid.uuid4().hex, frozenset(kept_types)
    separator, none = tx.LIST_SEPARATOR, tx.NO_ENTITIES

    @F.pandas_udf("string")
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _loaded_tagger(load, make_tagger)
        listed = lambda text: separator.join(f"{name} ({kind})" for name, kind in find(text) if kind in kept)
        for texts in batches:
            yield pd.Series([(listed(text) if text else "") or none for text in texts], dtype=object)

    return df.withColumn(out, tagged(F.col(text_col)))


def with_topic(df: DataFrame, text_col: str = "summary", out: str = "topic_id", rules=tx.TOPIC_RULES,
               default=tx.DEFAULT_TOPIC) -> DataFrame:
    """Add ``out``: the number of the first topic rule matching the lower-cased text."""
    return df.withColumn(out, tx.topic_id(F.lower(F.col(text_col)), rules, default))


ENRICHMENTS = ("key_words", "entities", "topic_id")


def enrich(items: DataFrame, stop_words: DataFrame, gazetteer: DataFrame, need=ENRICHMENTS,
           rules=tx.TOPIC_RULES, default=tx.DEFAULT_TOPIC) -> DataFrame:
    """Fold title and summary, then add the columns of ``need`` among key_words,
    entities and topic_id (reference lists are loaded only when needed)."""
    out = with_folded(items)
    if "key_words" in need:
        out = with_keywords(out, stop_words)
    if "entities" in need:
        out = with_entities(out, gazetteer)
    if "topic_id" in need:
        out = with_topic(out, rules=rules, default=default)
    return out


class Enricher:
    """:func:`enrich` with the gazetteer loaded once, for repeated use (for example
    once per micro-batch)."""

    def __init__(self, stop_words: DataFrame, gazetteer: DataFrame):
        self.stop_words = stop_words
        self.matcher = entity_matcher(gazetteer)

    def __call__(self, items: DataFrame) -> DataFrame:
        out = with_keywords(with_folded(items), self.stop_words)
        out = out.withColumn("entities", self.matcher(F.col("summary")))
        return with_topic(out)
