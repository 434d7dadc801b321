"""Golden cases and laws of the text enrichment: fold, keywords, topic, entities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsflow.functions import text as tx
from newsflow.operators import enrich as en
from newsflow.operators.entities_large import with_entities_large

STOP = ["the", "of", "and", "a", "was", "in", "she"]


@pytest.fixture(scope="module")
def stop_words(spark):
    # A repeated word, a capitalised copy and an outer space, as dirty lists have.
    return spark.createDataFrame([(w,) for w in STOP + ["The", " of", "the"]], "word string")


@pytest.fixture(scope="module")
def gazetteer(spark):
    rows = [
        ("NASA", "ORGANIZATION"), ("ESA", "ORGANIZATION"), ("New York Times", "ORGANIZATION"),
        ("Ada Byron", "PERSON"), ("New York", "GPE"), ("Moon", "LOCATION"), ("Tirel", "GPE"),
        ("Tirel", "ORGANIZATION"), ("ESA", "ORGANIZATION"), ("", "PERSON"), (" Kalmar Bay", "GPE"),
        ("Nova  Terra", "GPE"),
    ]
    return spark.createDataFrame(rows, "name string, entity_type string")


FOLD_CASES = [
    (None, None),
    ("", ""),
    ("   ", "   "),
    ("Añó café", "Ano cafe"),
    ("it’s a—b", "its ab"),
    ("ﬁn… ½ ™", "fin... 12 TM"),
    ("Straße Ørsted", "Strae rsted"),
    ("火星 🚀", " "),
    ("no break", "no break"),
    ("µ Μ", " "),
]


@pytest.mark.parametrize("raw,folded", FOLD_CASES)
def test_fold_golden(raw, folded):
    assert tx.fold_value(raw) == folded


def test_fold_column_is_ascii_and_idempotent(spark):
    df = spark.createDataFrame([(r,) for r, _ in FOLD_CASES], "s string")
    once = df.select(tx.fold("s").alias("s"))
    twice = once.select(tx.fold("s").alias("s"))
    a = [r.s for r in once.collect()]
    assert a == [f for _, f in FOLD_CASES]
    assert a == [r.s for r in twice.collect()]
    assert all(v is None or v.isascii() for v in a)


def test_fold_column_equals_nfkd_for_every_code_point(spark):
    # Surrogates are no characters of their own.
    codes = spark.range(1, 0x110000).where("id NOT BETWEEN 55296 AND 57343")
    char = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    rows = codes.select(char.alias("c")).select("c", tx.fold(F.concat(F.lit("a"), "c", F.lit("b"), "c")).alias("folded")).toPandas()
    assert len(rows) == 0x10FFFF - 2048
    assert [c for c, folded in zip(rows.c, rows.folded, strict=True) if folded != tx.fold_value(f"a{c}b{c}")] == []


def test_enrichment_needs_no_python_worker(spark, stop_words, gazetteer):
    items = spark.createDataFrame([("Añó ½",) * 2], "title string, summary string")
    plan = en.enrich(items, stop_words, gazetteer)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


KEYWORD_CASES = [
    (None, "No keywords"),
    ("", "No keywords"),
    ("   ", "No keywords"),
    ("the of and", "No keywords"),
    ("Rocket funding, rocket FUEL!", "fuel, funding, rocket"),
    ("F-9 B1062 on_orbit 3.14", "14, b1062, on_orbit"),
    ("Black-hole imaged", "black, hole, imaged"),
    ("She said hello", "hello, said"),
    ("a b c", "No keywords"),
]


def test_keywords_golden(spark, stop_words):
    df = spark.createDataFrame([(i, "article", s) for i, (s, _) in enumerate(KEYWORD_CASES)],
                               "item_id long, kind string, summary string")
    got = {r.item_id: r.key_words for r in en.with_keywords(df, stop_words).collect()}
    assert got == {i: k for i, (_, k) in enumerate(KEYWORD_CASES)}


TOPIC_CASES = [
    (None, 8), ("", 8), ("Rocket funding, rocket FUEL!", 1), ("GPS III update", 2), ("She said hello", 3),
    ("Carbon emissions fell", 1), ("A flaw was found", 7), ("Black hole imaged", 4), ("Black-hole imaged", 8),
    ("New funding round", 5), ("UFO seen", 6), ("Quiet week", 8),
]


def test_topic_golden(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOPIC_CASES], "summary string")
    got = [r.topic_id for r in en.with_topic(df).collect()]
    assert got == [t for _, t in TOPIC_CASES]


def test_topic_rules_and_dimension_share_one_list():
    names = dict(tx.topic_rows())
    assert names[5] == "Space Industry and Economy"
    assert sorted(names) == list(range(1, 9))


ENTITY_CASES = [
    ("NASA met Ada Byron.", "NASA (ORGANIZATION), Ada Byron (PERSON)"),
    ("ESA and ESA.", "ESA (ORGANIZATION), ESA (ORGANIZATION)"),
    ("New York hosts ESA.", "New York (GPE), ESA (ORGANIZATION)"),
    ("New York Times wrote.", "New York Times (ORGANIZATION)"),
    ("Moon watch.", "No entities"),
    ("nasa in lower case.", "No entities"),
    ("NASAESA joined", "No entities"),
    ("Tirel hosts", "Tirel (GPE)"),
    ("Port. Kalmar Bay", " Kalmar Bay (GPE)"),
    ("Nova  Terra and Nova Terra", "Nova  Terra (GPE)"),
    ("", "No entities"),
    (None, "No entities"),
]


@pytest.mark.parametrize("large", [False, True])
def test_entities_golden(spark, gazetteer, large):
    df = spark.createDataFrame([(i, "blog", s) for i, (s, _) in enumerate(ENTITY_CASES)],
                               "item_id long, kind string, summary string")
    out = with_entities_large(df, gazetteer) if large else en.with_entities(df, gazetteer)
    got = {r.item_id: r.entities for r in out.collect()}
    assert got == {i: e for i, (_, e) in enumerate(ENTITY_CASES)}


def test_gazetteer_regex_prefers_longest_whole_word():
    import re

    rx = tx.gazetteer_regex(["New York", "New York Times", "NY"])
    found = re.findall(rx, "New York Times and New Yorker and NY.")
    assert found == ["New York Times", "NY"]


def test_split_and_join_are_inverse(spark):
    df = spark.createDataFrame([(["b", "a"],), ([],)], "v array<string>")
    rows = df.select(tx.split_list(tx.join_or(F.col("v"), "none"), "none").alias("v")).collect()
    assert [r.v for r in rows] == [["b", "a"], []]
