"""Whole jobs over documents tables without any text, and the preparation pipeline over small ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from newsflow.llm import copies, divergence, fingerprints, jaccard, licenses, mixing, packing, quality, repeats, toxicity
from newsflow.llm.tables import stored

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
ONE_ROW_EACH = (
    copies.exact_copies, fingerprints.document_fingerprints, jaccard.near_duplicate_groups, licenses.document_licenses,
    mixing.source_mix, packing.packed_sequences, quality.document_quality, repeats.passage_removal, toxicity.document_toxicity,
)


def folder_of(spark, path, documents, labels=()):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def wordless(spark, tmp_path_factory):
    rows = [(1, None, "en", "a", 0), (2, "", None, "a", 0), (3, "", "en", None, None), (4, None, None, None, None)]
    return folder_of(spark, tmp_path_factory.mktemp("wordless"), rows)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return folder_of(spark, tmp_path_factory.mktemp("none"), [])


@pytest.mark.parametrize("job", ONE_ROW_EACH)
def test_tables_without_text(spark, wordless, no_rows, job):
    assert sorted(r.doc_id for r in job(spark, wordless).collect()) == [1, 2, 3, 4]
    assert job(spark, no_rows).count() == 0


def test_divergence_without_text(spark, wordless, no_rows):
    got = {tuple(r) for r in divergence.source_divergence(spark, wordless).collect()}
    assert got == {("en", "a", "pair", "", 0, 1), ("en", "", "pair", "a", 0, 1), ("", "a", "pair", "", 0, 1), ("", "", "pair", "a", 0, 1)}
    assert divergence.source_divergence(spark, no_rows).count() == 0


def test_quality_columns_equal_plain_counts(spark, tmp_path):
    rng = random.Random(8)
    texts = ["\n".join(" ".join(rng.choices(["a#", "é", "word", "<b>", "日本"], k=rng.randrange(6))) for _ in range(rng.randrange(12))) for _ in range(120)]
    folder = folder_of(spark, tmp_path, [(i, t, "en", "a", None) for i, t in enumerate([*texts, None, "x " * 40])])
    for r in quality.document_quality(spark, folder).collect():
        text = ([*texts, None, "x " * 40])[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_pipeline_on_small_and_empty_tables(spark, tmp_path, no_rows):
    """Texts and labels are made up."""
    rng = random.Random(5)
    words = [a + b for a in ("an", "be", "cor", "da", "el", "fin") for b in ("gu", "ha", "is", "ju", "ka", "lo", "mer")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(70)
    texts = [prose(rng.randrange(30, 90)) for _ in range(120)]
    texts[7] = texts[3]
    texts[11], texts[12] = f"{prose(20)} {shared}", f"{prose(300)} {shared}"
    texts += [f"{prose(25)} you blockhead nincompoop" for _ in range(60)]
    labels = [(i, 1, int(i >= 120)) for i in range(180)]
    docs = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    folder = folder_of(spark, tmp_path, docs, labels)
    table, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        table = stored(stage(spark, table, folder), name)
        assert table.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        seen[name] = {r.doc_id: r.text for r in table.collect()}
    assert {i for i in range(120)} <= set(seen["toxicity"]) and len(seen["toxicity"]) < 150
    assert set(seen["toxicity"]) - set(seen["near_duplicates"]) == {7}
    assert seen["repeated_passages"][11] == texts[11]
    assert shared not in seen["repeated_passages"][12] and set(seen["repeated_passages"]) == set(seen["near_duplicates"])
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} <= set(seen["near_duplicates"])
    assert corpus_pipeline.run(spark, no_rows).count() == 0
