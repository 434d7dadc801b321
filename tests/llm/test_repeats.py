"""Removed passages against a direct comparison of all 50-word windows."""

from __future__ import annotations

import random
import re

import pytest

from newsflow.llm import repeats

SCHEMA = "doc_id long, text string, start int, _first string"


def brute_force(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    first = {}
    for (doc_id, *_), w in zip(rows, words, strict=True):
        for i in range(len(w) - 49):
            key = tuple(w[i : i + 50])
            first[key] = min(first.get(key, doc_id), doc_id)
    result = {}
    for (doc_id, *_), w in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(w) - 49):
            if first[tuple(w[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        result[doc_id] = (len(w), len(gone), [x for i, x in enumerate(w) if i not in gone])
    return result


def removal(spark, rows):
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all(r["start"] == 1 and r["_first"] == "x" for r in found)
    return {r.doc_id: (r["_n_words"], r["_n_removed"], (r.text or "").split()) for r in found}


@pytest.mark.parametrize("per_subtree", [repeats.DOCUMENTS_PER_SUBTREE, 3])
def test_removal_equals_all_windows(spark, monkeypatch, per_subtree):
    monkeypatch.setattr(repeats, "DOCUMENTS_PER_SUBTREE", per_subtree)
    monkeypatch.setattr(repeats, "STRETCHES_PER_TASK", 20)
    rng = random.Random(3)
    some = lambda n, of=5000: [f"É{rng.randrange(of)}" for _ in range(n)]
    passages = [some(n) for n in (49, 50, 51, 64, 130, 400)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += some(rng.randint(0, 70)) if rng.random() < 0.5 else rng.choice(passages)
        texts.append(" ".join(parts))
    texts += [texts[3], texts[3] + " end", "a " * 300, "a " * 170, "b a\n" * 90, "", None, " ", " ".join(some(30_000))]
    rng.shuffle(texts)
    rows = [(3 * i, t, 1, "x") for i, t in enumerate(texts)]
    assert removal(spark, rows) == brute_force(rows)


def test_spacing_repeated_rows_and_null_ids(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"one\n\ntwo {passage}", 1, "x"), (1, f"one\n\ntwo {passage}", 1, "x"), (None, f"p\nq {passage}\tr\ns", 1, "x")]
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text, r["_n_removed"]) for r in found) == sorted([(rows[0][1], 0), (rows[0][1], 0), ("p\nq r\ns", 60)])
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
