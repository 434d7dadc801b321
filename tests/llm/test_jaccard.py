"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from newsflow.llm import jaccard

SCHEMA = "doc_id long, text string, n long, token string"


def brute_force(rows):
    """{doc_id: (size, smallest linked doc_id)} by comparing every pair of sets."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {d: (len(s), top(d)) for d, s in sets.items()}


def groups(spark, rows):
    found = jaccard.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


@pytest.mark.parametrize("per_task", [jaccard.TOKENS_PER_TASK, 900])
def test_groups_equal_all_pairs(spark, monkeypatch, per_task):
    monkeypatch.setattr(jaccard, "TOKENS_PER_TASK", per_task)
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", per_task // 300)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(30)]
    texts = []
    for family in range(12):
        base = [word() for _ in range(rng.randint(12, 90))]
        if family % 3 == 0:
            base += passage
        for _ in range(rng.randint(1, 14)):
            near = list(base)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = word()
            texts.append(" ".join(near[rng.randrange(4) :]))
            base = near if family % 2 else base  # every other family drifts into a chain
    texts += [" ".join(passage), " ".join(passage[:-1]), "One two", "one\ttwo\n", "two one", "", " \n", None, "x" * 40_000]
    rng.shuffle(texts)
    rows = [(i * 7, t, None, "clash") for i, t in enumerate(texts)]
    assert groups(spark, rows) == brute_force(rows)


def test_no_documents(spark):
    assert groups(spark, []) == {}


def test_repeated_rows_and_null_ids(spark):
    text = "a b c d e f g"
    found = jaccard.similar_groups(spark.createDataFrame([(5, text, 0, ""), (5, text, 0, ""), (None, text, 0, "")], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == [(5, 3, 5), (5, 3, 5), (None, 3, 5)]


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g"
    rows = [(9, text, 0, "x"), (5, text.upper(), 0, "y"), (5, text.upper(), 0, "y"), (6, "", 0, ""), (7, None, 0, None),
            (None, "other words", 0, ""), (None, "more words", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows} - {rows[0]}, key=str)
