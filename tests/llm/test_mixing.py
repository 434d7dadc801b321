"""Mix targets, takes near them, and the splitting tree's exact totals."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsflow.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, target string"


def water_filling(sizes):
    """Targets by plain repetition: share by weight, stop at the cap, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level >= 2 * sizes[s]}
        for s in above or free:
            target[s] = 2.0 * sizes[s] if above else weight[s] * level
            left -= target[s]
        free -= above or free
    return target


def test_tree_totals_are_exact_and_shares_even():
    uses = np.array([5000, 30, 0, 1200])
    drawn = [mixing.shard_draw(uses, 13, k) for k in range(13)]
    assert (sum(n for _, n in drawn) == uses).all()
    for source in range(4):
        assert [f[source] for f, _ in drawn] == np.cumsum([0] + [n[source] for _, n in drawn])[:-1].tolist()
    assert {int(n.sum()) for _, n in drawn} <= {478, 479, 480}


@pytest.mark.parametrize("block", [mixing.BLOCK_WORDS, 300])
def test_takes_meet_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block)
    monkeypatch.setattr(mixing, "BLOCKS_PER_SHARD", 7)
    rng = random.Random(4)
    sources = ["b"] * 9 + ["a", "c", "é", None, "Z"]
    rows = [(i, " ".join(["w"] * rng.randrange(40)), rng.choice(sources), 0, "x") for i in range(900)]
    rows += [(None, None, "a", 0, "x"), (7, "w w", "a", 0, "x"), (7, "w w", "a", 0, "x"), (901, "", "empty", 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes, taken = Counter(), Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    expected = water_filling(dict(sizes))
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == len(rows)
    for r in plan:
        assert r["_source_size"] == sizes[r.source] and abs(r["_target"] - expected[r.source]) < 1e-6
        assert len(r["_uses"]) <= 2
        taken[r.source] += r["_size"] * len(r["_uses"])
    assert all(abs(taken[s] - expected[s]) <= 40 for s in sizes)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = defaultdict(int)
    for r in mixed.collect():
        got[r.source] += len(r.text.split())
    assert dict(got) == {s: n for s, n in taken.items() if n}


def test_no_documents(spark):
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
