"""Source divergence equals plain exact arithmetic, and skybands a count of all dominators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from newsflow.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, part string"


def by_plain_arithmetic(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = sorted((t for t, n in found.items() if n >= 10), key=str.encode)
        groups = {s: c for (group_lang, s), c in counts.items() if group_lang == lang}
        whole = sum(groups.values(), Counter())

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for source, own in p.items():
            pairs = [(s, sum(map(f, own, other))) for s, other in p.items() if s != source]
            terms = [(t, f(a, b)) for t, a, b in zip(kept, own, q, strict=True) if groups[source][t] and a > b]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, 10)):
                items.sort(key=lambda r: (-r[1], r[0].encode()))
                out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)}
    return out


def corpus(rng):
    words = [f"{a}{b}" for a in "abcdeéß日Z" for b in "fghijKlmno"]
    rows = []
    for i in range(700):
        source = rng.choice(["s1", "s1", "s1", "s2", "Ω", None, f"s{i % 9}"])
        picked = rng.choices(words, [1 + crc32(f"{w}{source}".encode()) % 7 for w in words], k=rng.randrange(30))
        rows.append((i, rng.choice([" ", "1", "_\n"]).join(picked), rng.choice(["en", "en", "de", None]), source, "x", 1, "y"))
    # Texts that touch: the last word of one must not join the first of the next.
    rows += [(None, "touching", "fr", f"s{i % 2}", "x", 1, "y") for i in range(20)]
    return rows + [(1, None, "en", "s1", "x", 1, "y"), (2, "", "en", "empty", "x", 1, "y"), (3, "rare", "it", "a", "x", 1, "y"), (4, "?", "it", "b", "x", 1, "y"), (5, "x" * 200_000, "it", "a", "x", 1, "y")]


@pytest.mark.parametrize("part, tile", [(divergence.PART_TERMS, divergence.TILE_SOURCES), (40, 3)])
def test_equals_plain_arithmetic(spark, monkeypatch, part, tile):
    monkeypatch.setattr(divergence, "PART_TERMS", part)
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    rows = corpus(random.Random(11))
    got = divergence.divergences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == by_plain_arithmetic(rows)


def test_skyband_keeps_what_fewer_than_k_dominate():
    rng = np.random.default_rng(2)
    n = 900
    group, whole, order = rng.integers(0, 12, n), rng.integers(0, 12, n), rng.permutation(n)
    over = (group[:, None] >= group) & (whole[:, None] <= whole) & (order[:, None] < order)
    for k in (1, 3, 10):
        assert divergence.skyband(group, whole, order, k).tolist() == np.flatnonzero(over.sum(axis=0) < k).tolist()


def test_shares_are_exact_beyond_doubles(spark):
    count, total, terms = 4_000_000_000_000_003, 9_000_000_000_000_001, 17
    row = spark.sql(f"SELECT {count}L AS c, {total}L AS t, {terms}L AS v")
    got = row.select(divergence.share(row.c, row.t, row.v)).first()[0]
    assert got == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def test_no_documents(spark):
    assert divergence.divergences(spark.createDataFrame([], SCHEMA)).count() == 0
