"""License notices, quality measures and fingerprints against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from newsflow.llm import fingerprints, licenses, quality

SCHEMA = "doc_id long, text string, label string, n int"
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_license_names_and_notices(spark):
    long_line = " ".join(f"w{i} license version 2 0 licensed under the" for i in range(400))
    texts = [
        "Released under the MIT License.", "mit-license MIT\nLicense é mit", "Licensed under CC BY-NC 4.0.\nmore", None, "", "?!",
        "apache license version", f"{long_line} apache {long_line}", f"{long_line} Licensed under the Apache License, Version 2.0.",
        "GNU General Public License mit license general public", "mit", "license",
    ]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] * 2
    found = licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and all(r["label"] == "x" and r["n"] == 1 for r in found)
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r.text))
        expected = sorted(
            (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert r["_n_words"] == len(words)
        assert sorted((p.start, p.label) for p in r["_phrases"]) == expected
        # Every block that holds enough of a template close together, compared without filters.
        blocks = set()
        for start in range(0, len(words), 32):
            block, held = words[start : start + 64], {}
            for label, template in licenses.TEMPLATES:
                need = frozenset(re.findall(r"[a-z0-9]+", template.lower()))
                most = max(len(need & set(block[i : i + len(need) * 3 // 2])) for i in range(len(block)))
                if 100 * most >= 90 * len(need):
                    held[need] = (need & set(block), label)
            blocks |= {
                (start, label) for need, (own, label) in held.items()
                if not any(own < held[o][0] or own == held[o][0] and len(o) < len(need) for o in held)
            }
        assert {(n.start, n.label) for n in r["_notices"]} == blocks
    assert licenses.license_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrapped_license_notices(spark):
    bsd = """# Copyright (c) The Authors. All rights reserved.
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
    before = "word " * 45  # a notice may begin anywhere in a block
    rows = [(i, t, "x", 1) for i, t in enumerate([bsd, mit, before + bsd, f"{before}\n{mit}"])]
    found = licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: {n.label for n in r["_notices"]} for r in found} == {0: {"bsd"}, 1: {"mit"}, 2: {"bsd"}, 3: {"mit"}}


def test_related_licenses_and_scattered_words(spark):
    notices = {
        "Licensed under CC BY 4.0": {"cc-by"}, "Licensed under CC BY-NC 4.0.": {"cc-by-nc"}, "licensed under CC BY-SA 4.0": {"cc-by-sa"},
        "Licensed under a Creative Commons Attribution 4.0 International License.": {"cc-by"},
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": {"cc-by-nc"},
        "Licensed under a Creative Commons\n// Attribution-ShareAlike 4.0 International License.": {"cc-by-sa"},
        "licensed by the state, and under a cc of 4 cars. 0 left": set(),
        "Licensed under the terms of the Apache License, Version 2.0": {"apache"},
    }
    rows = [(i, text, "x", 1) for i, text in enumerate(notices)]
    found = {r.text: {n.label for n in r["_notices"]} for r in licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == notices


def test_quality_counts(spark):
    rng = random.Random(8)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(900))
    noise = "".join(rng.choices("".join(map(chr, range(33, 1000))), k=6000))
    texts = [prose, prose[:300], "spam spam eggs\n" * 300, noise, None, "", "\n\n", "a b\na b\n a b\n\n\na b", "é#é * $x\n" * 3,
             " ".join(["one two three four five six seven eight nine"] * 2), "x " * 100_000, f"{prose}\n{'buy now ' * 4000}"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in quality.quality_measures(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        assert [found[doc_id][name] for name in ("_n_words", "_word_chars", "_n_symbols", "_n_dup_lines", "_n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
        ]
    assert [found[i]["_in_band"] for i in (0, 1, 2, 3, 4, 5, 11)] == [True, True, False, False, True, True, False]
    assert quality.quality_measures(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_estimate_and_merge():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in rng.integers(0, 10**6, 30_000)]
    short, whole, rest = fingerprints.sketches(pa.array([" ".join(words[:4000]), " ".join(words), " ".join(words[3996:])]))
    assert fingerprints.containment(short, whole) == 1.0
    assert abs(fingerprints.containment(whole, short) - 4 / 30) < 0.03
    assert (fingerprints.merged(short, rest) == whole).all()


def test_short_texts_have_telling_sketches():
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10**6)}"
    texts = [" ".join(word() for _ in range(1 + i % 12)) for i in range(600)]
    sketches = fingerprints.sketches(pa.array(texts))
    assert len({s.tobytes() for s in sketches}) == len(set(texts)) and all(map(len, sketches))
    for a, b in zip(sketches[:-1], sketches[1:], strict=True):
        both = fingerprints.merged(a, b)
        assert len(both) and (both == fingerprints.merged(b, a)).all() and (fingerprints.merged(both, a) == both).all()
    # Texts of 40 words whose last 10 were replaced, against their exact similarity.
    for _ in range(200):
        own = [word() for _ in range(50)]
        pair = own[:40], own[:30] + own[40:]
        exact = [{tuple(p[i : i + 5]) for i in range(36)} for p in pair]
        found = fingerprints.likeness(*fingerprints.sketches(pa.array([" ".join(p) for p in pair])))
        assert abs(found - len(exact[0] & exact[1]) / len(exact[0] | exact[1])) < 0.15


def test_next_documents_and_edits(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(90))) for _ in range(60)]
    texts += ["", None, "ñandú é", texts[4], "long " * 50_000]
    ids = rng.sample(range(-50, 10_000), len(texts))
    rows = [(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)]
    ordered = sorted((i, t or "") for i, t, *_ in rows)
    for ranges in (1, 7, 200):
        found = {r.doc_id: r for r in fingerprints.compared_with_next(spark.createDataFrame(rows, SCHEMA), ranges).collect()}
        assert len(found) == len(rows)
        for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            r = found[doc_id]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert r.near_next == 1.0 if text == after else 0 <= r.near_next <= 1
    same = [r.fingerprint for i, t, *_ in rows if t == texts[4] for r in [found[i]]]
    assert len(set(same)) == 1
    odd = [(None, "a b", "", 1), (None, "a", "", 1), (3, "c", "", 1), (3, "c", "", 1)]
    got = fingerprints.compared_with_next(spark.createDataFrame(odd, SCHEMA), 3).collect()
    assert sorted(str(r.doc_id) for r in got) == ["3", "3", "None", "None"]
    assert fingerprints.compared_with_next(spark.createDataFrame([], SCHEMA)).count() == 0
