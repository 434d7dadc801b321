"""Jobs without expected-result SQL, checked against plain-Python computations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from newsflow.functions import text as tx
from newsflow.plans import analytics, checks, landing
from newsflow.plans.inputs import Inputs


@pytest.fixture(scope="module")
def facts(spark, small_dir):
    return [r.asDict() for r in Inputs(spark, small_dir).facts().collect()]


@pytest.fixture(scope="module")
def current(spark, small_dir):
    return [r.asDict() for r in Inputs(spark, small_dir).current().collect()]


@pytest.fixture(scope="module")
def stops(spark, small_dir):
    return {r.word.strip().lower() for r in Inputs(spark, small_dir).table("stop_words").collect()}


def test_tfidf_top_terms(spark, small_dir, current, stops):
    docs = {}
    for r in current:
        toks = [t for t in re.findall(tx.TOKEN_PATTERN, (tx.fold_value(r["summary"]) or "").lower()) if t not in stops]
        docs[(r["kind"], r["item_id"])] = Counter(toks)
    n = len(docs)
    df = Counter(t for c in docs.values() for t in c)
    want = {}
    for key, c in docs.items():
        scored = sorted(((tf * (math.log((1 + n) / (1 + df[t])) + 1), t) for t, tf in c.items()),
                        key=lambda x: (-x[0], x[1]))[:5]
        for rank, (score, term) in enumerate(scored, 1):
            want[key + (rank,)] = (term, score)
    got = {(r.kind, r.item_id, r.rank): (r.term, r.score) for r in analytics.tfidf_top_terms(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-9)


def test_width_violations(spark, small_dir, facts):
    want = set()
    for f in facts:
        for col, width in (("title", 1024), ("url", 255), ("key_words", 1024), ("entities", 1024)):
            if f[col] is not None and len(f[col].encode("utf-8")) > width:
                want.add((f["kind"], f["item_id"], col, len(f[col].encode("utf-8")), width))
    got = {tuple(r) for r in checks.fact_width_violations(spark, small_dir).select(
        "kind", "item_id", "column_name", "width", "max_width").collect()}
    assert got == want


def test_entity_lists_and_pairs(spark, small_dir, facts):
    pairs, monthly = Counter(), Counter()
    for f in facts:
        ents = [] if f["entities"] == tx.NO_ENTITIES else f["entities"].split(", ")
        uniq = sorted(set(ents))
        for i in range(len(uniq)):
            for j in range(i + 1, len(uniq)):
                pairs[(uniq[i], uniq[j])] += 1
        if f["published_at"] is not None:
            for e in ents:
                monthly[(f["published_at"].replace(day=1, hour=0, minute=0, second=0, microsecond=0), e)] += 1
    got = {(r.entity_a, r.entity_b): r.items for r in analytics.entity_cooccurrence(spark, small_dir).collect()}
    assert got == dict(pairs)
    by_month = defaultdict(list)
    for (m, e), c in monthly.items():
        by_month[m].append((-c, e))
    want = {(m, rank): (e, -c) for m, v in by_month.items() for rank, (c, e) in enumerate(sorted(v)[:10], 1)}
    got = {(r.month, r.rank): (r.entity, r.mentions) for r in analytics.entity_monthly_top(spark, small_dir).collect()}
    assert got == want


def test_site_name_variants(spark, small_dir, current):
    dim = {r.name for r in Inputs(spark, small_dir).site_dim.collect() if r.name is not None}
    canon = defaultdict(list)
    for name in dim:
        canon[name.strip().lower()].append(name)
    counts = Counter(r["news_site"] for r in current if r["news_site"] is not None and r["news_site"] not in dim)
    want = {s: (min(canon[s.strip().lower()]), n) for s, n in counts.items() if s.strip().lower() in canon}
    got = {r.news_site: (r.canonical, r["items"]) for r in checks.site_name_variants(spark, small_dir).collect()}
    assert got == want


def test_rule_word_audit(spark, small_dir, current):
    want = defaultdict(lambda: [0, 0])
    for r in current:
        low = (tx.fold_value(r["summary"]) or "").lower()
        for rid, _, pats in tx.TOPIC_RULES:
            if any(p in low for p in pats):
                whole = any(re.search(rf"(?<![a-z0-9_]){re.escape(p)}(?![a-z0-9_])", low) for p in pats)
                want[rid][0] += 1
                want[rid][1] += 0 if whole else 1
                break
    got = {r.topic_id: [r["items"], r.in_word_only] for r in analytics.topic_rule_word_audit(spark, small_dir).collect()}
    assert got == dict(want)


def test_lag_quantiles_within_bounds(spark, small_dir):
    items = [r.asDict() for r in Inputs(spark, small_dir).feed_items.collect()]
    start = min(r["fetched_at"] for r in items)
    first = {}
    for r in sorted(items, key=lambda r: (r["fetched_at"], r["run_id"], r["page_no"])):
        first.setdefault((r["kind"], r["item_id"]), r)
    lags = defaultdict(list)
    for (kind, _), r in first.items():
        if r["published_at"] is not None and r["published_at"] >= start:
            lags[kind].append((r["fetched_at"] - r["published_at"]).total_seconds())
    for row in landing.publication_lag_quantiles(spark, small_dir).collect():
        xs = sorted(lags[row.kind])
        for q, v in ((0.5, row.lag_p50), (0.9, row.lag_p90), (0.99, row.lag_p99)):
            lo = xs[max(0, math.ceil((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, math.ceil((q + 0.01) * len(xs)) - 1)]
            assert lo <= v <= hi or math.isclose(v, xs[math.ceil(q * len(xs)) - 1], rel_tol=0.05)


def test_approx_distinct_keywords_within_five_percent(spark, small_dir, facts):
    exact = defaultdict(set)
    for f in facts:
        if f["published_at"] is not None and f["key_words"] != tx.NO_KEYWORDS:
            m = f["published_at"].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
            exact[(f["kind"], m)].update(f["key_words"].split(", "))
    for r in analytics.approx_distinct_keywords_monthly(spark, small_dir).collect():
        n = len(exact[(r.kind, r.month)])
        assert abs(r.distinct_keywords - n) <= 0.05 * n
