"""Exact near-duplicate pairs and story components against brute force."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from newsflow.operators import similarity as sim


def _brute(sets):
    out = {}
    for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2):
        i, u = len(x & y), len(x | y)
        if 5 * i >= 4 * u:
            out[(a, b)] = i / u
    return out


def test_pairs_and_stories_match_brute_force(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(40)]
    sets = {}
    for i in range(120):
        base = rng.sample(vocab, rng.randint(5, 12))
        sets[("article", i)] = set(base)
        if i % 4 == 0:
            near = set(base)
            near.discard(next(iter(near)))
            near.add(rng.choice(vocab))
            sets[("blog", i)] = near
        if i % 10 == 0:
            sets[("report", i)] = set(base)
    # Sets below five keywords never count.
    sets[("report", 999)] = {"w1", "w2", "w3"}
    rows = [(k, i, sorted(v)) for (k, i), v in sets.items()]
    df = spark.createDataFrame(rows, "kind string, item_id long, kw array<string>")
    members, uniq = sim.keyword_sets(df)
    pairs = sim.similar_set_pairs(uniq)
    got = {((r.kind_a, r.item_id_a), (r.kind_b, r.item_id_b)): r.jaccard
           for r in sim.near_duplicate_pairs(members, pairs).collect()}
    want = _brute({k: v for k, v in sets.items() if len(v) >= 5})
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)

    stories = {(r.kind, r.item_id): (r.story_kind, r.story_item_id, r.story_size)
               for r in sim.story_groups(members, pairs).collect()}
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in want:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in sets:
        if len(sets[k]) >= 5:
            groups.setdefault(find(k), []).append(k)
    expected = {m: (min(g)[0], min(g)[1], len(g)) for g in groups.values() if len(g) > 1 for m in g}
    assert stories == expected


def test_components_do_not_depend_on_edge_order(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (3, 7)]
    a = spark.createDataFrame(edges, "src long, dst long")
    b = spark.createDataFrame([(d, s) for s, d in reversed(edges)], "src long, dst long")
    ca = {r.node: r.component for r in sim.connected_components(a).collect()}
    cb = {r.node: r.component for r in sim.connected_components(b).collect()}
    assert ca == cb == {1: 1, 2: 1, 3: 1, 7: 1, 4: 4, 5: 4, 6: 6}


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(400).selectExpr("id AS src", "id + 1 AS dst")
    got = sim.connected_components(chain).collect()
    assert len(got) == 401 and {r.component for r in got} == {0}


def test_minhash_pairs_are_exact_and_recall_high(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(60)]
    sets = {}
    for i in range(150):
        base = set(rng.sample(vocab, rng.randint(8, 15)))
        sets[("article", i)] = base
        if i % 3 == 0:
            near = set(base)
            near.discard(sorted(near)[0])
            sets[("blog", i)] = near
    rows = [(k, i, sorted(v)) for (k, i), v in sets.items()]
    members, uniq = sim.keyword_sets(spark.createDataFrame(rows, "kind string, item_id long, kw array<string>"))
    got = {((r.kind_a, r.item_id_a), (r.kind_b, r.item_id_b)): r.jaccard
           for r in sim.near_duplicate_pairs(members, sim.lsh_set_pairs(uniq)).collect()}
    want = _brute(sets)
    assert set(got) <= set(want)
    assert len(got) >= 0.95 * len(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_frequent_tokens_and_large_groups_are_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(sim, "BLOCK_ROWS", 10)
    rng = random.Random(5)
    # Every set holds the same word, and 60 items share one set.
    sets = {("article", i): {"common", *rng.sample([f"w{k}" for k in range(30)], rng.randint(5, 8))} for i in range(120)}
    sets |= {("blog", i): {"common", "a", "b", "c", "d", "e"} for i in range(60)}
    rows = [(k, i, sorted(v)) for (k, i), v in sets.items()]
    members, uniq = sim.keyword_sets(spark.createDataFrame(rows, "kind string, item_id long, kw array<string>"))
    want = set(_brute(sets))
    for pairs in (sim.similar_set_pairs(uniq), sim.lsh_set_pairs(uniq)):
        listed = [((r.kind_a, r.item_id_a), (r.kind_b, r.item_id_b)) for r in sim.near_duplicate_pairs(members, pairs).collect()]
        assert len(listed) == len(set(listed)) and set(listed) <= want and len(listed) >= 0.99 * len(want)
    assert sim._blocks_of(members, ["set_id"]).agg({"_blocks": "max"}).first()[0] == 6


def test_sets_of_a_small_vocabulary_share_few_keys(spark):
    """Unrelated sets over few words, which all have frequent words in common, are hardly ever compared."""
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    sets = {}
    for i in range(500):
        base = rng.sample(vocab, rng.choice([8, 20, 45, 90, 150]))
        sets[("article", i)] = set(base)
        if i % 5 == 0:
            changed = rng.randrange(len(base) // 8 + 1)
            sets[("blog", i)] = set(base[changed:]) | set(rng.sample(vocab, rng.randrange(len(base) // 9 + 1)))
    rows = [(k, i, sorted(v)) for (k, i), v in sets.items()]
    members, uniq = sim.keyword_sets(spark.createDataFrame(rows, "kind string, item_id long, kw array<string>"))
    got = sim.near_duplicate_pairs(members, sim.similar_set_pairs(uniq)).collect()
    assert {((r.kind_a, r.item_id_a), (r.kind_b, r.item_id_b)) for r in got} == set(_brute(sets))
    keys = sim._sketched(uniq).select("sketch", "_hashes").mapInArrow(sim._part_keys(4, 5), sim.KEY_ROWS)
    met = keys.groupBy("key").count().selectExpr("sum(count * (count - 1) / 2) AS pairs").first().pairs
    assert met < 0.05 * len(sets) ** 2 / 2


def test_sets_that_only_seem_similar_are_dropped_before_their_words_are_compared(spark):
    rng = random.Random(5)
    rows = [(str(i).encode(), rng.sample([f"w{j}" for j in range(400)], 40)) for i in range(500)]
    sets = spark.createDataFrame(rows, "set_id binary, kw array<string>").withColumn("n", F.size("kw"))
    sketched = sim._sketched(sets)
    # All sets share one key, so every two of them meet.
    none = [F.lit(0).cast("bigint").alias(c) for c in sim.LONG_SKETCH]
    keyed = sketched.select(F.lit(1).cast("bigint").alias("key"), "sketch", F.col("n").cast("bigint").alias("n"), *none)
    assert sim._near(keyed, sketched, 4, 5).count() == 0
