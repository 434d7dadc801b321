"""Near-duplicate items by keyword-set Jaccard similarity, and stories as the
connected groups of the near-duplicate graph.

The similarity join is exact and needs no all-pairs comparison. Identical
keyword sets are first collapsed into one set (so syndicated copies cost one
set, not a group of pairs). Two sets with Jaccard >= t differ in few words. If the
vocabulary is cut into enough parts, they differ in at most one word in some part. With
that part cut into quarters, they agree on three of them, and share a hash of the words
there. Candidates are found with an equi-join on these hashes. Each row carries a sketch
of its set, which tells in the join itself how far two sets are apart at least, so that
only pairs that may reach the threshold are kept; those are verified exactly. Member
pairs are expanded only for the output, which the result itself defines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.session import checkpoint_root, scratch_dir

ITEM_KEY = ("kind", "item_id")
# Rows of one join key that meet in one task; more are dealt to several blocks.
BLOCK_ROWS = 2_000
# Join keys are counted in so many groups; a group's count is the most that one of its keys can have.
KEY_GROUPS = 1 << 20


def _ceil_frac(n, num: int, den: int):
    """ceil(n * num / den) in integer arithmetic."""
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("int")


def _dealt(rows: DataFrame, row_id: str, blocks) -> DataFrame:
    """``rows`` with ``_block``, one of the ``blocks`` of the row's join key."""
    return rows.withColumn("_block", F.pmod(F.xxhash64(row_id), blocks))


def _repeated(rows: DataFrame, blocks) -> DataFrame:
    """``rows`` once for each of the ``blocks`` of the row's join key, so that each meets all dealt rows once."""
    return rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))


def _blocks_of(rows: DataFrame, keys) -> DataFrame:
    """``rows`` with ``_blocks``: how many blocks their key takes. Few keys need more than one."""
    large = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks")).where("_blocks > 1")
    return rows.join(large, list(keys), "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1).cast("bigint")))


def keyword_sets(items: DataFrame, keywords_col: str = "kw", min_size: int = 5) -> tuple[DataFrame, DataFrame]:
    """(members, sets): members (kind, item_id, set_id) and one row per distinct
    keyword set (set_id, kw, n). ``set_id`` is the SHA-256 of the set's text."""
    spark, folder = items.sparkSession, scratch_dir(items.sparkSession, "keyword_sets")
    # Exploding an array of one keeps the keywords from being found again for every use.
    kept = items.select(*ITEM_KEY, F.explode(F.array(F.array_distinct(keywords_col))).alias("kw")).where(F.size("kw") >= min_size)
    kept = kept.withColumn("kw", F.array_sort("kw"))
    kept.withColumn("set_id", F.unhex(F.sha2(F.array_join("kw", "\u0001"), 256))).write.parquet(f"{folder}/items")
    with_sets = spark.read.parquet(f"{folder}/items")
    # As one string a set takes less room in the shuffle.
    distinct = with_sets.select("set_id", F.array_join("kw", "\u0001").alias("_text")).groupBy("set_id").agg(F.first("_text").alias("_text"))
    distinct.select("set_id", F.split("_text", "\u0001").alias("kw")).write.parquet(f"{folder}/sets")
    return with_sets.select(*ITEM_KEY, "set_id"), spark.read.parquet(f"{folder}/sets").withColumn("n", F.size("kw"))


def _steps() -> np.ndarray:
    """Into how many parts vocabularies are cut: few different numbers, so that most sets need one only."""
    steps = [1]
    while steps[-1] < 1 << 31:
        steps.append(max(steps[-1] + 1, steps[-1] * 4 // 3))
    return np.array(steps)


# Sets that need more parts have long sketches too, as 64 bits don't tell large sets apart.
SHORT_SKETCH_PARTS = 6
LONG_SKETCH = [f"long_{i}" for i in range(4)]
KEY_ROWS = ", ".join(f"{c} long" for c in ("key", "sketch", "n", *LONG_SKETCH))


def _sketched(sets: DataFrame) -> DataFrame:
    """``sets`` with ``_hashes`` of their words, and a ``sketch`` of 64 bits, of which each word turns
    one. Sets whose sketches differ in d bits differ in at least d words."""
    hashed = sets.where("n > 0").withColumn("_hashes", F.transform("kw", lambda word: F.xxhash64(word)))
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(h, 58).cast("int"))
    return hashed.withColumn("sketch", F.aggregate("_hashes", F.lit(0).cast("bigint"), lambda bits, h: bits.bitwiseXOR(bit(h))))


WIDE_SKETCH = [f"wide_{i}" for i in range(8)]


def _wide_sketch() -> list:
    """A sketch of 512 bits as eight columns, which tells sets apart that 64 bits don't."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(h, 52).bitwiseAND(F.lit(63)).cast("int"))
    own = lambda i: F.filter("_hashes", lambda h: F.shiftrightunsigned(h, 49).bitwiseAND(F.lit(7)) == i)
    return [F.aggregate(own(i), F.lit(0).cast("bigint"), lambda bits, h: bits.bitwiseXOR(bit(h))).alias(c) for i, c in enumerate(WIDE_SKETCH)]


def _part_keys(num: int, den: int):
    """A function from batches (sketch, _hashes) to rows of ``KEY_ROWS``, four for each part of each set.

    Sets of s words together differ in at most s * (den - num) / (den + num) of them. With
    more parts than half as many, they differ in at most one word in one of the parts."""
    steps = _steps()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketch, lists = batch.column(0).to_numpy(), batch.column(1)
            n, words = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(n) - n
            row, bit = np.repeat(np.arange(len(n)), n), np.uint64(1) << (words >> np.uint64(52) & np.uint64(63))
            quarter = words >> np.uint64(40) & np.uint64(3)
            long = [np.bitwise_xor.reduceat(np.where(words >> np.uint64(50) & np.uint64(3) == i, bit, np.uint64(0)), starts) for i in range(4)]
            # Sizes of the smallest and the largest set that a set may be similar to.
            at, last = (np.searchsorted(steps, (n + other) * (den - num) // (2 * (den + num)) + 1) for other in (-(-n * num // den), n * den // num))
            while (at <= last).any():
                parts = np.where(at <= last, steps[at], 0)
                first, used = np.cumsum(parts) - parts, (at <= last)[row]
                w, r = words[used], row[used]
                part = (first[r] + (w % parts[r].astype(np.uint64)).astype(np.int64)) * 4
                sums = np.zeros(parts.sum() * 4, np.uint64)
                np.add.at(sums, part + quarter[used].astype(np.int64), w)
                sums = sums.reshape(-1, 4)
                owner = np.repeat(np.arange(len(n)), parts)
                number = (np.arange(len(owner)) - first[owner])[:, None] * 4 + np.arange(4)
                salt = (parts[owner][:, None] << 32) + number
                key = (sums.sum(1, dtype=np.uint64)[:, None] - sums) * np.uint64(0x9E3779B97F4A7C15) + salt.astype(np.uint64)
                owner = np.repeat(owner, 4)
                short = parts[owner] <= SHORT_SKETCH_PARTS
                columns = [key.ravel(), sketch[owner], n[owner], *(np.where(short, np.uint64(0), x[owner]) for x in long)]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["key", "sketch", "n", *LONG_SKETCH])
                at = at + 1

    return keys


def similar_set_pairs(sets: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs (set_a < set_b) of distinct sets with Jaccard >= num/den, exactly.

    For each part of the vocabulary a set has four keys, each from its words in three
    quarters of the part."""
    sketched = _sketched(sets)
    keyed = sketched.select("sketch", "_hashes").mapInArrow(_part_keys(num, den), KEY_ROWS)
    return _verify(_near(keyed, sketched, num, den), sets, num, den)


def _near(keyed: DataFrame, sketched: DataFrame, num: int, den: int) -> DataFrame:
    """Candidates (set_a < set_b): sets that share a key in ``keyed`` (rows of ``KEY_ROWS``), and
    whose sizes and sketches allow a Jaccard similarity of num/den. Rows of a frequent key
    are dealt to several blocks, and every two blocks meet."""
    group = F.pmod("key", F.lit(KEY_GROUPS))
    large = keyed.groupBy(group.alias("_group")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks")).where("_blocks > 1")
    keyed = keyed.withColumn("_group", group).join(F.broadcast(large), "_group", "left")
    blocks = F.coalesce("_blocks", F.lit(1).cast("bigint"))
    own, other = F.pmod(F.xxhash64("sketch"), blocks), F.col("_other")
    dealt = keyed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))).select(
        F.xxhash64("key", F.least(own, other), F.greatest(own, other)).alias("key"), "sketch", "n", *LONG_SKETCH
    )
    # Both sides are the same rows, which are shuffled once. The hint keeps them from being
    # broadcast: their files are much smaller than they are.
    a, b = (dealt.toDF("key", *(f"{c}_{side}" for c in dealt.columns[1:])) for side in "ab")
    apart = lambda c: F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b")))
    near = lambda bits: bits * F.lit(num + den) <= (F.col("n_a") + F.col("n_b")) * F.lit(den - num)
    met = (
        a.hint("merge").join(b, "key")
        .where((F.col("sketch_a") < F.col("sketch_b")) & near(apart("sketch")) & near(reduce(add, map(apart, LONG_SKETCH))))
        .where(F.least("n_a", "n_b") * F.lit(den) >= F.greatest("n_a", "n_b") * F.lit(num))
        .select("sketch_a", "sketch_b")
        .distinct()
    )
    # Different sets can have the same sketch.
    ids = sketched.select("sketch", "set_id", "n", *_wide_sketch())
    same = ids.groupBy("sketch").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    met = met.unionByName(same.select(F.col("sketch").alias("sketch_a"), F.col("sketch").alias("sketch_b")))
    x, y = (ids.toDF(*(f"{c}_{side}" for c in ids.columns)) for side in "ab")
    named = met.join(x, "sketch_a").join(y, "sketch_b")
    # Most pairs that only seem similar end here, before their words are fetched.
    return named.where((F.col("sketch_a") != F.col("sketch_b")) | (F.col("set_id_a") < F.col("set_id_b"))).where(
        near(reduce(add, map(apart, WIDE_SKETCH)))
    ).select(F.least("set_id_a", "set_id_b").alias("set_a"), F.greatest("set_id_a", "set_id_b").alias("set_b"))


def _ordered_pair(ka, ia, kb, ib, jac):
    a_first = (ka < kb) | ((ka == kb) & (ia < ib))
    return [
        F.when(a_first, ka).otherwise(kb).alias("kind_a"),
        F.when(a_first, ia).otherwise(ib).alias("item_id_a"),
        F.when(a_first, kb).otherwise(ka).alias("kind_b"),
        F.when(a_first, ib).otherwise(ia).alias("item_id_b"),
        jac.alias("jaccard"),
    ]


def near_duplicate_pairs(members: DataFrame, set_pairs: DataFrame) -> DataFrame:
    """Item pairs of similar sets, plus pairs of items with the identical set. Members
    of a large set are dealt to several blocks, so no task writes all pairs of a group."""
    members = _blocks_of(members, ["set_id"])
    ma = members.select(F.col("kind").alias("ka"), F.col("item_id").alias("ia"), F.col("set_id").alias("set_a"), "_blocks")
    mb = members.select(F.col("kind").alias("kb"), F.col("item_id").alias("ib"), F.col("set_id").alias("set_b"), "_blocks")
    across = set_pairs.join(ma.drop("_blocks"), "set_a").join(mb.drop("_blocks"), "set_b").select(
        *_ordered_pair(F.col("ka"), F.col("ia"), F.col("kb"), F.col("ib"), F.col("jaccard"))
    )
    same = (
        _dealt(ma, "ia", F.col("_blocks")).drop("_blocks")
        .join(_repeated(mb.withColumnRenamed("set_b", "set_a"), F.col("_blocks")).drop("_blocks"), ["set_a", "_block"])
        .where((F.col("ka") < F.col("kb")) | ((F.col("ka") == F.col("kb")) & (F.col("ia") < F.col("ib"))))
        .select(F.col("ka").alias("kind_a"), F.col("ia").alias("item_id_a"), F.col("kb").alias("kind_b"),
                F.col("ib").alias("item_id_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(same)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (src, dst),
    the component being its smallest node id.

    Alternates two steps until the edges stay as they are: every node's larger
    neighbours are hung onto its smallest one, then its smaller neighbours are.
    Both keep the components and turn each into a star around its smallest
    node; chains shrink by a factor each time, so their length hardly matters.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct().checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    # Each edge once, from its larger node to its smaller.
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.min("dst").alias("_min")).select("src", F.least("src", "_min").alias("_min"))
        links = both.where("dst > src").join(nearest, "src").select(F.col("dst").alias("src"), F.col("_min").alias("dst"))
        nearest = links.groupBy("src").agg(F.min("dst").alias("_min"))
        links = (
            links.join(nearest, "src").where("dst <> _min").select(F.col("dst").alias("src"), F.col("_min").alias("dst"))
            .unionByName(nearest.withColumnRenamed("_min", "dst")).distinct().checkpoint()
        )
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
    return nodes.join(links.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def story_groups(members: DataFrame, set_pairs: DataFrame) -> DataFrame:
    """Stories: connected groups of items (at least two) over similar or
    identical keyword sets, named by their smallest (kind, item_id)."""
    comps = connected_components(set_pairs.select(F.col("set_a").alias("src"), F.col("set_b").alias("dst")))
    placed = members.join(comps.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    stats = placed.groupBy("component").agg(
        F.min(F.struct(*ITEM_KEY)).alias("_first"), F.count(F.lit(1)).alias("story_size")
    ).where(F.col("story_size") >= 2)
    return placed.join(stats, "component").select(
        *ITEM_KEY,
        F.col("_first.kind").alias("story_kind"),
        F.col("_first.item_id").alias("story_item_id"),
        "story_size",
    )


def lsh_set_pairs(sets: DataFrame, bands: int = 20, rows: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs of distinct sets with Jaccard >= num/den, found by MinHash banding.

    Each set gets ``bands * rows`` min-hashes, as built-in expressions; sets agreeing
    on every hash of some band become candidates through an equi-join on (band, band
    hash), large bands dealt to several blocks, and every candidate is verified exactly. A pair of similarity s is found with probability
    1 - (1 - s**rows)**bands: 0.9996 at 0.8 with the defaults. Output pairs
    always meet the threshold exactly; recall is probabilistic.
    """
    minhash = F.transform(
        F.sequence(F.lit(1), F.lit(bands * rows)), lambda k: F.array_min(F.transform("kw", lambda t: F.xxhash64(t, k)))
    )
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.struct(j.alias("band"), F.xxhash64(F.slice("_mh", j * rows + 1, rows)).alias("bh")),
    )
    keyed = sets.select("set_id", minhash.alias("_mh")).select("set_id", F.explode(band_keys).alias("_b")).select(
        "set_id", "_b.band", "_b.bh"
    )
    # Three readers follow; hashing is the costly part.
    checkpoint_root(sets.sparkSession)
    keyed = _blocks_of(keyed.checkpoint(), ["band", "bh"])
    a = _dealt(keyed, "set_id", F.col("_blocks")).drop("_blocks").withColumnRenamed("set_id", "set_a")
    b = _repeated(keyed, F.col("_blocks")).drop("_blocks").withColumnRenamed("set_id", "set_b")
    cand = a.join(b, ["band", "bh", "_block"]).where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    return _verify(cand, sets, num, den)


def _verify(cand: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    # As one string a set takes less room in the shuffle.
    text = F.array_join("kw", "\u0001")
    ta = sets.select(F.col("set_id").alias("set_a"), text.alias("text_a"))
    tb = sets.select(F.col("set_id").alias("set_b"), text.alias("text_b"))
    a, b = F.split("text_a", "\u0001"), F.split("text_b", "\u0001")
    # Exploding an array of one keeps the words from being compared again for every use.
    sizes = F.struct(F.size(F.array_intersect(a, b)).alias("i"), (F.size(a) + F.size(b)).alias("both"))
    i, union = F.col("_s.i"), F.col("_s.both") - F.col("_s.i")
    return (
        cand.join(ta, "set_a").join(tb, "set_b")
        .select("set_a", "set_b", F.explode(F.array(sizes)).alias("_s"))
        .where(i * F.lit(den) >= union * F.lit(num))
        .select("set_a", "set_b", (i / union).alias("jaccard"))
    )
