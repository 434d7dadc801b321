"""Groups of documents whose word shingles overlap: an exact n-gram Jaccard join.

Documents with equal shingle sets count as one set from the start. Tokens
(shingle hashes) are ordered by how many sets hold them, so that two similar
sets share a token near the start of both; a set whose rare part is held by no
other set has no partner and leaves early.

The sets that share such a token form an index list. Each list has a few leaders, and
all its sets are compared with them, which mostly settles the groups. Between a
leader's group and the list's other sets, answers then follow from the leader's: what
a set has in common with the leader bounds what it can have in common with any third
one. Sets for which that leaves a link possible are compared with the group, block by
block, until the first link. Sets outside
that group are joined within position blocks: a token's place in a set limits how
large a partner can be, so the join visits only the list's blocks of such sizes. No
list is expanded into all its pairs, and links end up as groups, not as pairs of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import documents, stored
from newsflow.llm.words import distinct_in_runs, run_hashes, word_slices
from newsflow.llm.workers import frees_memory
from newsflow.operators.similarity import connected_components

SHINGLE_WORDS = 5
# Least Jaccard similarity of a link, in percent.
LINK_PERCENT = 75
# A token held by this share of all set entries is sent to every task instead of
# being exchanged; there can be no more than 1 / COMMON_SHARE of them.
COMMON_SHARE = 1e-5
# Tokens that one task counts at a time.
TOKENS_PER_TASK = 2_000_000
# Sets of each side that one task compares with each other at a time.
SETS_PER_BLOCK = 1_000
# Each turns the order of set keys another way, so its smallest set is another leader.
_MASKS = [0, *np.random.default_rng(7).integers(0, 2**62, size=15).tolist()]

_COMMON = np.int32(2**31 - 1)  # frequency that stands for a common token's


def _sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(tokens, first, keys) of successive texts: each text's sorted set and the set's hash."""
    for _, words in word_slices(texts, lower=True):
        tokens, first = distinct_in_runs(*words.shingles(SHINGLE_WORDS))
        yield tokens, first, run_hashes(tokens, first[:-1], first[1:])


def _repeated(tokens: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that occur at least ``least`` times and at least twice, and how often."""
    values, counts = np.unique(tokens, return_counts=True)
    often = counts >= max(2, least)
    return values[often], counts[often]


@frees_memory
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, distinct = [], [], {}
        for tokens, first, own in _sets(batch["text"]):
            sizes.append(np.diff(first))
            keys.append(own)
            distinct.update((k, tokens[a:b]) for k, a, b in zip(own.tolist(), first[:-1], first[1:], strict=True))
        everything = np.concatenate([*distinct.values(), np.zeros(0, np.uint64)])
        values, counts = _repeated(everything, COMMON_SHARE * len(everything))
        offsets = np.full(len(batch) + 1, len(values), dtype=np.int32)
        offsets[:1] = 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": np.concatenate([*sizes, np.zeros(0, np.int64)]),
                "set_key": np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64),
                "token": pa.ListArray.from_arrays(offsets, values.view(np.int64)),
                "n": pa.ListArray.from_arrays(offsets, counts),
            }
        )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key) of each document, and in ``token``/``n`` the
    tokens that many sets of one batch share, on the batch's first row."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _describe, "doc_id long, text_key long, n_shingles long, set_key long, token array<long>, n array<long>"
    )


def _common_tokens(sets: DataFrame) -> np.ndarray:
    """Sorted tokens held by a share of at least COMMON_SHARE of all set entries: at most 1 / COMMON_SHARE."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    rows = (
        sets.select(F.explode(F.arrays_zip("token", "n")).alias("t"))
        .groupBy("t.token").agg(F.sum("t.n").alias("n"))
        .where(F.col("n") >= F.lit(COMMON_SHARE * total))
        .select("token").toPandas()
    )
    return np.sort(rows["token"].to_numpy(dtype=np.int64).view(np.uint64))


def _dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns' values for each number in ``part``."""
    order = np.argsort(part.astype(np.uint32), kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    columns = [c[order] for c in columns]
    ends = np.append(starts, len(part))[1:]
    for number, start, end in zip(numbers.tolist(), starts, ends, strict=True):
        yield number, [c[start:end] for c in columns]


_PACKED = "part int, keys binary, repeats binary, tokens binary, frequencies binary"


def _pack(part: np.ndarray, keys: np.ndarray, tokens: np.ndarray, frequencies: np.ndarray) -> pa.RecordBatch:
    """One row per part with its (key, token, frequency) entries; a key is written once per run."""
    rows = []
    for number, (k, t, f) in _dealt(part, keys, tokens, frequencies):
        starts = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1])))
        repeats = np.diff(np.append(starts, len(k))).astype(np.uint32)
        rows.append((number, k[starts].tobytes(), repeats.tobytes(), t.tobytes(), f.tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 5
    return pa.record_batch(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
        names=["part", "keys", "repeats", "tokens", "frequencies"],
    )


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)
    keys = np.repeat(read("keys", np.uint64), read("repeats", np.uint32))
    return keys, read("tokens", np.uint64), read("frequencies", np.int32)


def _entries(parts: int, common: np.ndarray):
    """Deals out each distinct set's entries by token. Entries with frequency 0 are
    still to be counted; one with frequency -1 holds the set's size."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for tokens, first, own in _sets(batch["text"]):
                new = np.zeros(len(own), dtype=bool)
                for i, k in enumerate(own.tolist()):
                    if first[i + 1] > first[i] and k not in seen:
                        new[i] = True
                        seen.add(k)
                if len(seen) > 1_000_000:
                    seen.clear()  # copies that are sent again are told apart later
                sizes = np.diff(first)
                chosen = np.repeat(new, sizes)
                tokens, keys = tokens[chosen], np.repeat(own[new], sizes[new])
                found = np.zeros(len(tokens), dtype=bool)
                if len(common):
                    found = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
                keys = np.concatenate((keys, own[new]))
                tokens = np.concatenate((tokens, sizes[new].astype(np.uint64)))
                frequencies = np.concatenate((np.where(found, _COMMON, 0), np.full(new.sum(), -1))).astype(np.int32)
                # What needs no counting goes by its set, so that a common token meets no single task.
                part = np.where(frequencies == 0, tokens % np.uint64(parts), keys % np.uint64(parts))
                yield _pack(part.astype(np.int64), keys, tokens, frequencies)

    return emit


def _count(parts: int):
    """Counts the sets that hold each token and sends on the tokens of two or more."""

    def count(table: pa.Table) -> pa.Table:
        keys, tokens, frequencies = _unpack(table)
        known = frequencies != 0
        k, t = keys[~known], tokens[~known]
        order = np.lexsort((k, t))
        k, t = k[order], t[order]
        new = np.ones(len(k), dtype=bool)
        new[1:] = (t[1:] != t[:-1]) | (k[1:] != k[:-1])
        k, t = k[new], t[new]
        starts = np.flatnonzero(np.concatenate((np.ones(min(len(t), 1), dtype=bool), t[1:] != t[:-1])))
        runs = np.diff(np.append(starts, len(t)))
        f = np.repeat(runs, runs).astype(np.int32)
        keys = np.concatenate((keys[known], k[f > 1]))
        tokens = np.concatenate((tokens[known], t[f > 1]))
        frequencies = np.concatenate((frequencies[known], f[f > 1]))
        part = mixed_part(keys, parts)
        order = np.argsort(keys, kind="stable")
        return pa.Table.from_batches([_pack(part[order], keys[order], tokens[order], frequencies[order])])

    return count


def mixed_part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)


def _rare_prefixes(table: pa.Table) -> pa.Table:
    """Sets that may have a partner: size, number of tokens held by no other set, and
    the others from rare to common."""
    keys, tokens, frequencies = _unpack(table)
    order = np.lexsort((tokens, frequencies, keys))
    keys, tokens, frequencies = keys[order], tokens[order], frequencies[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (tokens[1:] != tokens[:-1]) | (frequencies[1:] != frequencies[:-1])
    keys, tokens, frequencies = keys[new], tokens[new], frequencies[new]
    starts = np.flatnonzero(frequencies == -1)  # each set's first entry
    sizes = tokens[starts].astype(np.int64)
    shared = np.diff(np.append(starts, len(keys))) - 1
    alone = sizes - shared
    kept = alone < sizes - least_overlap(sizes) + 1
    values = tokens[(frequencies != -1) & np.repeat(kept, shared + 1)]
    offsets = np.concatenate(([0], np.cumsum(shared[kept]))).astype(np.int32)
    return pa.table(
        {
            "set_key": keys[starts][kept].view(np.int64),
            "n": sizes[kept],
            "alone": alone[kept],
            "tokens": pa.ListArray.from_arrays(offsets, values.view(np.int64)),
        }
    )


def least_overlap(size):
    """Fewest tokens that a set of this size shares with any partner, in integers."""
    return (size * LINK_PERCENT + 99) // 100


def linkable_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_key, n, alone, tokens) of every distinct set that may be linked with another."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, -(-total // TOKENS_PER_TASK))
    entries = docs.select("text").mapInArrow(frees_memory(_entries(parts, _common_tokens(sets))), _PACKED)
    counted = entries.groupBy("part").applyInArrow(_count(parts), _PACKED)
    return counted.groupBy("part").applyInArrow(
        _rare_prefixes, "set_key long, n long, alone long, tokens array<long>"
    )


def _linked(overlap, n_a, n_b):
    return overlap * 100 >= (n_a + n_b - overlap) * LINK_PERCENT


def _least(n):
    """least_overlap of a column."""
    return F.ceil(n * F.lit(LINK_PERCENT) / F.lit(100))


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """pairs (a, b, first) of set keys with n_a, n_b and the number of tokens in common."""
    side = lambda x: sets.select(F.col("set_key").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"t_{x}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "first", "n_a", "n_b", F.size(F.array_intersect("t_a", "t_b")).cast("long").alias("overlap"))
    )


def _leaders(lists: DataFrame) -> DataFrame:
    """(token, leaders): sets of each list that all others are compared with, one more
    each time the list's length doubles. Lists that share many sets choose the same."""
    least = [(F.min(F.col("set_key").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m))) for m in _MASKS]
    many = F.least(F.floor(F.log2(F.count("*"))), F.lit(len(_MASKS))).cast("int")
    return lists.groupBy("token").agg(many.alias("many"), F.array(*least).alias("leaders")).where("many > 0").select(
        "token", F.slice("leaders", F.lit(1), F.col("many")).alias("leaders")
    )


def _first_links(table: pa.Table) -> pa.Table:
    """One link from each outside set of the table to any inside one, if there is one.
    The inside sets are one group already, so more would not change the groups."""
    table = table.combine_chunks()
    inside = table["inside"].to_numpy(zero_copy_only=False)
    keys, sizes, tokens = table["b"].to_numpy(), table["n"].to_numpy(), table["tokens"].to_numpy(zero_copy_only=False)
    own = np.flatnonzero(inside)
    links: list[tuple[int, int]] = []
    if len(own) and not inside.all():
        index = np.concatenate(tokens[own])
        holder = np.repeat(np.arange(len(own)), [len(t) for t in tokens[own]])
        order = np.argsort(index, kind="stable")
        index, holder = index[order], holder[order]
        for x in np.flatnonzero(~inside).tolist():
            first = np.searchsorted(index, tokens[x], side="left")
            count = np.searchsorted(index, tokens[x], side="right") - first
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            overlap = np.bincount(holder[at], minlength=len(own))
            found = np.flatnonzero(_linked(overlap, sizes[x], sizes[own]))
            if len(found):
                links.append((int(keys[x]), int(keys[own[found[0]]])))
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _joined_sets(links: DataFrame) -> DataFrame:
    """(node, component): the smallest set within two links, so sets with the same one
    are surely in one group. It saves comparisons within groups; the final groups do not rest on it."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    near = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(near.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("least").alias("component"))


def _outside_links(known: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) from the first leaders' groups to other sets compared with them,
    found in blocks of sets; sets that the leader's answers rule out are left out."""
    member = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}"))
    # What a set holds beyond the leader is all that it can share with a third set beyond the leader's share.
    answers = stored(
        known.where("first").join(member("a"), "a", "left").join(member("b"), "b", "left")
        .select(
            "a", "b", "overlap", F.col("n_b").alias("n"), (F.col("n_b") - F.col("overlap")).alias("beyond"),
            (F.coalesce("group_a", "a") == F.coalesce("group_b", "b")).alias("inside"),
        ),
        "leader-answers",
    )
    inside, outside = answers.where("inside"), answers.where("NOT inside")
    widest = inside.groupBy("a").agg(F.max("beyond").alias("widest"), F.count("*").alias("n_inside"))
    near = outside.join(widest, "a").where(F.col("overlap") + F.col("widest") >= _least(F.col("n"))).select(
        "a", "b", "inside", "n_inside"
    )
    blocks = lambda n: F.ceil(F.col(n) / F.lit(SETS_PER_BLOCK)).cast("int")
    own = lambda n: F.pmod(F.xxhash64("b"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    sizes = near.groupBy("a").agg(F.count("*").alias("n_near"), F.first("n_inside").alias("n_inside"))
    x = near.join(sizes.select("a", "n_near"), "a").select("a", "b", "inside", own("n_near").alias("x"), every("n_inside").alias("y"))
    y = inside.join(sizes, "a").select("a", "b", "inside", every("n_near").alias("x"), own("n_inside").alias("y"))
    return (
        x.unionByName(y).join(sets.select(F.col("set_key").alias("b"), "n", "tokens"), "b")
        .groupBy("a", "x", "y").applyInArrow(_first_links, "a long, b long")
    )


def _block(n):
    """Number of the block for sets of about this size; partners lie in the same or a near one."""
    return F.floor(F.log(n.cast("double")) / F.lit(np.log(100 / LINK_PERCENT)) + F.lit(1e-9)).cast("int")


def _block_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups within a list whose sizes and positions allow a
    link. With ``left``
    tokens of a set from here on, its larger partner has at most
    left * (100 + p) / p - n tokens, p being the least percentage."""
    left = F.col("n") - F.col("place")
    most = F.floor(left * F.lit(100 + LINK_PERCENT) / F.lit(LINK_PERCENT)) - F.col("n")
    small = lists.where(most >= F.col("n")).select(
        "token", F.col("set_key").alias("x"), F.col("n").alias("n_x"), F.col("group").alias("g_x"), most.alias("most"),
        F.explode(F.sequence(_block(F.col("n")), _block(most))).alias("block"),
    )
    large = lists.select(
        "token", F.col("set_key").alias("y"), F.col("n").alias("n_y"), F.col("group").alias("g_y"), _block(F.col("n")).alias("block")
    )
    ordered = (F.col("n_x") < F.col("n_y")) | ((F.col("n_x") == F.col("n_y")) & (F.col("x") < F.col("y")))
    return (
        small.join(large, ["token", "block"]).where(ordered & (F.col("n_y") <= F.col("most")) & (F.col("g_x") != F.col("g_y")))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )


def set_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets into the right groups."""
    prefix = (F.col("n") - _least(F.col("n")) + 1 - F.col("alone")).cast("int")
    lists = sets.select(
        "set_key", "n", "alone", F.posexplode(F.slice("tokens", F.lit(1), prefix)).alias("i", "token")
    ).select("token", "set_key", "n", (F.col("alone") + F.col("i")).alias("place"))
    led = lists.join(_leaders(lists), "token")
    pairs = led.select("set_key", F.posexplode("leaders").alias("i", "a")).where("set_key <> a").groupBy(
        "a", F.col("set_key").alias("b")
    ).agg((F.min("i") == 0).alias("first"))
    known = stored(_overlaps(pairs, sets), "leader-overlaps")
    links = known.where(_linked(F.col("overlap"), F.col("n_a"), F.col("n_b"))).select("a", "b")
    groups = stored(_joined_sets(links), "joined-sets")
    member = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}"))
    # Sets that are in the group of their list's first leader meet the others by its answers.
    left_over = (
        led.withColumn("a", F.element_at("leaders", 1)).join(member("a"), "a", "left").join(member("set_key"), "set_key", "left")
        .withColumn("group", F.coalesce("group_set_key", "set_key")).where(F.col("group") != F.coalesce("group_a", "a"))
        .select(*lists.columns, "group")
    )
    pairs = _block_pairs(left_over).distinct().withColumn("first", F.lit(True))
    compared = _overlaps(pairs, sets).where(_linked(F.col("overlap"), F.col("n_a"), F.col("n_b"))).select("a", "b")
    return links.unionByName(compared).unionByName(_outside_links(known, groups, sets)).distinct()


def _grouped(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, group) of every row; null for texts without words."""
    sets = stored(shingle_sets(docs), "shingle-sets")
    candidates = stored(linkable_sets(docs, sets), "linkable-sets")
    links = set_links(candidates).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = connected_components(links).select(F.col("node").alias("set_key"), "component")
    return sets.select("doc_id", "text_key", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("group"),
    )


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text, ...).

    Texts are lower-cased (A-Z) and parted at ASCII white space. A document's set
    holds its distinct runs of five words, or the whole text as one if it has fewer.
    Two documents are linked at a Jaccard similarity of 0.75 or more;
    component_id is the smallest doc_id that links lead to. Null and blank texts
    have an empty set and only themselves; so do they when they repeat. Rows with a
    null doc_id are grouped like others and never name a group.
    """
    placed = _grouped(docs)
    names = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest doc_id (null
    last). All different texts without words stay; of rows that repeat both doc_id
    and text, one does. All columns pass through."""
    placed = _grouped(docs)
    ids = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    chosen = placed.where("group IS NOT NULL").groupBy("group").agg(F.min(ids).alias("_kept")).select("_kept._id", "_kept._key")
    blank = placed.where("group IS NULL").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    kept = chosen.unionByName(blank)
    same = keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_text_key"] == kept["_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_groups(documents(spark, sf_dir))
