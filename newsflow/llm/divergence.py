"""How the words of each source depart from its language and from other sources.

Every (lang, source) group gives each term of its language a share of its words, in
billionths, smoothed so that absent terms count a little. The divergence of two groups is
the sum over all terms of (p - q)^2 / (p + q). A term's own part in it, against the whole
language, shows which words set a source apart.

The ten leading terms of a group are found without ranking its whole vocabulary. A term's
value grows with its count in the group and falls with its count in the language, so a
term that ten others beat in both, and in order, can't be among the ten. Each part of a
vocabulary keeps the terms that fewer than ten others dominate (its skyband), the parts'
skybands are merged the same way, and only what is left is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import documents, stored
from newsflow.llm.words import byte_table, text_slices

# A language's terms are those that this many of its documents have.
MIN_DOCUMENTS = 10
LEADING = 10
BILLION = 1_000_000_000

# Rows of one part of a vocabulary, and sources that are compared with each other at a time.
PART_TERMS = 100_000
TILE_SOURCES = 256
_BLOCK = 256

# Lower-case letters and everything beyond ASCII.
LETTERS = byte_table(bytes(b for b in range(128) if not 97 <= b <= 122))
_COUNTS = "lang string, source string, term string, n long, documents long"


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """(terms of all texts in order, number of the text each is in)."""
    inside = LETTERS[data]
    edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    # A word that runs over the end of a text into the next one is two words.
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    inner = np.unique(inner[inside[inner] & inside[inner - 1]])
    starts = np.sort(np.concatenate((np.flatnonzero(edges == 1), inner)))
    ends = np.sort(np.concatenate((np.flatnonzero(edges == -1), inner)))
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = pa.py_buffer(np.ascontiguousarray(data[inside]))
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), letters])
    return terms, np.searchsorted(bounds, starts, side="right") - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, for a run of documents at a time,
    and a row without a term for each document."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        for row, data, bounds in text_slices(batch.column("text"), lower=True):
            terms, texts = _terms(data, bounds)
            coded = terms.dictionary_encode()
            size = len(coded.dictionary) or 1
            # Each term of each document once, with its count.
            pairs, counts = np.unique(texts * size + coded.indices.to_numpy(), return_counts=True)
            at, code = np.divmod(pairs, size)
            held = pa.table({
                "lang": groups.field("lang").take(pa.array(at + row)), "source": groups.field("source").take(pa.array(at + row)),
                "code": code, "n": counts,
            }).group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            if len(held):
                yield pa.RecordBatch.from_arrays(
                    [held["lang"].combine_chunks(), held["source"].combine_chunks(),
                     coded.dictionary.take(held["code"].combine_chunks()).cast(pa.string()),
                     held["n_sum"].combine_chunks(), held["n_count"].combine_chunks()],
                    ["lang", "source", "term", "n", "documents"],
                )
        seen = pa.table({"lang": batch.column("lang"), "source": batch.column("source")}).group_by(
            ["lang", "source"], use_threads=False
        ).aggregate([])
        yield pa.RecordBatch.from_arrays(
            [seen["lang"].combine_chunks(), seen["source"].combine_chunks(), pa.nulls(len(seen), pa.string()),
             pa.array(np.zeros(len(seen), dtype=np.int64)), pa.array(np.zeros(len(seen), dtype=np.int64))],
            ["lang", "source", "term", "n", "documents"],
        )


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(BILLION * (count + 2) / (total + 2 * terms)), exact for any counts."""
    part = (count + 2).cast("decimal(19, 0)") * F.lit(BILLION).cast("decimal(10, 0)")
    whole = (total + 2 * terms).cast("decimal(20, 0)")
    return F.call_function("div", part, whole) + 1


def _divergence(p, q):
    """floor((p - q)^2 / (p + q)) of numpy arrays or numbers; both are at most a billion and one."""
    apart = p - q
    return apart * apart // (p + q)


def skyband(group: np.ndarray, whole: np.ndarray, order: np.ndarray, k: int = LEADING) -> np.ndarray:
    """Indices of the points that fewer than ``k`` others dominate, by a count in the group
    at least as high, one in the whole at most as high, and an earlier place in ``order``."""
    at = np.lexsort((order, whole, -group))
    whole, order = whole[at], order[at]
    # Only earlier points can dominate a point, and those outside the skyband add nothing:
    # whatever they dominate, k of the skyband do too.
    kept = np.zeros(0, dtype=np.int64)
    for start in range(0, len(at), _BLOCK):
        block = np.arange(start, min(start + _BLOCK, len(at)))
        rivals = np.concatenate((kept, block))
        over = (whole[rivals] <= whole[block, None]) & (order[rivals] < order[block, None]) & (rivals < block[:, None])
        kept = np.concatenate((kept, block[over.sum(axis=1) < k]))
    return np.sort(at[kept])


def _keep_skyband(table: pa.Table) -> pa.Table:
    terms = pc.rank(table["term"].cast(pa.binary()), tiebreaker="first")
    return table.take(pa.array(skyband(table["n"].to_numpy(), table["lang_n"].to_numpy(), terms.to_numpy().astype(np.int64))))


def _compare_sources(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Divergence over one part of a vocabulary between all sources of one tile and another's."""
    lang, part, first, second = (k.as_py() for k in key)
    heads = table.filter(pc.is_null(table["term"]))
    rows = table.filter(pc.is_valid(table["term"]))
    names = heads["source"].combine_chunks()
    absent, tiles = heads["p"].to_numpy(), heads["tile"].to_numpy()
    source = pc.index_in(rows["source"], value_set=names).to_numpy()
    coded = rows["term"].combine_chunks().dictionary_encode()
    term, p = coded.indices.to_numpy(), rows["p"].to_numpy()
    order = np.argsort(term, kind="stable")
    source, term, p = source[order], term[order], p[order]
    one, two = np.flatnonzero(tiles == first), np.flatnonzero(tiles == second)
    sums = np.zeros((len(one), len(two)), dtype=np.int64)
    for start in range(0, len(coded.dictionary), _BLOCK):
        end = min(start + _BLOCK, len(coded.dictionary))
        low, high = np.searchsorted(term, (start, end))
        shares = np.repeat(absent[:, None], end - start, axis=1)
        shares[source[low:high], term[low:high] - start] = p[low:high]
        others = shares[two]
        for i, own in enumerate(shares[one]):
            sums[i] += _divergence(own, others).sum(axis=1)
    # Terms that neither tile has are not in these rows. The first part counts every term of
    # the language as absent, and each part takes back those that it has seen.
    every = heads["terms"][0].as_py() if part == 0 else 0
    sums += _divergence(absent[one][:, None], absent[two]) * (every - len(coded.dictionary))
    i, j = np.nonzero(one[:, None] < two if first == second else np.ones_like(sums, dtype=bool))
    return pa.table({
        "lang": pa.array([lang] * len(i), pa.string()), "source": names.take(pa.array(one[i])),
        "item": names.take(pa.array(two[j])), "value": sums[i, j],
    })


def _source_pairs(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways.

    Vocabularies are dealt into parts and sources into tiles, so no task holds a whole
    language. ``groups`` rows stand in each part with the share of an absent term."""
    parts = 1 + terms.count() // PART_TERMS
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    tiles = -(-most // TILE_SOURCES) or 1
    tile = F.pmod(F.xxhash64("source"), F.lit(tiles)).cast("int")
    heads = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("absent").alias("p"), "terms",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    held = terms.select("lang", "source", "term", "p", F.lit(None).cast("long").alias("terms"), F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part"))
    dealt = heads.unionByName(held).withColumn("tile", tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    ).withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")})
    sums = dealt.groupBy("lang", "part", "first", "second").applyInArrow(
        _compare_sources, "lang string, source string, item string, value long"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", F.explode(both).alias("way"), "value").select("lang", "way.source", "way.item", "value")


def _leading_terms(terms: DataFrame) -> DataFrame:
    """(lang, source, item, value) of the terms that can be among a group's LEADING ones."""
    rows = terms.select("lang", "source", "term", "n", "lang_n", "p", "q")
    parts = 1 + terms.count() // PART_TERMS
    part = F.pmod(F.xxhash64("term"), F.lit(parts))
    local = rows.withColumn("part", part).groupBy("lang", "source", "part").applyInArrow(
        lambda table: _keep_skyband(table.drop_columns("part")), rows.schema
    )
    merged = local.groupBy("lang", "source").applyInArrow(_keep_skyband, rows.schema)
    apart = F.col("p") - F.col("q")
    return merged.where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.call_function("div", apart * apart, F.col("p") + F.col("q")).alias("value")
    )


def divergences(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): in part ``pair`` the divergence of each source
    from every other one of its language, in part ``term`` the leading terms that it uses
    more than its language does.

    Expects text, lang and source, and reads no other column. Nulls count as ''. Terms are
    runs of letters, A-Z in lower case, and of characters beyond ASCII. Groups without
    terms take part in pairs; a language without terms gives pairs of value 0. Repeated
    rows count as often as they stand. Equal values rank by item.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(
        texts.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(
            F.sum("n").alias("n"), F.sum("documents").alias("documents")
        ),
        "term-counts",
    )
    vocabulary = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")
    ).where(F.col("documents") >= MIN_DOCUMENTS).drop("documents")
    held = stored(counts.where("term IS NOT NULL").drop("documents").join(vocabulary, ["lang", "term"]), "vocabularies")
    langs = held.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = (
        counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")])
        .withColumn("absent", F.when(F.col("terms") > 0, share(none, F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1))
    )
    groups = stored(groups, "source-groups")
    terms = stored(
        held.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "n", "lang_n", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
        ),
        "term-shares",
    )
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(groups, terms).withColumn("part", F.lit("pair"))
    leading = _leading_terms(terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(leading).withColumn("rank", F.row_number().over(ranked)).where(
        (F.col("part") == "pair") | (F.col("rank") <= LEADING)
    ).select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence between the sources of the documents, and the terms that mark each one."""
    return divergences(documents(spark, sf_dir))
