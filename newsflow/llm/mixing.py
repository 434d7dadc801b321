"""Mixing of sources to target weights.

Each source's documents lie in blocks of about equal size, by hash. A source's
target says how often each of its blocks is used: whole passes over all blocks,
then blocks in a random order until the target is reached, the last one in part.

A splitting tree deals the uses out among output shards. Its root holds the number
of uses of every source. Each node passes a part of them to its left half of the
shards, drawn without replacement (multivariate hypergeometric), and the rest to its
right half. Every shard so gets the mix's proportions up to chance, while the
totals stay exact. A shard takes the next uses in each source's random order; no two
shards share one. Each node seeds its own draw, so any task can follow the path to a
shard by itself and reruns agree. Rows are shuffled within their shard only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import documents, stored

# Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix for each word of the input, and the most that a source may be repeated.
MIX_SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 100_000
# A shard is shuffled in one task: about 20 MB of text.
BLOCKS_PER_SHARD = 32
SEED = 17


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size): MIX_SHARE of all
    words, shared by weight. No source gets more than MOST_PASSES times its size; the
    excess goes to the others by weight."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    number = F.row_number().over(order) - 1
    cap = F.col("source_size") * float(MOST_PASSES)
    ranked = sizes.withColumn("source_no", number).withColumn(
        "_weight", F.element_at(weights, (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    ).withColumns({"_cap": cap}).withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    # From the source that its cap stops first: the level per weight if all before it are stopped.
    before = Window.orderBy("_ratio", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * MIX_SHARE - spent) / (F.sum("_weight").over(everything) - used)
    levelled = ranked.withColumn("_level", level)
    free = F.min(F.when(F.col("_ratio") > F.col("_level"), F.struct("_ratio", "_level"))).over(everything)
    return levelled.withColumn("_free", free["_level"]).select(
        "source", "source_size", "source_no",
        F.least("_cap", F.coalesce(F.col("_weight") * F.col("_free"), F.col("_cap"))).alias("target"),
    )


def shard_draw(uses: np.ndarray, shards: int, shard: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(first, number) of each source's uses that fall to ``shard``, by the path through the tree."""
    first, uses, low, high = np.zeros_like(uses), uses.copy(), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        part = int(uses.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(uses, part, method="marginals")
        if shard < middle:
            uses, high = left, middle
        else:
            first, uses, low = first + left, uses - left, middle
    return first, uses


def _draws(uses: np.ndarray, shards: int):
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_draw(uses, shards, int(shard))
                got = np.flatnonzero(count)
                yield pd.DataFrame({"source_no": got, "shard": shard, "first": first[got], "last": first[got] + count[got] - 1})

    return draw


def block_uses(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Uses of every block (source_no, block, words): which pass, which shard, and in
    ``part`` how many of its words the use may take (null: all)."""
    shuffled = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", F.lit(SEED)), "block")
    before = F.sum("words").over(shuffled) - F.col("words")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    left = F.greatest(F.col("target") - passes * F.col("source_size") - before, F.lit(0.0))
    last = F.when(left >= F.col("words"), F.lit(None)).otherwise(left)
    uses = (
        blocks.join(sources.select("source_no", "source_size", "target"), "source_no")
        .select("source_no", "block", passes.alias("_passes"), left.alias("_left"), last.alias("_part"))
        .select("source_no", "block", "_passes", "_left", "_part", F.explode(F.sequence(F.lit(0), "_passes")).alias("copy"))
        .where((F.col("copy") < F.col("_passes")) | (F.col("_left") > 0))
        .select("source_no", "block", "copy", F.when(F.col("copy") == F.col("_passes"), F.col("_part")).alias("part"))
    )
    order = Window.partitionBy("source_no").orderBy(F.xxhash64("copy", "block", F.lit(SEED + 1)), "copy", "block")
    uses = stored(uses.withColumn("place", F.row_number().over(order) - 1), "block-uses")
    # One number per source decides the tree.
    rows = uses.groupBy("source_no").count().collect()
    counts = np.zeros(max([r["source_no"] for r in rows], default=-1) + 1, dtype=np.int64)
    for r in rows:
        counts[r["source_no"]] = r["count"]
    shards = max(1, -(-int(counts.sum()) // BLOCKS_PER_SHARD))
    drawn = uses.sparkSession.range(shards).mapInPandas(
        _draws(counts, shards), "source_no int, shard long, first long, last long"
    ).select("source_no", "shard", F.explode(F.sequence("first", "last")).alias("place"))
    return uses.join(drawn, ["source_no", "place"]).select("source_no", "block", F.struct("copy", "shard", "part").alias("use"))


def _fill(table: pa.Table) -> pa.Table:
    """Keeps the use in part only for documents that still fit, in a random order."""
    table = table.sort_by([("_order", "ascending")])
    uses = table["_uses"].to_pylist()
    left = next(u["part"] for u in uses[0] if u["part"] is not None)
    kept = []
    for size, own in zip(table["_size"].to_pylist(), uses, strict=True):
        fits = 0 < size <= left
        left -= size * fits
        kept.append([u for u in own if u["part"] is None or fits])
    at = table.schema.get_field_index("_uses")
    return table.set_column(at, "_uses", pa.array(kept, table.schema.field("_uses").type))


def mixing_plan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_size`` in words, ``_source_size`` and ``_target`` of its source,
    and ``_uses``: the copies (copy, shard) that the mix takes of it.

    Expects doc_id, text and source; other columns pass through. Null is a source of
    its own, after all others. Null and blank texts have size 0 and are never taken.
    Repeated rows count, and are taken, as often as they stand.
    """
    sized = docs.withColumns({"_size": word_count(F.col("text")), "_order": F.xxhash64("doc_id", "text", F.lit(SEED))})
    narrow = stored(sized.select("source", "_size", "_order"), "document-sizes")
    sources = stored(
        source_targets(narrow.groupBy("source").agg(F.sum("_size").alias("source_size"))), "source-targets"
    )

    def placed(rows: DataFrame) -> DataFrame:
        by = sources.select(
            F.col("source").alias("_source"), F.col("source_no").alias("_source_no"),
            F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        )
        count = F.ceil(F.greatest("_source_size", F.lit(1)) / F.lit(BLOCK_WORDS))
        return rows.join(by, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_block", F.pmod("_order", count))

    blocks = placed(narrow).groupBy(F.col("_source_no").alias("source_no"), F.col("_block").alias("block")).agg(
        F.sum("_size").alias("words")
    )
    uses = stored(
        block_uses(blocks, sources).groupBy(F.col("source_no").alias("_source_no"), F.col("block").alias("_block"))
        .agg(F.sort_array(F.collect_list("use")).alias("_uses")),
        "uses-by-block",
    )
    planned = placed(sized).join(uses, ["_source_no", "_block"], "left")
    in_part = F.exists(F.coalesce("_uses", F.array()), lambda u: u["part"].isNotNull())
    filled = planned.where(in_part).groupBy("_source_no", "_block").applyInArrow(_fill, planned.schema)
    none = F.col("_size") == 0
    return planned.where(~in_part).unionByName(filled).withColumn(
        "_uses", F.when(none | F.col("_uses").isNull(), F.array().cast(planned.schema["_uses"].dataType)).otherwise(F.col("_uses"))
    ).drop("_source", "_source_no", "_block")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix: ``docs``' columns, one row for each copy taken, each shard shuffled in a partition of its own."""
    copies = mixing_plan(docs).withColumn("_use", F.explode("_uses"))
    shards = copies.agg(F.max("_use.shard")).first()[0] or 0
    return (
        copies.repartitionById(shards + 1, F.col("_use.shard").cast("int"))
        .sortWithinPartitions(F.xxhash64("_order", "_use.copy"))
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    plan = mixing_plan(documents(spark, sf_dir).select("doc_id", "text", "source"))
    return plan.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.size("_uses")).alias("taken"), "source",
    )
