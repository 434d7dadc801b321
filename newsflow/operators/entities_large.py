"""Gazetteer matching as joins, for gazetteers too large for one expression.

Every position of a text not preceded by a word character is a possible match
start. Positions are keyed by the text's next ``k`` characters and names by
their first ``k`` characters (``k`` being the shortest name's length), so an
equi-join on the key pairs each start with the names that can begin there,
however many names there are. Candidates are verified against the text
(exact equality and no word character after the match); then, per item,
matches are taken leftmost first, longest at a position, never overlapping,
which gives the same result as the single-expression matcher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions import text as tx
from newsflow.sources.tables import gazetteer_entries

WORD = "[A-Za-z0-9_]"


def entity_lists(texts: DataFrame, gazetteer: DataFrame, key=("kind", "item_id"), text_col: str = "summary") -> DataFrame:
    """(key..., entities): the joined entity list of every text with a match."""
    names = gazetteer_entries(gazetteer).withColumn("len", F.length("name"))
    k = names.agg(F.min("len")).first()[0]
    if k is None:
        return texts.select(*key, F.lit(tx.NO_ENTITIES).alias("entities")).limit(0)
    keyed_names = names.withColumn("_key", F.substring("name", 1, k))
    text = F.col(text_col)
    starts = F.filter(
        F.sequence(F.lit(1), F.length(text)),
        lambda p: (p == 1) | ~F.substring(text, p - 1, 1).rlike(WORD),
    )
    positions = texts.where(text.isNotNull() & (F.length(text) > 0)).select(
        *key,
        F.explode(F.transform(starts, lambda p: F.struct(p.alias("pos"), F.substring(text, p, k).alias("_key"))))
        .alias("_s"),
    ).select(*key, "_s.pos", "_s._key")
    cand = positions.join(keyed_names, "_key").select(*key, "pos", "name", "entity_type", "len")
    full = texts.select(*key, text.alias("_t"))
    verified = cand.join(full, list(key)).where(
        (F.expr("substring(_t, pos, len)") == F.col("name"))
        & ((F.col("pos") + F.col("len") > F.length("_t")) | ~F.expr("substring(_t, pos + len, 1)").rlike(WORD))
    )
    ordered = verified.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("pos", (-F.col("len")).alias("neg_len"), "name", "entity_type"))).alias("_m")
    )
    init = F.struct(F.lit(0).alias("next"), F.array().cast("array<struct<name:string,entity_type:string>>").alias("picked"))
    chosen = F.aggregate(
        "_m",
        init,
        lambda acc, m: F.when(
            m["pos"] >= acc["next"],
            F.struct(
                (m["pos"] - m["neg_len"]).alias("next"),
                F.array_append(acc["picked"], F.struct(m["name"].alias("name"), m["entity_type"].alias("entity_type")))
                .alias("picked"),
            ),
        ).otherwise(acc),
    )
    kept = F.filter(chosen["picked"], lambda e: e["entity_type"].isin(list(tx.KEPT_ENTITY_TYPES)))
    labels = F.transform(kept, lambda e: F.concat(e["name"], F.lit(" ("), e["entity_type"], F.lit(")")))
    return ordered.select(*key, tx.join_or(labels, tx.NO_ENTITIES).alias("entities"))


def with_entities_large(df: DataFrame, gazetteer: DataFrame, text_col: str = "summary", out: str = "entities",
                        key=("kind", "item_id")) -> DataFrame:
    """Add ``out`` using the join-based matcher."""
    lists = entity_lists(df, gazetteer, key, text_col).withColumnRenamed("entities", "_e")
    return df.join(lists, list(key), "left").withColumn(out, F.coalesce("_e", F.lit(tx.NO_ENTITIES))).drop("_e")
