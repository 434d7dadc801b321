"""Star-schema steps: the topic dimension, extending the site dimension, key
lookups and the fact projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.functions import text as tx

KINDS = ("article", "blog", "report")

FACT_COLUMNS = ("source_id", "topic_id", "published_at", "title", "url", "updated_at", "key_words", "entities")


def id_column(kind: str) -> str:
    return f"{kind}_id"


def topic_dim(spark: SparkSession, rules=tx.TOPIC_RULES, default=tx.DEFAULT_TOPIC) -> DataFrame:
    """The topic dimension of ``rules``: (topic_id int, name string), the default last."""
    return spark.createDataFrame(tx.topic_rows(rules, default), "topic_id int, name string")


def catalog_names(catalog: DataFrame) -> DataFrame:
    """Every element of every catalog list as one ``name`` row (nulls included)."""
    return catalog.select(F.explode("news_sites").alias("name"))


def new_members(dim: DataFrame, names: DataFrame, key: str = "source_id", order=("name",)) -> DataFrame:
    """One row for each distinct non-null name the dimension lacks.

    Names compare exactly. New rows get keys max(key)+1, +2, ... by the columns ``order``
    of ``names``, by default in code-point order of name. New names are bounded by the catalog size, so numbering them
    in one ordered window is cheap.
    """
    fresh = (
        names.where(F.col("name").isNotNull())
        .distinct()
        .join(dim.select("name").where(F.col("name").isNotNull()), "name", "left_anti")
    )
    top = dim.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return fresh.select(
        (top + F.row_number().over(Window.orderBy(*order))).cast("int").alias(key),
        "name",
    )


def extend_dim(dim: DataFrame, names: DataFrame, key: str = "source_id") -> DataFrame:
    """The dimension, rows unchanged, plus :func:`new_members`."""
    return dim.select(key, "name").unionByName(new_members(dim, names, key))


def dim_lookup(dim: DataFrame, key: str = "source_id") -> DataFrame:
    """(name, key): the smallest key of each non-null name."""
    return dim.where(F.col("name").isNotNull()).groupBy("name").agg(F.min(key).alias(key))


def kept_keys(facts: DataFrame, dim: DataFrame, key: str = "source_id") -> DataFrame:
    """``facts`` with every site key replaced by the smallest one of exactly the same name.
    Rows that this makes equal become one; ``old_rows`` counts them."""
    kept = dim.select(key, "name").join(dim_lookup(dim, key).withColumnRenamed(key, "_kept"), "name").drop("name")
    moved = facts.join(kept, key, "left").withColumn(key, F.coalesce("_kept", key))
    return moved.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("old_rows"))


def lookup_source(items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join on the exact site name; null and unknown sites drop out."""
    return items.join(lookup.withColumnRenamed("name", "news_site"), "news_site", "inner")


def to_fact(enriched: DataFrame, kind: str | None = None) -> DataFrame:
    """Select the fact columns; with ``kind`` the item id is named ``<kind>_id``."""
    cols = [F.col(c) for c in FACT_COLUMNS]
    if kind is None:
        return enriched.select("kind", "item_id", *cols)
    return enriched.select(F.col("item_id").alias(id_column(kind)), *cols)
