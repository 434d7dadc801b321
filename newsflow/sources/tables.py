"""Reading the raw-zone and reference tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw-zone tables: landed feed rows, raw page files, the landing request log
# and the fetched site catalogs; reference tables: the warehouse's site
# dimension as it stands, the entity gazetteer and the stop-word list.
RAW_TABLES = (
    "feed_items",
    "feed_pages",
    "fetch_log",
    "site_catalog",
    "source_dim",
    "entity_gazetteer",
    "stop_words",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stop_word_array(stop_words: DataFrame) -> Column:
    """All stop words, trimmed and lower-cased, as one array: a scalar subquery."""
    word = F.lower(F.regexp_replace("word", r"^\s+|\s+$", ""))
    return stop_words.agg(F.array_sort(F.collect_set(word))).scalar()


def gazetteer_entries(gazetteer: DataFrame) -> DataFrame:
    """One row per non-empty name with its type; a name with several types takes
    the smallest type by code point."""
    return (
        gazetteer.where(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("name")
        .agg(F.min("entity_type").alias("entity_type"))
    )
