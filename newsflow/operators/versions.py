"""Choosing one landed row per item: the current version and the first landing.

Each item (kind, item_id) can be landed by many runs. Both choices are a
top-1 per key: a ``row_number() == 1`` window filter, which Spark plans with a
partial group limit before the shuffle, so refetched copies are thinned out
map-side and only one row per key and partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEM_KEY = ("kind", "item_id")


def top_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_versions(items: DataFrame) -> DataFrame:
    """One row per (kind, item_id): the latest ``updated_at`` (null lowest), then
    the latest ``fetched_at``, the larger ``run_id`` and the larger ``page_no``."""
    return top_per_key(
        items,
        ITEM_KEY,
        [
            F.col("updated_at").desc_nulls_last(),
            F.col("fetched_at").desc(),
            F.col("run_id").desc(),
            F.col("page_no").desc(),
        ],
    )


def first_landings(items: DataFrame) -> DataFrame:
    """One row per (kind, item_id): the landing with the smallest ``fetched_at``,
    then the smaller ``run_id`` and ``page_no``."""
    return top_per_key(
        items,
        ITEM_KEY,
        [F.col("fetched_at").asc(), F.col("run_id").asc(), F.col("page_no").asc()],
    )
