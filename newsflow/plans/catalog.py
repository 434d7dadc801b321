"""Jobs on the feed's site catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.plans.inputs import Inputs


def catalog_site_names(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed name of each snapshot, with its 0-based position."""
    cat = Inputs(spark, root).table("site_catalog")
    return cat.select("snapshot_id", F.posexplode("news_sites").alias("position", "name")).withColumn(
        "position", F.col("position").cast("int")
    )


def site_set_changes(catalog: DataFrame) -> DataFrame:
    """Names added and removed between consecutive snapshots (null lists skipped).

    Snapshots are numbered in (fetched_at, snapshot_id) order over their header
    rows only (one per landing run, no lists); the name sets are then compared
    with equi-joins on (sequence, name).
    """
    snaps = catalog.where(F.col("news_sites").isNotNull())
    seq = snaps.select(
        "snapshot_id", F.row_number().over(Window.orderBy("fetched_at", "snapshot_id")).alias("seq")
    )
    names = (
        snaps.select("snapshot_id", F.explode("news_sites").alias("name"))
        .where(F.col("name").isNotNull()).distinct()
        .join(seq, "snapshot_id")
    )
    prev_as_next = names.select((F.col("seq") + 1).alias("seq"), "name")
    added = names.join(prev_as_next, ["seq", "name"], "left_anti").select(
        "snapshot_id", F.lit("added").alias("change"), "name"
    )
    removed = (
        prev_as_next.join(names.select("seq", "name"), ["seq", "name"], "left_anti")
        .join(seq, "seq")
        .select("snapshot_id", F.lit("removed").alias("change"), "name")
    )
    return added.unionByName(removed)


def catalog_site_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sites added to or removed from the catalog between consecutive snapshots."""
    return site_set_changes(Inputs(spark, root).table("site_catalog"))


# DuckDB SQL stating the expected result over the raw tables.
CATALOG_LIST_ELEMENTS_SQL = """SELECT snapshot_id, CAST(pos - 1 AS INTEGER) AS position, news_sites[pos] AS name
FROM site_catalog, range(1, len(news_sites) + 1) AS r(pos) WHERE news_sites IS NOT NULL"""

CATALOG_CHANGES_SQL = """WITH snaps AS (
  SELECT snapshot_id, row_number() OVER (ORDER BY fetched_at, snapshot_id) AS seq, news_sites
  FROM site_catalog WHERE news_sites IS NOT NULL),
names AS (SELECT DISTINCT snapshot_id, seq, unnest(news_sites) AS name FROM snaps),
named AS (SELECT * FROM names WHERE name IS NOT NULL)
SELECT snapshot_id, 'added' AS change, name FROM named n
WHERE NOT EXISTS (SELECT 1 FROM named p WHERE p.seq = n.seq - 1 AND p.name = n.name)
UNION ALL
SELECT s.snapshot_id, 'removed', p.name FROM named p JOIN snaps s ON s.seq = p.seq + 1
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.seq = p.seq + 1 AND n.name = p.name)"""
