"""Streaming loads over the landing zone.

Each function takes the landing folder, a folder for its outputs and the stream
checkpoint, handles everything that landed since its last call, and returns the result
so far. Results depend on the landed rows alone, not on how files are dealt into batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.time import day_start
from newsflow.operators import enrich as en
from newsflow.operators import star
from newsflow.operators.loads import DIM_TABLE, fact_table
from newsflow.operators.versions import top_per_key
from newsflow.sources.warehouse import TABLE_SCHEMAS
from newsflow.streaming.batches import BatchTable, first_rows, landed_files, run_available

KEY = ("kind", "item_id")
FACT_SOURCE = ("run_id", "news_site", "published_at", "updated_at", "title", "url", "summary")


def _table(spark: SparkSession, path: str, columns: str) -> BatchTable:
    return BatchTable(spark, path, spark.createDataFrame([], columns).schema)


def page_counts(spark: SparkSession, landing: str, schema: T.StructType, state: str, checkpoint: str) -> DataFrame:
    """Running (kind, run_id) totals: distinct pages and rows landed."""
    page = ("kind", "run_id", "page_no")
    pages = _table(spark, f"{state}/pages", "kind string, run_id long, page_no int, records long")
    counts = landed_files(spark, landing, schema).groupBy(*page).agg(F.count(F.lit(1)).alias("records"))
    run_available(counts, pages.write, checkpoint)
    # Counts only grow: the largest one is the last.
    return pages.read().groupBy(*page).agg(F.max("records").alias("records")).groupBy("kind", "run_id").agg(
        F.count("page_no").alias("pages"), F.sum("records").cast("bigint").alias("records")
    )


def item_versions(spark: SparkSession, landing: str, schema: T.StructType, state: str, checkpoint: str) -> DataFrame:
    """Each item version (kind, item_id, updated_at) once, with the run and time it was first
    landed. Seen versions are kept in the stream's state; the order of files does not matter."""
    version = (*KEY, "updated_at")
    out = _table(
        spark, f"{state}/versions",
        "kind string, item_id long, updated_at timestamp_ntz, first_run_id long, first_fetched_at timestamp_ntz",
    )
    first = [F.min("run_id").alias("first_run_id"), F.min("fetched_at").alias("first_fetched_at")]
    run_available(landed_files(spark, landing, schema).groupBy(*version).agg(*first), out.write, checkpoint)
    # Firsts only fall: the smallest ones are the last.
    return out.read().groupBy(*version).agg(
        F.min("first_run_id").alias("first_run_id"), F.min("first_fetched_at").alias("first_fetched_at")
    )


def topic_windows(spark: SparkSession, landing: str, schema: T.StructType, state: str, checkpoint: str,
                  delay_days: int = 7) -> DataFrame:
    """New items per publication day and topic, dropping items later than the
    watermark.

    Only an item's first landing counts. The watermark of a run is the latest
    publication time of all rows of earlier runs minus ``delay_days``; an item
    published before the watermark of its run is dropped as late.
    """
    items = _table(spark, f"{state}/items", "kind string, item_id long, run_id long, published_at timestamp_ntz, topic_id int")
    latest = _table(spark, f"{state}/latest", "run_id long, latest timestamp_ntz")
    landed = landed_files(spark, landing, schema)
    first = first_rows(
        landed, KEY, F.struct("fetched_at", "run_id", "page_no"), ("run_id", "published_at", "summary")
    )
    run_available(
        first, lambda rows, batch: items.write(en.with_topic(en.with_folded(rows, ("summary",))), batch), f"{checkpoint}/items"
    )
    run_available(landed.groupBy("run_id").agg(F.max("published_at").alias("latest")), latest.write, f"{checkpoint}/latest")
    # One row for each run, so that one task can go through them in order.
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.read().groupBy("run_id").agg(F.max("latest").alias("latest")).select(
        "run_id", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay_days} DAYS")).alias("watermark")
    )
    counted = _last_written(items).where(F.col("published_at").isNotNull()).join(marks, "run_id").where(
        F.col("watermark").isNull() | (F.col("published_at") >= F.col("watermark"))
    )
    return counted.groupBy(day_start(F.col("published_at")).alias("window_start"), "topic_id").agg(
        F.count(F.lit(1)).alias("items")
    )


def _last_written(table: BatchTable, key: tuple[str, ...] = KEY) -> DataFrame:
    """The row of each key that was written last."""
    return top_per_key(table.read(), key, [F.col("batch_id").desc()]).drop("batch_id")


def fact_loads(spark: SparkSession, landing: str, schema: T.StructType, state: str, checkpoint: str,
               site_lookup: DataFrame, stop_words: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Facts loaded from landed runs: an item is taken from the first run that lands it
    (its latest version in that run) and never changed by later runs.

    The stream's state holds each item's chosen row, so a batch enriches only items that are
    new. They are written to fact_article, fact_blog and fact_report. Files of one run may
    arrive over several batches; if a later one brings a better row, the item is written
    again and counts as written last. Returns all three tables as (kind, item_id, ...).
    """
    tables = {
        kind: BatchTable(spark, f"{state}/{fact_table(kind)}", TABLE_SCHEMAS[fact_table(kind)]) for kind in star.KINDS
    }
    enrich = en.Enricher(stop_words, gazetteer)
    sites = site_lookup.withColumnRenamed("name", "news_site")
    # Earliest run first, then the latest version; an unknown time is the oldest.
    late = lambda column: F.coalesce(-F.unix_micros(F.col(column).cast("timestamp")), F.lit(2**63 - 1))
    order = F.struct("run_id", late("updated_at").alias("u"), late("fetched_at").alias("f"), (-F.col("page_no")).alias("p"))

    def write(rows: DataFrame, batch: int) -> None:
        # An item of an unknown site is no fact; its row without a key takes the place of one written before.
        facts = enrich(rows.join(sites, "news_site", "left")).persist()
        for kind, table in tables.items():
            table.write(star.to_fact(facts.where(F.col("kind") == kind), kind), batch)
        facts.unpersist()

    run_available(first_rows(landed_files(spark, landing, schema), KEY, order, FACT_SOURCE), write, checkpoint)
    parts = [
        _last_written(table, (star.id_column(kind),)).where(F.col("source_id").isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(star.id_column(kind)).alias("item_id"), *star.FACT_COLUMNS
        )
        for kind, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def site_dimension(spark: SparkSession, snapshots: str, schema: T.StructType, store, checkpoint: str) -> DataFrame:
    """The site dimension of the warehouse ``store`` maintained from a stream of catalog snapshots.

    Names that the dimension lacks get keys after its maximum, snapshot by snapshot in order of
    fetched_at and snapshot_id, in code-point order within one. A repeated batch finds its
    names in the dimension and adds nothing."""

    def extend(rows: DataFrame, batch: int) -> None:
        listed = rows.select("fetched_at", "snapshot_id", F.explode("news_sites").alias("name"))
        first = listed.groupBy("name").agg(F.min(F.struct("fetched_at", "snapshot_id")).alias("listed"))
        store.append(star.new_members(store.read(DIM_TABLE), first, order=("listed", "name")), DIM_TABLE)

    run_available(landed_files(spark, snapshots, schema), extend, checkpoint)
    return store.read(DIM_TABLE)
