"""Merging landed versions into stored facts, replacing a stored row only by a
strictly later edit.

Parquet has no MERGE, and rewriting a whole table for every landed run would cost
runs times table size. A merge therefore appends only the rows that insert or
replace something; a reader takes the newest version of each item. An equal
``updated_at`` never replaces a stored row, so merging a run again, or repeating
an interrupted merge, leaves the table's rows as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.operators.versions import top_per_key

ITEM_KEY = ("kind", "item_id")


def upsert_candidates(items: DataFrame) -> DataFrame:
    """Per item, the incoming row that a run-by-run merge would keep."""
    return top_per_key(
        items,
        ITEM_KEY,
        [F.col("updated_at").desc_nulls_last(), F.col("run_id").asc(), F.col("page_no").asc()],
    )


def replacing(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``incoming`` (one for each item) that ``stored`` lacks or holds in an older
    version, a null ``updated_at`` being the oldest. Only keys and times of ``stored`` are read."""
    newest = stored.groupBy(*ITEM_KEY).agg(F.max("updated_at").alias("_updated"), F.lit(True).alias("_stored"))
    later = F.col("updated_at").isNotNull() & (F.col("_updated").isNull() | (F.col("updated_at") > F.col("_updated")))
    return incoming.join(newest, list(ITEM_KEY), "left").where(F.col("_stored").isNull() | later).select(*incoming.columns)


def read_latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The merged state of ``table``: the newest version of each item."""
    return top_per_key(spark.read.schema(schema).parquet(table), ITEM_KEY, [F.col("updated_at").desc_nulls_last()])


def merge_into(
    table: str, incoming: DataFrame, schema: T.StructType, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """Merge ``incoming`` (one row for each item) into ``table``, a folder for each kind.

    ``finish`` turns incoming rows into rows of ``schema``; it sees only the rows that are
    stored, so refetched items cost no enrichment."""
    spark = incoming.sparkSession
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("kind").parquet(table)
    rows = finish(replacing(incoming, spark.read.schema(schema).parquet(table)))
    rows.select(*schema.names).write.mode("append").partitionBy("kind").parquet(table)
