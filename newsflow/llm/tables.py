"""Reading inputs and keeping intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.session import scratch_dir
from newsflow.sources.tables import read_table


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared scratch folder and reads it back: what follows
    neither computes it again nor depends on the executors that made it."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
