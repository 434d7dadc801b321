"""The warehouse's count reports over one or all fact tables.

Each is a broadcast join to a small dimension, a partial count per group
before the shuffle (which absorbs topic and source skew), a final count and a
sort of the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.time import month_start


def _with_topic_name(facts: DataFrame, topics: DataFrame) -> DataFrame:
    return facts.join(F.broadcast(topics.withColumnRenamed("name", "topic")), "topic_id")


def _with_source_name(facts: DataFrame, dim: DataFrame) -> DataFrame:
    return facts.join(dim.select("source_id", F.col("name").alias("source")), "source_id")


def topic_trend(facts: DataFrame, topics: DataFrame) -> DataFrame:
    """(month, topic, total): facts per calendar month and topic, newest first."""
    return (
        _with_topic_name(facts, topics)
        .groupBy(month_start(F.col("published_at")).alias("month"), "topic")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("month").desc_nulls_last(), F.col("total").desc(), F.col("topic").asc())
    )


def topic_seasonality(facts: DataFrame, topics: DataFrame) -> DataFrame:
    """(month_of_year, topic, total): facts per month of the year, years pooled."""
    return (
        _with_topic_name(facts, topics)
        .groupBy(F.month("published_at").alias("month_of_year"), "topic")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("month_of_year").desc_nulls_last(), F.col("total").desc(), F.col("topic").asc())
    )


def source_ranking(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """(source, total): all-time facts per source name, largest first."""
    return (
        _with_source_name(facts, dim)
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("source").asc())
    )
