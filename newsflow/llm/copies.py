"""Exact copies among texts, found by radix partitioning from the first byte on.

Texts are split into groups by their first bytes, the groups by the bytes that follow,
and so on. A text alone in its group has no copy and is set aside. Texts that end in the
same group are equal. Only the rest is split again, by stretches of bytes that grow each
time, so few passes are needed however long the texts are. Bytes themselves are compared,
never a digest of them.

A group may hold most rows, as one text copied all over a corpus does. Its rows
are therefore counted, and joined with the count, in pieces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.tables import documents
from newsflow.session import scratch_dir

# Bytes that the first pass compares, and how many times more each later one does.
FIRST_BYTES = 64
GROWTH = 8
_WIDEST = 1 << 30

RESULTS = ("keep_id", "group_size", "kept")


def _stretch(start: int, width: int) -> Column:
    return F.substring(F.coalesce("row.text", F.lit("")).cast("binary"), start + 1, width)


def _counted(rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """``rows`` with the size of their group by ``keys`` and its largest ``order``."""
    pieces = rows.groupBy(*keys, "piece").agg(F.count(F.lit(1)).alias("size"), F.max(order).alias("last"))
    groups = pieces.groupBy(*keys).agg(
        F.sum("size").alias("size"), F.max("last").alias("last"), F.collect_list("piece").alias("pieces")
    )
    return rows.join(groups.select(*keys, "size", "last", F.explode("pieces").alias("piece")), [*keys, "piece"])


def _settled(rows: DataFrame, done: Column) -> tuple[DataFrame, DataFrame]:
    """Writes ``rows`` apart by ``done`` and returns both parts: done, and still to split."""
    path = scratch_dir(rows.sparkSession, "text-groups")
    rows.withColumn("done", done).write.partitionBy("done").parquet(path)
    schema = T.StructType(rows.schema.fields + [T.StructField("done", T.BooleanType())])
    back = rows.sparkSession.read.schema(schema).parquet(path)
    return back.where("done").drop("done"), back.where("NOT done").drop("done")


def _grouped(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, beside the RESULTS of :func:`copy_groups`."""
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def piece(by: str) -> Column:
        return F.pmod(F.xxhash64(by), F.lit(count)).cast("int")

    # The first pass only sets single texts aside. What it leaves gets row numbers, which
    # tell repeated rows apart and name the groups of later passes.
    rows = docs.select(F.struct("*").alias("row")).withColumns({"bytes": _stretch(0, FIRST_BYTES), "piece": piece("row.doc_id")})
    first = _counted(rows, ["bytes"], F.col("row.doc_id")).select(
        "row", "size", F.lit(0).cast("long").alias("node"), F.monotonically_increasing_id().alias("number")
    )
    single, left = _settled(first, F.col("size") == 1)
    finished = [
        single.select("row", F.col("row.doc_id").alias("keep_id"), F.col("size").alias("group_size"), F.lit(True).alias("kept"))
    ]
    start, width = 0, FIRST_BYTES * GROWTH
    while not left.isEmpty():
        rows = left.drop("size").withColumns({"bytes": _stretch(start, width), "piece": piece("number")})
        split = _counted(rows, ["node", "bytes"], F.struct("row.doc_id", "number"))
        done, left = _settled(
            split.select("row", "number", "size", "last", F.octet_length("bytes").alias("length")),
            (F.col("size") == 1) | (F.col("length") < width),
        )
        finished.append(done.select(
            "row", F.col("last.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
            (F.col("last.number") == F.col("number")).alias("kept"),
        ))
        left = left.select("row", "size", F.col("last.number").alias("node"), "number")
        start, width = start + width, min(width * GROWTH, _WIDEST)
    return reduce(DataFrame.unionByName, finished)


def copy_groups(docs: DataFrame) -> DataFrame:
    """``docs`` with the group of equal texts of each row: ``keep_id``, the largest doc_id
    in it, ``group_size`` in rows, and ``kept``, true for one row of each group.

    Expects doc_id and text. Other columns pass through, except that the three new ones
    replace columns of the same name. Null and empty texts equal each other. Any doc_id is
    larger than null. Where rows repeat both text and doc_id, one of them is kept.
    """
    passed = [F.col(f"row.`{name}`") for name in docs.columns if name not in RESULTS]
    return _grouped(docs).select(*passed, *RESULTS)


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, that of the largest doc_id, with ``docs``' own columns."""
    return _grouped(docs).where("kept").select("row.*")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return copy_groups(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )


EXACT_COPIES_SQL = """SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""
