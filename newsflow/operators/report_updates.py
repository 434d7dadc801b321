"""Keeping the count reports up to date from what each landing run changes.

Two things are stored. ``versions`` has every item version that was ever current, with its
topic and source. ``reports`` has, for each run, the groups whose count the run changed. An
edited item leaves the group of the version that it replaces and joins the group of the new
one, so an update reads the new runs and the items' stored versions, and counts no other
facts again.

Any number of runs can be handled at once; the changes are those of handling them one by one.
Runs must come in ascending order. Changes are written before versions: an update that
stopped in between finds the same changes again and replaces its own files, and one that is
repeated later finds none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.functions.time import month_start
from newsflow.operators.upsert import ITEM_KEY, read_latest
from newsflow.operators.versions import top_per_key

# What the reports count of a fact. The source is null while the item's site is unknown.
COUNTED = ("source", "topic", "published_at")
VERSION_COLUMNS = "kind string, item_id long, run_id long, updated_at timestamp_ntz, source string, topic string, published_at timestamp_ntz"
GROUP = ("kind", "report", "month", "month_of_year", "name")
CHANGE_COLUMNS = "kind string, report string, run_id long, month timestamp_ntz, month_of_year int, name string, change long, total long"
REPORTS = {"topic_trend": "month", "topic_seasonality": "month_of_year", "source_ranking": None}


def _later(time: Column, than: Column) -> Column:
    """Whether an edit replaces another; an unknown time is the oldest."""
    return time.isNotNull() & (than.isNull() | (time > than))


def accepted_versions(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``landed`` that merging its runs one by one would store, with ``_old``, what
    the reports count of the item's version in ``stored`` (one row for each item), or null."""
    best = top_per_key(landed, (*ITEM_KEY, "run_id"), [F.col("updated_at").desc_nulls_last(), F.col("page_no").asc()])
    known = stored.select(*ITEM_KEY, F.struct(*COUNTED).alias("_old"), F.col("updated_at").alias("_stored_at"))
    # At most one row for each run, however often an item is landed.
    earlier = Window.partitionBy(*ITEM_KEY).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    newer = best.join(known, list(ITEM_KEY), "left").where(F.col("_old").isNull() | _later(F.col("updated_at"), F.col("_stored_at")))
    return (
        newer.withColumn("_seen", F.count(F.lit(1)).over(earlier)).withColumn("_newest", F.max("updated_at").over(earlier))
        .where((F.col("_seen") == 0) | _later(F.col("updated_at"), F.col("_newest")))
        .drop("_seen", "_newest", "_stored_at")
    )


def group_changes(versions: DataFrame) -> DataFrame:
    """(run_id, group columns, change) of every report group whose count a run changes."""
    before = F.lag(F.struct(*COUNTED)).over(Window.partitionBy(*ITEM_KEY).orderBy("run_id"))
    moves = F.array(
        F.struct(F.struct(*COUNTED).alias("fact"), F.lit(1).alias("change")),
        F.struct(F.col("_old").alias("fact"), F.lit(-1).alias("change")),
    )
    moved = versions.withColumn("_old", F.coalesce(before, F.col("_old"))).select("run_id", "kind", F.explode(moves).alias("_m")).select("run_id", "kind", "_m.fact.*", "_m.change")
    no_month, no_number = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("int")
    group = lambda report, month, number, name: F.struct(
        F.lit(report).alias("report"), month.alias("month"), number.alias("month_of_year"), F.col(name).alias("name")
    )
    groups = F.array(
        group("topic_trend", month_start(F.col("published_at")), no_number, "topic"),
        group("topic_seasonality", no_month, F.month("published_at"), "topic"),
        group("source_ranking", no_month, no_number, "source"),
    )
    return (
        moved.where(F.col("source").isNotNull())
        .select("run_id", "kind", F.explode(groups).alias("_g"), "change").select("run_id", "kind", "_g.*", "change")
        .groupBy("run_id", *GROUP).agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    )


def with_totals(changes: DataFrame, history: DataFrame) -> DataFrame:
    """``changes`` with ``total``, the group's count after the run, continuing ``history``."""
    last = history.groupBy(*GROUP).agg(F.max_by("total", "run_id").alias("change"), F.lit(None).cast("long").alias("run_id"))
    so_far = Window.partitionBy(*GROUP).orderBy(F.col("run_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return changes.unionByName(last).withColumn("total", F.sum("change").over(so_far)).where(F.col("run_id").isNotNull())


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All changes that runs made to the nine reports of ``folder``."""
    return spark.read.schema(CHANGE_COLUMNS).parquet(f"{folder}/reports")


def read_report(spark: SparkSession, folder: str, kind: str, report: str) -> DataFrame:
    """A report as it stands: its groups that have facts, with their ``total``."""
    rows = read_changes(spark, folder).where((F.col("kind") == kind) & (F.col("report") == report))
    period = [REPORTS[report]] if REPORTS[report] else []
    return rows.groupBy(*period, "name").agg(F.max_by("total", "run_id").alias("total")).where(F.col("total") > 0)


def update_reports(landed: DataFrame, folder: str, describe) -> None:
    """Bring the nine reports of ``folder`` up to date with the runs of ``landed``.

    ``describe`` adds ``source`` and ``topic`` to landed rows; it sees only the versions
    that replace something or are new."""
    spark = landed.sparkSession
    for table, columns in (("versions", VERSION_COLUMNS), ("reports", CHANGE_COLUMNS)):
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{folder}/{table}")
    schema = spark.createDataFrame([], VERSION_COLUMNS).schema
    accepted = accepted_versions(landed, read_latest(spark, f"{folder}/versions", schema))
    versions = describe(accepted).select(*schema.names, "_old").persist()
    # A run that is handled again, or was left half written, is not part of its own history.
    first_run = landed.agg(F.min("run_id")).scalar()
    totals = with_totals(group_changes(versions), read_changes(spark, folder).where(F.col("run_id") < first_run))
    parts = ("kind", "report", "run_id")
    (
        totals.repartition(*parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts).parquet(f"{folder}/reports")
    )
    versions.drop("_old").write.mode("append").parquet(f"{folder}/versions")
    versions.unpersist()
