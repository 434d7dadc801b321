"""Current-version choice, the site dimension load and repeatable fact loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newsflow.operators import star
from newsflow.operators.versions import first_landings, latest_versions
from newsflow.plans.inputs import Inputs

T = dt.datetime


def test_latest_version_tie_breaks(spark):
    rows = [
        # kind, item_id, run_id, page_no, fetched_at, updated_at, title
        ("article", 1, 1, 1, T(2025, 7, 1), T(2025, 6, 1), "old"),
        ("article", 1, 2, 1, T(2025, 7, 2), T(2025, 6, 3), "new"),
        ("article", 1, 3, 1, T(2025, 7, 3), T(2025, 6, 2), "stale re-serve"),
        ("blog", 1, 1, 1, T(2025, 7, 1), None, "null edit"),
        ("blog", 1, 2, 2, T(2025, 7, 2), None, "later fetch"),
        ("report", 5, 1, 1, T(2025, 7, 1), T(2025, 1, 1), "page 1"),
        ("report", 5, 1, 2, T(2025, 7, 1), T(2025, 1, 1), "page 2"),
        ("report", 6, 1, 1, T(2025, 7, 1), None, "null"),
        ("report", 6, 1, 1, T(2025, 7, 1), T(2020, 1, 1), "any time beats null"),
    ]
    df = spark.createDataFrame(rows, "kind string, item_id long, run_id long, page_no int, fetched_at timestamp_ntz,"
                                     " updated_at timestamp_ntz, title string")
    got = {(r.kind, r.item_id): r.title for r in latest_versions(df).collect()}
    assert got == {("article", 1): "new", ("blog", 1): "later fetch", ("report", 5): "page 2",
                   ("report", 6): "any time beats null"}
    first = {(r.kind, r.item_id): r.run_id for r in first_landings(df).collect()}
    assert first[("article", 1)] == 1


def test_extend_dim_adds_only_new_names_after_max(spark):
    dim = spark.createDataFrame([(3, "B"), (7, "A"), (9, "A"), (10, None)], "source_id int, name string")
    cat = spark.createDataFrame([(["C", "A", None, "B "],), (None,), ([],), (["C", "Ä"],)], "news_sites array<string>")
    out = star.extend_dim(dim, star.catalog_names(cat))
    rows = sorted((r.source_id, r.name) for r in out.collect() if r.source_id > 10)
    assert rows == [(11, "B "), (12, "C"), (13, "Ä")]
    again = star.extend_dim(out, star.catalog_names(cat))
    assert again.count() == out.count()


def test_fact_rows_plus_orphans_plus_null_sites_cover_current_items(spark, small_dir):
    inp = Inputs(spark, small_dir)
    cur = inp.current()
    facts = inp.facts(need=())
    orphans = cur.where(F.col("news_site").isNotNull()).join(
        inp.site_dim.select(F.col("name").alias("news_site")).distinct(), "news_site", "left_anti")
    nulls = cur.where(F.col("news_site").isNull())
    assert facts.count() + orphans.count() + nulls.count() == cur.count()


def _exchanges_of_stored_side(spark, store, table: str) -> int:
    """Shuffles in the plan of the anti-join that a load runs, below its stored side."""
    incoming = spark.range(100_000).withColumnRenamed("id", "blog_id")
    new = incoming.join(store.read(table).select("blog_id"), "blog_id", "left_anti")
    # The incoming side is shuffled in any case.
    return new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") - 1


def test_more_items_mean_more_tasks_not_larger_ones(spark, small_dir):
    inp = Inputs(spark, small_dir)
    dealt = inp.current(rows_per_task=50)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > inp.feed_items.count() / 100 and max(sizes) < 100
    assert dealt.exceptAll(inp.current()).isEmpty() and dealt.count() == inp.current().count()
