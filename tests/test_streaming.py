"""Streaming loads: run by run from a landing folder, restartable, equal to batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsflow.operators import star
from newsflow.operators.enrich import enrich
from newsflow.operators.versions import latest_versions
from newsflow.plans.inputs import Inputs
from newsflow.session import scratch_dir
from newsflow.streaming import loads


def _land(spark, items, folder, runs):
    for run in runs:
        items.where(F.col("run_id") == run).repartition(3).write.parquet(f"{folder}/run_id={run}")


def test_page_counts_and_versions_survive_restart(spark, small_dir):
    items = Inputs(spark, small_dir).feed_items
    runs = sorted(r.run_id for r in items.select("run_id").distinct().collect())[:4]
    subset = items.where(F.col("run_id").isin(runs))
    folder = scratch_dir(spark, "test_landing")
    root = scratch_dir(spark, "test_stream")
    _land(spark, subset, folder, runs[:2])
    loads.page_counts(spark, folder, items.schema, f"{root}/pc", f"{root}/pc_ck")
    loads.item_versions(spark, folder, items.schema, f"{root}/iv", f"{root}/iv_ck")
    _land(spark, subset, folder, runs[2:])
    counts = loads.page_counts(spark, folder, items.schema, f"{root}/pc", f"{root}/pc_ck")
    versions = loads.item_versions(spark, folder, items.schema, f"{root}/iv", f"{root}/iv_ck")
    # A second resume with nothing new changes nothing.
    again = loads.item_versions(spark, folder, items.schema, f"{root}/iv", f"{root}/iv_ck")

    want_counts = subset.groupBy("kind", "run_id").agg(
        F.count_distinct("page_no").alias("pages"), F.count(F.lit(1)).alias("records"))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want_counts.collect()))
    want_versions = subset.groupBy("kind", "item_id", "updated_at").agg(
        F.min("run_id").alias("first_run_id"), F.min("fetched_at").alias("first_fetched_at"))
    key = ("kind", "item_id", "updated_at", "first_run_id", "first_fetched_at")
    got = sorted(map(tuple, versions.select(*key).collect()), key=repr)
    assert got == sorted(map(tuple, want_versions.select(*key).collect()), key=repr)
    assert again.count() == versions.count()


def test_incremental_facts_equal_batch_for_single_run_items(spark, small_dir):
    inp = Inputs(spark, small_dir)
    items = inp.feed_items
    runs = sorted(r.run_id for r in items.select("run_id").distinct().collect())[:3]
    subset = items.where(F.col("run_id").isin(runs))
    folder = scratch_dir(spark, "test_landing_facts")
    root = scratch_dir(spark, "test_stream_facts")
    _land(spark, subset, folder, runs)
    facts = loads.fact_loads(spark, folder, items.schema, f"{root}/s", f"{root}/c", inp.site_lookup,
                             inp.table("stop_words"), inp.table("entity_gazetteer"))
    single = subset.groupBy("kind", "item_id").agg(F.count_distinct("run_id").alias("n")).where("n = 1")
    current = latest_versions(subset)
    enriched = enrich(star.lookup_source(current, inp.site_lookup), inp.table("stop_words"),
                      inp.table("entity_gazetteer"))
    batch = star.to_fact(enriched).join(single.select("kind", "item_id"), ["kind", "item_id"])
    stream = facts.join(single.select("kind", "item_id"), ["kind", "item_id"])
    cols = ["kind", "item_id", *star.FACT_COLUMNS]
    assert sorted(map(tuple, stream.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, batch.select(*cols).collect()), key=repr)
    assert facts.groupBy("kind", "item_id").count().where("count > 1").count() == 0
