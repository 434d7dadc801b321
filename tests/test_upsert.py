"""Merging landing runs into stored rows: order-independent and idempotent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newsflow.operators import upsert
from newsflow.session import scratch_dir

T = dt.datetime
COLS = "kind string, item_id long, run_id long, page_no int, updated_at timestamp_ntz, title string"
ROWS = [
    ("article", 1, 1, 1, T(2025, 1, 1), "v1"),
    ("article", 1, 2, 1, T(2025, 1, 2), "v2"),
    ("article", 1, 3, 1, T(2025, 1, 2), "v2 again, later run"),
    ("article", 1, 4, 1, T(2024, 12, 1), "stale"),
    ("blog", 1, 1, 2, None, "no time"),
    ("blog", 1, 2, 1, None, "no time, later run"),
    ("blog", 2, 2, 1, T(2025, 3, 1), "only run 2"),
]


def _state(spark, table, schema):
    return {(r.kind, r.item_id): r.title for r in upsert.read_latest(spark, table, schema).collect()}


def test_run_by_run_equals_all_at_once_and_remerge_is_idempotent(spark):
    df = spark.createDataFrame(ROWS, COLS)
    stepwise = scratch_dir(spark, "test_upsert_steps")
    for run in (1, 2, 3, 4):
        upsert.merge_into(stepwise, upsert.upsert_candidates(df.where(F.col("run_id") == run)), df.schema)
    once = scratch_dir(spark, "test_upsert_once")
    upsert.merge_into(once, upsert.upsert_candidates(df), df.schema)
    want = {("article", 1): "v2", ("blog", 1): "no time", ("blog", 2): "only run 2"}
    assert _state(spark, stepwise, df.schema) == want
    assert _state(spark, once, df.schema) == want
    files = spark.read.parquet(stepwise).count()
    upsert.merge_into(stepwise, upsert.upsert_candidates(df.where(F.col("run_id") == 3)), df.schema)
    assert _state(spark, stepwise, df.schema) == want
    assert spark.read.parquet(stepwise).count() == files


def test_equal_time_never_replaces(spark):
    stored = spark.createDataFrame([("article", 1, 1, 1, T(2025, 1, 2), "stored")], COLS)
    incoming = spark.createDataFrame([("article", 1, 9, 1, T(2025, 1, 2), "same time")], COLS)
    assert upsert.replacing(incoming, stored).count() == 0
