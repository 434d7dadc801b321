"""Reports kept up to date run by run equal a full recount after every run."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from newsflow.functions.text import DEFAULT_TOPIC, TOPIC_RULES, fold_value
from newsflow.operators import report_updates
from newsflow.plans import reports
from newsflow.plans.inputs import Inputs
from newsflow.session import scratch_dir


def topic(summary):
    text = (fold_value(summary) or "").lower()
    return next((name for _, name, words in TOPIC_RULES if any(w in text for w in words)), DEFAULT_TOPIC[1])


def recount(items, sites):
    """{(run, kind, report, month, month_of_year, name): (change, total)} in plain Python."""
    stored, before, out = {}, Counter(), {}
    for run in sorted({r.run_id for r in items}):
        for r in sorted((r for r in items if r.run_id == run), key=lambda r: r.page_no):
            old = stored.get((r.kind, r.item_id))
            if old is None or (r.updated_at and (old.updated_at is None or r.updated_at > old.updated_at)):
                stored[r.kind, r.item_id] = r
        now = Counter()
        for r in stored.values():
            if r.news_site in sites:
                day = r.published_at
                month = day and day.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
                now[r.kind, "topic_trend", month, None, topic(r.summary)] += 1
                now[r.kind, "topic_seasonality", None, day and day.month, topic(r.summary)] += 1
                now[r.kind, "source_ranking", None, None, r.news_site] += 1
        out |= {(run, *g): (now[g] - before[g], now[g]) for g in now.keys() | before.keys() if now[g] != before[g]}
        before = now
    return out


def as_dict(changes):
    rows = changes.select("run_id", *report_updates.GROUP, "change", "total").collect()
    found = {tuple(r[:6]): tuple(r[6:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def some_runs(spark):
    """The first runs of the odd rows and some later ones, which bring edits."""
    inp = Inputs(spark, data_dir("sf0.001"))
    runs = sorted(r.run_id for r in inp.feed_items.select("run_id").distinct().collect())
    chosen = runs[:3] + runs[60:62] + runs[-2:]
    items = inp.feed_items.where(F.col("run_id").isin(chosen)).select(*reports.COUNTED_COLUMNS)
    rows = items.collect()
    sites = {r.name for r in inp.site_lookup.collect()}
    return inp, items, chosen, recount(rows, sites)


def test_changes_equal_a_recount_after_every_run(spark, some_runs):
    inp, items, _, want = some_runs
    assert any(total == 0 for _, total in want.values()) and any(change < 0 for change, _ in want.values())
    assert as_dict(reports.update_reports(items, inp, scratch_dir(spark, "test_reports_once"))) == want


def test_steps_repeats_and_a_stop_give_the_same_changes(spark, some_runs):
    inp, items, runs, want = some_runs
    folder = scratch_dir(spark, "test_reports_steps")
    reports.update_reports(items.where(F.col("run_id").isin(runs[:2])), inp, folder)
    versions = spark.read.parquet(f"{folder}/versions").collect()
    reports.update_reports(items.where(F.col("run_id") == runs[2]), inp, folder)
    # As if the last update had stopped before it stored its versions.
    spark.createDataFrame(versions, report_updates.VERSION_COLUMNS).write.mode("overwrite").parquet(f"{folder}/versions")
    reports.update_reports(items.where(F.col("run_id").isin(runs[2:])), inp, folder)
    again = reports.update_reports(items.where(F.col("run_id").isin(runs[1:4])), inp, folder)
    assert as_dict(again) == want
    last = {}
    for (run, kind, report, month, _, name), (_, total) in sorted(want.items(), key=lambda kv: kv[0][0]):
        if (kind, report) == ("article", "topic_trend"):
            last[month, name] = total
    got = report_updates.read_report(spark, folder, "article", "topic_trend").collect()
    assert {(r.month, r.name): r.total for r in got} == {group: total for group, total in last.items() if total}
