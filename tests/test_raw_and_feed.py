"""Raw page files round trip, dirty page parsing and the paged feed source."""

from __future__ import annotations

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from newsflow.plans.inputs import Inputs
from newsflow.session import scratch_dir
from newsflow.sources import feed, raw_pages

# The scripted transport below runs on Python workers, which cannot import tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_raw_pages_round_trip(spark, small_dir):
    items = Inputs(spark, small_dir).feed_items
    folder = scratch_dir(spark, "test_raw_pages")
    raw_pages.write_pages(raw_pages.page_bodies(items), folder)
    files = raw_pages.read_page_files(spark, folder)
    back, quarantine = raw_pages.parse_pages(spark, files.withColumn("page_id", F.lit(0)), keep=("kind",))
    assert quarantine.count() == 0
    cols = ["kind", "title", "url", "news_site", "summary", "published_at", "updated_at", "featured", "launches"]
    got = sorted(tuple(r) for r in back.withColumnRenamed("id", "item_id").select("item_id", *cols).collect())
    want = sorted(tuple(r) for r in items.select("item_id", *cols).collect())
    assert got == want


def test_parse_dirty_pages(spark):
    # Made-up page bodies with the kinds of dirt landed files carry.
    good = json.dumps([
        {"id": 3000000000, "title": "A", "published_at": "2025-02-01T00:30:00+02:00", "updated_at": "bad",
         "featured": "yes", "extra": 1, "launches": [{"launch_id": "x"}], "events": []},
        {"id": 2, "title": "Bé", "published_at": "2025-02-01T00:30:00Z", "featured": True},
    ], indent=4)
    pages = spark.createDataFrame([(1, good), (2, good[:-20]), (3, "{}")], "page_id long, body string")
    items, quarantine = raw_pages.parse_pages(spark, pages)
    rows = {r.position: r for r in items.collect()}
    assert sorted(r.page_id for r in quarantine.collect()) == [2, 3]
    assert rows[0].id == 3000000000 and rows[0].featured is None and rows[0].updated_at is None
    assert rows[0].published_at == dt.datetime(2025, 1, 31, 22, 30)
    assert json.loads(rows[0].launches[0]) == {"launch_id": "x"}
    assert rows[1].title == "Bé" and rows[1].featured is True and rows[1].url is None


class ScriptedTransport:
    """Answers from a fixed script of (status, document) per request, then pages."""

    def __init__(self, total: int, statuses=()):
        self.total = total
        self.statuses = list(statuses)

    def __call__(self, url, params):
        if self.statuses:
            status = self.statuses.pop(0)
            if status != 200:
                return status, ""
        offset, limit = int(params.get("offset", 0)), int(params.get("limit", 500))
        ids = range(offset, min(offset + limit, self.total))
        nxt = None if offset + limit >= self.total else f"{url}?offset={offset + limit}"
        return 200, json.dumps({"count": self.total, "next": nxt, "results": [{"id": i, "title": str(i)} for i in ids]})


def test_feed_pages_of_500(spark):
    df = feed.read_feed(spark, "https://feed.invalid/articles/", ScriptedTransport(1200), sleep=lambda s: None)
    sizes = sorted(r["count"] for r in df.groupBy("page_no").count().collect())
    assert sizes == [200, 500, 500]
    assert df.select("id").distinct().count() == 1200


class OneRecordTransport:
    """Serves one made-up item."""

    def __init__(self, item: dict):
        self.item = item

    def __call__(self, url, params):
        return 200, json.dumps({"count": 1, "next": None, "results": [self.item]})


def test_empty_feed_has_no_rows(spark):
    df = feed.read_feed(spark, "https://feed.invalid/blogs/", ScriptedTransport(0), sleep=lambda s: None)
    assert df.count() == 0


def test_rate_limit_back_off():
    waits = []
    doc = feed.fetch(ScriptedTransport(3, [429, 429, 200]), "u", {"offset": 0, "limit": 500}, sleep=waits.append)
    assert waits == [1, 2] and len(doc["results"]) == 3


def test_rate_limit_exhaustion_raises():
    waits = []
    with pytest.raises(feed.FeedError):
        feed.fetch(ScriptedTransport(3, [429] * 5), "u", {}, sleep=waits.append)
    assert waits == [1, 2, 4, 8, 16]


@pytest.mark.parametrize("status", [500, 204, 502])
def test_other_errors_raise_without_retry(status):
    waits = []
    with pytest.raises(feed.FeedError):
        feed.fetch(ScriptedTransport(3, [status]), "u", {}, sleep=waits.append)
    assert waits == []


def test_workers_get_few_pages_at_a_time(spark):
    """An Arrow batch would hold all pages of a partition, up to 10,000."""
    pages = spark.range(3).selectExpr("id AS page_id", "'[{\"id\": 1}]' AS body")
    plan = raw_pages.split_pages(pages, ("page_id",))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "Arrow" not in plan


def test_workers_hold_a_bounded_number_of_pages(spark):
    """Rows come in batches; a worker has read a whole batch before it splits its first page."""
    setting = "spark.sql.execution.python.udf.maxRecordsPerBatch"
    spark.conf.unset(setting)
    pages = spark.range(3).selectExpr("id AS page_id", "'[{\"id\": 1}]' AS body")
    split = raw_pages.split_pages(pages, ("page_id",))
    assert int(spark.conf.get(setting)) == raw_pages.PAGES_AT_A_TIME <= 10
    assert [len(r._records) for r in split.collect()] == [1, 1, 1]


def test_workers_return_places_instead_of_texts():
    """A page may hold any number of records, and lists of their texts would take as much memory again."""
    # Made-up bodies with characters of one to four bytes.
    body = ' [ {"a": "é…🚀"} ,\n"ü", [1, {"b": 2.50}] ] '
    places = raw_pages.record_places.func(body)
    assert [body.encode()[at - 1:at - 1 + size].decode() for at, size in places] == raw_pages.split_records(body)
    assert len(places) == 3 and raw_pages.record_places.func("[]") == []
    assert [raw_pages.record_places.func(b) for b in (None, "{}", body[:-3])] == [None] * 3


def test_records_are_cut_out_as_they_stand(spark):
    # Made-up pages; the one added last has a byte that is no UTF-8.
    bodies = [' [ {"a": "é…🚀"} ,\n"ü", 1.50 ]\n', "[]", "[1", None]
    pages = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "page_id long, body string").unionByName(
        spark.sql("SELECT 4L AS page_id, CAST(X'5B22FF222C22C3A9225D' AS STRING) AS body"))
    split = raw_pages.split_pages(pages, ("page_id",))
    want = {i: raw_pages.split_records(b) for i, b in enumerate(bodies)} | {4: ['"\ufffd"', '"é"']}
    assert {r.page_id: r._records for r in split.collect()} == want
    got = {(r.page_id, r.position): r.text for r in raw_pages.each_record(split, ("page_id",), "text").collect()}
    assert got == {(i, n): t for i, texts in want.items() for n, t in enumerate(texts or [])}


def test_pages_are_split_once(spark):
    """Each Python step of a task has a worker of its own, with pages of its own."""
    pages = spark.range(3).selectExpr("id AS page_id", "'[{\"id\": 1}]' AS body")
    items, _ = raw_pages.parse_pages(spark, pages)
    plan = items.where("id IS NOT NULL")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1
