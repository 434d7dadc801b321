"""The paged REST feed as a Spark data source, and landing its pages.

The driver asks the feed for its first page to learn the item count and plans
one partition per page offset; executors fetch their pages in parallel. Only
status 429 is retried, after waits of 1, 2, 4, 8 and 16 seconds (with five
attempts); running out of attempts or any other status raises, so a failed
fetch never looks like the end of the feed. The transport is replaceable.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from newsflow.sources import raw_pages

PAGE_SIZE = 500
MAX_ATTEMPTS = 5
RATE_LIMITED = 429
# Paging parameters of the first request: newest items first.
ORDERING = "-published_at"
FEED_ITEM_DDL = (
    "id bigint, title string, authors array<struct<name:string,socials:struct<x:string,youtube:string,"
    "instagram:string,linkedin:string,mastodon:string,bluesky:string>>>, url string, image_url string, "
    "news_site string, summary string, published_at string, updated_at string, featured boolean, "
    "launches array<string>, events array<string>"
)


class FeedError(RuntimeError):
    """The feed answered with an error, or kept rate-limiting past the last attempt."""


class HttpTransport:
    """GET over HTTP(S) with a timeout; returns (status, body text)."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def __call__(self, url: str, params: dict) -> tuple[int, str]:
        full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def fetch(transport, url: str, params: dict, sleep=time.sleep, max_attempts: int = MAX_ATTEMPTS) -> dict:
    """One document, retrying only on 429 with exponential back-off."""
    for attempt in range(1, max_attempts + 1):
        status, body = transport(url, params)
        if status == 200:
            return json.loads(body)
        if status != RATE_LIMITED:
            raise FeedError(f"{url} {params}: status {status}")
        sleep(2 ** (attempt - 1))
    raise FeedError(f"{url} {params}: still rate-limited after {max_attempts} attempts")


def _item_row(item: dict) -> tuple:
    def text_list(values):
        if values is None:
            return None
        return [v if isinstance(v, str) else json.dumps(v) for v in values]

    authors = item.get("authors")
    if authors is not None:
        authors = [
            (a.get("name"), None if a.get("socials") is None else tuple(
                a["socials"].get(k) for k in ("x", "youtube", "instagram", "linkedin", "mastodon", "bluesky")
            ))
            for a in authors
        ]
    featured = item.get("featured")
    return (
        item.get("id") if isinstance(item.get("id"), int) else None,
        item.get("title"), authors, item.get("url"), item.get("image_url"), item.get("news_site"),
        item.get("summary"), item.get("published_at"), item.get("updated_at"),
        featured if isinstance(featured, bool) else None,
        text_list(item.get("launches")), text_list(item.get("events")),
    )


class _PagePartition(InputPartition):
    def __init__(self, page_no: int, offset: int):
        super().__init__(page_no)
        self.page_no = page_no
        self.offset = offset


def feed_source(transport, sleep=time.sleep) -> type:
    """A data source class named ``newsfeed`` bound to ``transport``.

    Options: ``url`` (the feed endpoint), ``kind``, ``page_size``.
    Rows: page_no, position, the item fields (times as text) and ``record``, the item
    as JSON text with all that the feed served.
    """

    class FeedReader(DataSourceReader):
        def __init__(self, options):
            self.url = options["url"]
            self.page_size = int(options.get("page_size", PAGE_SIZE))

        def _params(self, offset: int) -> dict:
            return {"limit": self.page_size, "offset": offset, "ordering": ORDERING}

        def partitions(self):
            first = fetch(transport, self.url, self._params(0), sleep)
            total = first.get("count")
            if total is None:
                # No count in the envelope: probe offsets until an empty page.
                offsets, offset = [], 0
                while True:
                    page = first if offset == 0 else fetch(transport, self.url, self._params(offset), sleep)
                    if not page.get("results"):
                        break
                    offsets.append(offset)
                    if not page.get("next"):
                        break
                    offset += self.page_size
            else:
                offsets = list(range(0, int(total), self.page_size))
            return [_PagePartition(i + 1, off) for i, off in enumerate(offsets)]

        def read(self, partition):
            if partition is None:
                return
            page = fetch(transport, self.url, self._params(partition.offset), sleep)
            for pos, item in enumerate(page.get("results") or []):
                yield (partition.page_no, pos) + _item_row(item) + (json.dumps(item, ensure_ascii=False),)

    class FeedSource(DataSource):
        @classmethod
        def name(cls):
            return "newsfeed"

        def schema(self):
            return f"page_no int, position int, {FEED_ITEM_DDL}, record string"

        def reader(self, schema):
            return FeedReader(self.options)

    return FeedSource


def read_feed(spark: SparkSession, url: str, transport=None, page_size: int = PAGE_SIZE, sleep=time.sleep) -> DataFrame:
    """A whole paged feed as a DataFrame, one partition per page."""
    spark.dataSource.register(feed_source(transport or HttpTransport(), sleep))
    return spark.read.format("newsfeed").option("url", url).option("page_size", page_size).load()


def read_info(transport, url: str, sleep=time.sleep) -> dict:
    """The unpaged info document (site catalog), retrying on rate limits."""
    return fetch(transport, url, {}, sleep)


def land_feed(spark: SparkSession, kind: str, url: str, folder: str, run_id: int, transport=None,
              page_size: int = PAGE_SIZE, sleep=time.sleep) -> DataFrame:
    """Read a feed and land each page as one raw JSON array file under
    kind=/run_id=/page_no= folders; returns (kind, run_id, page_no, records) of the run.

    Records are landed as the feed served them, unknown fields and odd types included."""
    items = read_feed(spark, url, transport, page_size, sleep)
    ordered = F.array_sort(F.collect_list(F.struct("position", "record"))).getField("record")
    bodies = items.groupBy(F.lit(kind).alias("kind"), F.lit(run_id).cast("bigint").alias("run_id"), "page_no").agg(
        F.concat(F.lit("["), F.array_join(ordered, ","), F.lit("]")).alias("body")
    )
    raw_pages.write_pages(bodies, folder)
    return raw_pages.read_page_files(spark, folder).where((F.col("kind") == kind) & (F.col("run_id") == run_id)).select(
        "kind", F.col("run_id").cast("bigint"), F.col("page_no").cast("int"),
        F.json_array_length("body").cast("bigint").alias("records"),
    )


def land_info(spark: SparkSession, url: str, folder: str, run_id: int, transport=None, sleep=time.sleep) -> DataFrame:
    """Fetch the info document once and land it as one raw file for the run."""
    doc = read_info(transport or HttpTransport(), url, sleep)
    df = spark.createDataFrame([(run_id, json.dumps(doc, indent=4, ensure_ascii=False))], "run_id bigint, body string")
    df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").text(folder)
    return spark.read.text(folder, wholetext=True).select(
        F.col("run_id").cast("bigint"), F.length("value").alias("bytes"),
        F.get_json_object("value", "$.version").alias("version"),
        F.json_array_length(F.get_json_object("value", "$.news_sites")).alias("sites"),
    )
