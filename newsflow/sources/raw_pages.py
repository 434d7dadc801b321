"""Raw page files of the landing zone: one JSON array of feed items per page.

Writing groups landed rows by page and serializes each page's items as one
JSON array; reading parses page bodies against the declared item schema (no
inference), one row per array element. Both are bounded per group: a page
holds at most one API page of items.
"""

from __future__ import annotations

import json
from json.decoder import WHITESPACE

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.time import parse_iso_utc, utc_iso_text

SOCIALS = T.StructType([T.StructField(n, T.StringType()) for n in
                        ("x", "youtube", "instagram", "linkedin", "mastodon", "bluesky")])
AUTHORS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("socials", SOCIALS)]))

# The declared schema of one feed item as the API serves it; times stay text
# here and are parsed to UTC separately, so an offset is honoured.
ITEM_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", AUTHORS),
    T.StructField("url", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("news_site", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("featured", T.BooleanType()),
    T.StructField("launches", T.ArrayType(T.StringType())),
    T.StructField("events", T.ArrayType(T.StringType())),
])

ITEM_FIELDS = [f.name for f in ITEM_JSON_SCHEMA.fields]


def record_spans(body: str | None) -> list[tuple[int, int]] | None:
    """Start and end of each element of a JSON array in its text; null if the text is not
    a complete array."""
    # Numbers stay text: only where a record ends matters here.
    decoder, spans = json.JSONDecoder(strict=False, parse_int=str, parse_float=str), []
    skip = lambda at: WHITESPACE.match(body, at).end()
    try:
        at = skip(0)
        if body[at] != "[":
            return None
        at = skip(at + 1)
        while body[at] != "]":
            end = decoder.raw_decode(body, at)[1]
            spans.append((at, end))
            at = skip(end)
            if body[at] == ",":
                at = skip(at + 1)
            elif body[at] != "]":
                return None
        # Text after the array makes it no array.
        return spans if skip(at + 1) == len(body) else None
    except (TypeError, IndexError, ValueError, RecursionError):
        return None


def split_records(body: str | None) -> list[str] | None:
    """The elements of a JSON array, each exactly as it stands in the text; null if the
    text is not a complete array."""
    spans = record_spans(body)
    return None if spans is None else [body[start:end] for start, end in spans]


PLACES = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "size")]))


@F.udf(PLACES, useArrow=False)
def record_places(body: str | None) -> list[tuple[int, int]] | None:
    """:func:`record_spans` of a page body in bytes of UTF-8, counted from 1.

    Without Arrow, workers get at most :data:`PAGES_AT_A_TIME`. An Arrow batch would hold up to
    10,000 pages, several GB of text."""
    spans = record_spans(body)
    if spans is None:
        return None
    places, last, at = [], 0, 1
    for start, end in spans:
        # Only brackets, commas and white space stand between records, one byte each.
        at += start - last
        size = len(body[start:end].encode())
        places.append((at, size))
        last, at = end, at + size
    return places


def record_texts(body: str) -> F.Column:
    """:func:`split_records` of the column ``body``.

    Python workers only tell where the records stand. Their texts are cut out of the page outside
    of the workers, which would otherwise hold every page several times over."""
    text = F.make_valid_utf8(body)
    # In an array of one, the page's bytes are not copied again for every record.
    page = F.array(F.struct(text.cast("binary").alias("bytes"), record_places(text).alias("places")))
    cut = lambda p: F.transform(p["places"], lambda r: F.substring(p["bytes"], r["start"], r["size"]).cast("string"))
    return F.transform(page, cut)[0]


# Pages that a Python worker holds at once, each as sent and as text.
PAGES_AT_A_TIME = 1
_ROWS_AT_A_TIME = "spark.sql.execution.python.udf.maxRecordsPerBatch"


def parse_pages(spark: SparkSession, pages: DataFrame, key: str = "page_id", keep=()) -> tuple[DataFrame, DataFrame]:
    """(items, quarantine) from page files with a ``body`` column.

    items: one row per array element with ``key``, ``position`` (0-based), the
    item fields (times as UTC ``timestamp_ntz``) and the ``keep`` columns. Each record is
    parsed by itself; one that is no object has null fields and costs no other record.
    quarantine: ``key`` and the ``keep`` columns of bodies that are not one
    complete JSON array.
    """
    return parse_split_pages(spark, split_pages(pages, (key, *keep)), (key, *keep))


def split_pages(pages: DataFrame, columns) -> DataFrame:
    """``columns`` of each page with ``_records``, the texts of its records; null for a body
    that is not one complete JSON array.

    Lowers the session's number of rows that Python functions without Arrow get at a time. It stays
    lowered, since the pages are read when the result is."""
    conf = pages.sparkSession.conf
    if int(conf.get(_ROWS_AT_A_TIME)) > PAGES_AT_A_TIME:
        conf.set(_ROWS_AT_A_TIME, PAGES_AT_A_TIME)
    return pages.select(*columns, record_texts("body").alias("_records"))


def each_record(split: DataFrame, columns, name: str = "_record") -> DataFrame:
    """``columns``, ``position`` (0-based) and text of every record in the result of :func:`split_pages`."""
    # Spark adds a filter on a column that is exploded as it stands, and would split every page twice.
    records = F.coalesce("_records", F.array().cast("array<string>"))
    return split.select(*columns, F.posexplode(records).alias("position", name))


def parse_split_pages(spark: SparkSession, split: DataFrame, columns) -> tuple[DataFrame, DataFrame]:
    """:func:`parse_pages` of the result of :func:`split_pages`, which callers may keep."""
    # An array inside the page is no record either, though the parser would take its first element.
    record = F.when(F.col("_record").startswith("{"), F.col("_record"))
    parsed = each_record(split, columns).select(
        *columns, "position",
        # Exploding an array of one keeps the parse from being repeated for every field.
        F.explode(F.array(F.from_json(record, ITEM_JSON_SCHEMA, {"mode": "PERMISSIVE"}))).alias("_i"),
    )
    items = parsed.select(
        *columns, F.col("position").cast("int"),
        *[
            parse_iso_utc(F.col(f"_i.{f}"), spark).alias(f) if f in ("published_at", "updated_at")
            else F.col(f"_i.{f}").alias(f)
            for f in ITEM_FIELDS
        ],
    )
    quarantine = split.where(F.col("_records").isNull()).select(*columns)
    return items, quarantine


def page_bodies(items: DataFrame, page_key=("kind", "run_id", "page_no"), id_col: str = "item_id") -> DataFrame:
    """One row per page: the page key, ``records`` and ``body``, the page's
    items as one JSON array with times written as ISO-8601 UTC text."""
    fields = [
        F.col(id_col).alias("id") if f == "id"
        else utc_iso_text(F.col(f)).alias(f) if f in ("published_at", "updated_at")
        else F.col(f)
        for f in ITEM_FIELDS
    ]
    return items.groupBy(*page_key).agg(
        F.count(F.lit(1)).alias("records"),
        F.to_json(F.collect_list(F.struct(*fields))).alias("body"),
    )


def write_pages(bodies: DataFrame, folder: str, page_key=("kind", "run_id", "page_no")) -> None:
    """Write each page body as its own text file under ``kind=/run_id=/page_no=``
    folders, so no page can overwrite another. Landing a page again replaces that page alone."""
    (
        bodies.select(*page_key, "body")
        .repartition(*page_key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*page_key)
        .text(folder)
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Page files as rows: the folder's partition columns and the whole file as ``body``."""
    return spark.read.text(folder, wholetext=True).withColumnRenamed("value", "body")


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, kind, fetched_at, body) of all page files of a landing folder. Ids name
    kind, run and page and sort in that order; a page counts as fetched when it was written."""
    pages = spark.read.text(folder, wholetext=True)
    return pages.select(
        F.format_string("%s/%012d/%08d", "kind", F.col("run_id").cast("bigint"), F.col("page_no").cast("bigint")).alias("page_id"),
        "kind", F.col("_metadata.file_modification_time").alias("fetched_at"), F.col("value").alias("body"),
    )
