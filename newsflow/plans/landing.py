"""Jobs on the landing: the request log, landed pages, refetches and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.functions.time import seconds_between, whole_hours_between
from newsflow.operators.versions import first_landings
from newsflow.plans.inputs import Inputs
from newsflow.plans.sql_common import FIRST_LANDING_CTE

# Request-log endpoints of the three content feeds and the kind each lands.
ENDPOINT_KINDS = {"articles": "article", "blogs": "blog", "reports": "report"}
RATE_LIMITED = 429
OK = 200
MAX_ATTEMPTS = 5


def _pages(log: DataFrame) -> DataFrame:
    """Per requested page (run, endpoint, page_no; the info page once): whether
    any request succeeded, the 429 count and the back-off waited."""
    return log.groupBy("run_id", "endpoint", "page_no").agg(
        F.max((F.col("status") == OK).cast("int")).alias("fetched"),
        F.sum((F.col("status") == RATE_LIMITED).cast("int")).alias("limited"),
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("status") == RATE_LIMITED, F.pow(F.lit(2), F.col("attempt") - 1).cast("bigint")))
        .alias("waited"),
    )


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per run and endpoint: pages requested, pages fetched, complete or failed."""
    return _completeness(Inputs(spark, root).table("fetch_log"))


def landing_gaps(log: DataFrame) -> DataFrame:
    """(day, endpoint, reason): days between the log's first and last run day on which an
    endpoint has no complete run. A run's id is its day as yyyymmdd; others are ignored."""
    text = F.col("run_id").cast("string")
    run_day = F.when(text.rlike(r"^\d{8}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd"))))
    runs = _completeness(log).withColumn("day", run_day).where(F.col("day").isNotNull()).select("day", "endpoint", "outcome")
    days = runs.agg(F.min("day").alias("_first"), F.max("day").alias("_last")).where(F.col("_first").isNotNull()).select(
        F.explode(F.sequence("_first", "_last")).alias("day")
    )
    due = days.select("day", F.explode(F.array(*[F.lit(e) for e in (*ENDPOINT_KINDS, "info")])).alias("endpoint"))
    return due.join(runs, ["day", "endpoint"], "left").where(F.coalesce("outcome", F.lit("")) != "complete").select(
        "day", "endpoint", F.coalesce("outcome", F.lit("no_run")).alias("reason")
    )


def landing_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an endpoint of the feed had no complete landing run, for alerting."""
    return landing_gaps(Inputs(spark, root).table("fetch_log"))


def _completeness(log: DataFrame) -> DataFrame:
    return (
        _pages(log).groupBy("run_id", "endpoint")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("fetched").cast("bigint").alias("fetched_pages"))
        .withColumn("outcome", F.when(F.col("pages") == F.col("fetched_pages"), "complete").otherwise("failed"))
    )


def rate_limit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and endpoint: requests, 429s, retried and exhausted pages, back-off seconds."""
    pages = _pages(Inputs(spark, root).table("fetch_log"))
    return pages.groupBy("run_id", "endpoint").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("limited").cast("bigint").alias("rate_limited"),
        F.count(F.when(F.col("limited") > 0, 1)).alias("retried_pages"),
        F.count(F.when((F.col("limited") >= MAX_ATTEMPTS) & (F.col("fetched") == 0), 1)).alias("exhausted_pages"),
        F.coalesce(F.sum("waited"), F.lit(0)).cast("bigint").alias("wait_seconds"),
    )


def _endpoint_kind(col):
    expr = None
    for endpoint, kind in ENDPOINT_KINDS.items():
        expr = F.when(col == endpoint, kind) if expr is None else expr.when(col == endpoint, kind)
    return expr


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Pages fetched but never landed, and pages landed without a successful fetch."""
    inp = Inputs(spark, root)
    logged = (
        inp.table("fetch_log").where((F.col("status") == OK) & F.col("endpoint").isin(list(ENDPOINT_KINDS)))
        .select("run_id", _endpoint_kind(F.col("endpoint")).alias("kind"), "page_no").distinct()
        .withColumn("_logged", F.lit(True))
    )
    landed = inp.feed_items.select("run_id", "kind", "page_no").distinct().withColumn("_landed", F.lit(True))
    both = logged.join(landed, ["run_id", "kind", "page_no"], "full_outer")
    return both.where(F.col("_logged").isNull() | F.col("_landed").isNull()).select(
        "run_id", "kind", "page_no",
        F.when(F.col("_landed").isNull(), "missing_file").otherwise("unlogged_page").alias("issue"),
    )


def page_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed page file and each run's total per kind."""
    items = Inputs(spark, root).feed_items
    pages = items.groupBy("kind", "run_id", "page_no").agg(
        F.min("page_key").alias("page_key"), F.count(F.lit(1)).alias("records")
    )
    return pages.withColumn("run_total", F.sum("records").over(Window.partitionBy("kind", "run_id")))


def _item_runs(items: DataFrame) -> DataFrame:
    """Per item and run: the latest updated_at of the run (null lowest)."""
    return items.groupBy("kind", "item_id", "run_id").agg(F.max("updated_at").alias("run_updated"))


def refetch_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and kind: items new, edited since earlier runs, or unchanged."""
    runs = _item_runs(Inputs(spark, root).feed_items)
    w = Window.partitionBy("kind", "item_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = runs.withColumn("_earlier", F.count(F.lit(1)).over(w)).withColumn(
        "_prev_max", F.max("run_updated").over(w)
    )
    changed = (F.col("_earlier") > 0) & F.col("run_updated").isNotNull() & (
        F.col("_prev_max").isNull() | (F.col("run_updated") > F.col("_prev_max"))
    )
    return flagged.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("_earlier") == 0, 1)).alias("new_items"),
        F.count(F.when(changed, 1)).alias("changed"),
        F.count(F.when((F.col("_earlier") > 0) & ~changed, 1)).alias("unchanged"),
    )


def stale_version_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows older than a version an earlier run already landed."""
    items = Inputs(spark, root).feed_items.where(F.col("updated_at").isNotNull())
    runs = items.groupBy("kind", "item_id", "run_id").agg(
        F.collect_set("updated_at").alias("_versions"), F.max("updated_at").alias("_run_max")
    )
    w = Window.partitionBy("kind", "item_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = runs.withColumn("newest_seen", F.max("_run_max").over(w)).where(F.col("newest_seen").isNotNull())
    stale = F.array_max(F.filter("_versions", lambda v: v < F.col("newest_seen")))
    return seen.select("kind", "item_id", "run_id", stale.alias("updated_at"), "newest_seen").where(
        F.col("updated_at").isNotNull()
    )


def _first_landing_times(items: DataFrame) -> DataFrame:
    return first_landings(items.select("kind", "item_id", "run_id", "page_no", "fetched_at", "published_at"))


def _landing_start(items: DataFrame):
    """The first landing time of all, as a scalar subquery column."""
    return items.agg(F.min("fetched_at")).scalar()


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Items published in the landing period that landed over 48 hours later."""
    items = Inputs(spark, root).feed_items
    first = _first_landing_times(items).where(F.col("published_at") >= _landing_start(items))
    lag = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("fetched_at"))
    return first.where(lag > F.lit(48 * 3_600_000_000)).select(
        "kind", "item_id", "published_at", F.col("fetched_at").alias("first_fetched_at"),
        whole_hours_between(F.col("published_at"), F.col("fetched_at")).alias("lag_hours"),
    )


def future_dated_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose publication time lies after their first landing."""
    first = _first_landing_times(Inputs(spark, root).feed_items)
    return first.where(F.col("published_at") > F.col("fetched_at")).select(
        "kind", "item_id", "published_at", F.col("fetched_at").alias("first_fetched_at"),
        whole_hours_between(F.col("fetched_at"), F.col("published_at")).alias("ahead_hours"),
    )


def publication_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of publication-to-landing delay."""
    items = Inputs(spark, root).feed_items
    first = _first_landing_times(items).where(F.col("published_at") >= _landing_start(items))
    lag = seconds_between(F.col("published_at"), F.col("fetched_at"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return first.groupBy("kind").agg(q.alias("_q")).select(
        "kind", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p90"), F.col("_q")[2].alias("lag_p99")
    )


# DuckDB SQL stating the expected result over the raw tables.
_PAGES = """pages AS (
  SELECT run_id, endpoint, page_no, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS fetched,
         sum(CASE WHEN status = 429 THEN 1 ELSE 0 END) AS limited, count(*) AS requests,
         sum(CASE WHEN status = 429 THEN CAST(pow(2, attempt - 1) AS BIGINT) ELSE 0 END) AS waited
  FROM fetch_log GROUP BY run_id, endpoint, page_no)"""

RUN_COMPLETENESS_SQL = f"""WITH {_PAGES}
SELECT run_id, endpoint, count(*) AS pages, sum(fetched) AS fetched_pages,
       CASE WHEN count(*) = sum(fetched) THEN 'complete' ELSE 'failed' END AS outcome
FROM pages GROUP BY run_id, endpoint"""

RATE_LIMITS_SQL = f"""WITH {_PAGES}
SELECT run_id, endpoint, sum(requests) AS requests, sum(limited) AS rate_limited,
       count(*) FILTER (WHERE limited > 0) AS retried_pages,
       count(*) FILTER (WHERE limited >= 5 AND fetched = 0) AS exhausted_pages,
       sum(waited) AS wait_seconds
FROM pages GROUP BY run_id, endpoint"""

RECONCILED_PAGES_SQL = """WITH logged AS (
  SELECT DISTINCT run_id, CASE endpoint WHEN 'articles' THEN 'article' WHEN 'blogs' THEN 'blog' ELSE 'report' END AS kind,
         page_no FROM fetch_log WHERE status = 200 AND endpoint IN ('articles', 'blogs', 'reports')),
landed AS (SELECT DISTINCT run_id, kind, page_no FROM feed_items)
SELECT run_id, kind, page_no, 'missing_file' AS issue FROM (SELECT * FROM logged EXCEPT SELECT * FROM landed)
UNION ALL
SELECT run_id, kind, page_no, 'unlogged_page' FROM (SELECT * FROM landed EXCEPT SELECT * FROM logged)"""

PAGE_RECORDS_SQL = """SELECT kind, run_id, page_no, min(page_key) AS page_key, count(*) AS records,
       sum(count(*)) OVER (PARTITION BY kind, run_id) AS run_total
FROM feed_items GROUP BY kind, run_id, page_no"""

REFETCH_CHANGES_SQL = """WITH runs AS (
  SELECT kind, item_id, run_id, max(updated_at) AS u FROM feed_items GROUP BY ALL),
flagged AS (
  SELECT *, count(*) OVER w AS earlier, max(u) OVER w AS prev FROM runs
  WINDOW w AS (PARTITION BY kind, item_id ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT run_id, kind, count(*) AS items, count(*) FILTER (WHERE earlier = 0) AS new_items,
       count(*) FILTER (WHERE earlier > 0 AND u IS NOT NULL AND (prev IS NULL OR u > prev)) AS changed,
       count(*) FILTER (WHERE earlier > 0 AND NOT (u IS NOT NULL AND (prev IS NULL OR u > prev))) AS unchanged
FROM flagged GROUP BY run_id, kind"""

STALE_LANDINGS_SQL = """WITH runs AS (
  SELECT kind, item_id, run_id, max(updated_at) AS run_max FROM feed_items WHERE updated_at IS NOT NULL GROUP BY ALL),
seen AS (
  SELECT *, max(run_max) OVER (PARTITION BY kind, item_id ORDER BY run_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen FROM runs)
SELECT s.kind, s.item_id, s.run_id, max(f.updated_at) AS updated_at, s.newest_seen
FROM seen s JOIN feed_items f USING (kind, item_id, run_id)
WHERE f.updated_at < s.newest_seen GROUP BY s.kind, s.item_id, s.run_id, s.newest_seen"""

LATE_ARRIVALS_SQL = f"""WITH {FIRST_LANDING_CTE}
SELECT kind, item_id, published_at, fetched_at AS first_fetched_at,
       CAST(floor(date_diff('microsecond', published_at, fetched_at) / 3600000000) AS BIGINT) AS lag_hours
FROM first WHERE published_at >= (SELECT min(fetched_at) FROM feed_items)
  AND date_diff('microsecond', published_at, fetched_at) > 48 * 3600000000"""

FUTURE_DATED_SQL = f"""WITH {FIRST_LANDING_CTE}
SELECT kind, item_id, published_at, fetched_at AS first_fetched_at,
       CAST(floor(date_diff('microsecond', fetched_at, published_at) / 3600000000) AS BIGINT) AS ahead_hours
FROM first WHERE published_at > fetched_at"""

LANDING_GAPS_SQL = """WITH pages AS (
  SELECT run_id, endpoint, page_no, bool_or(status = 200) AS fetched FROM fetch_log GROUP BY ALL),
runs AS (
  SELECT CAST(try_strptime(CAST(run_id AS VARCHAR), '%Y%m%d') AS DATE) AS day, endpoint, bool_and(fetched) AS complete
  FROM pages WHERE run_id BETWEEN 10000000 AND 99999999 GROUP BY ALL),
known AS (SELECT * FROM runs WHERE day IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM known)
SELECT d.day, e.endpoint, CASE WHEN k.complete IS NULL THEN 'no_run' ELSE 'failed' END AS reason
FROM days d CROSS JOIN (VALUES ('articles'), ('blogs'), ('reports'), ('info')) e(endpoint)
LEFT JOIN known k ON k.day = d.day AND k.endpoint = e.endpoint
WHERE NOT coalesce(k.complete, false)"""
