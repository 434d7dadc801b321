"""Analytics jobs over the facts of all kinds and over current items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators import analytics as an
from newsflow.operators import enrich as en
from newsflow.plans.inputs import Inputs
from newsflow.plans.sql_common import CURRENT_ITEMS_CTE, FACT_KEYWORDS_CTE, FACTS_CTES, fold_sql
from newsflow.session import scratch_dir
from newsflow.sources.tables import stop_word_array

ORDER = ("kind", "item_id", "updated_at", "fetched_at", "run_id", "page_no")


# Landed rows of a task that counts every term of its items.
TERM_TASK_ROWS = 5_000


def _folded_current(inp: Inputs, *extra, rows_per_task: int | None = None) -> DataFrame:
    cur = inp.current(columns=ORDER + ("summary",) + extra, rows_per_task=rows_per_task)
    return en.with_folded(cur, ("summary",))


def syndicated_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Current items sharing an exact folded summary with other items."""
    return an.syndicated(_folded_current(Inputs(spark, root)))


def source_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each source's first and last publication, fact count and active days."""
    inp = Inputs(spark, root)
    return an.source_first_last(inp.facts(need=()), inp.site_dim)


def topic_keyword_profile(spark: SparkSession, root: str) -> DataFrame:
    """The twenty keywords carried by most facts of each topic."""
    inp = Inputs(spark, root)
    return an.topic_keyword_profile(inp.facts(need=("key_words", "topic_id")), inp.topics())


def publish_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Facts per kind, ISO weekday and hour of publication."""
    return an.publish_time_profile(Inputs(spark, root).facts(need=()))


def keyword_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Keyword months at least three times the mean of the three months before."""
    return an.keyword_bursts(Inputs(spark, root).facts(need=("key_words",)))


def author_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items, sites and first publication per byline name."""
    inp = Inputs(spark, root)
    return an.author_counts(inp.current(columns=ORDER + ("authors", "news_site", "published_at")))


def launch_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Items linking each launch, their kinds and the first coverage."""
    inp = Inputs(spark, root)
    return an.launch_mentions(inp.current(columns=ORDER + ("launches", "published_at")))


def tfidf_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The five highest TF-IDF terms of each current item's summary."""
    inp = Inputs(spark, root)
    return an.tfidf_top_terms(_folded_current(inp, rows_per_task=TERM_TASK_ROWS), stop_word_array(inp.table("stop_words")))


def entity_source_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sources and facts mentioning each entity."""
    inp = Inputs(spark, root)
    return an.entity_source_reach(inp.facts(need=("entities",)), inp.site_dim)


def approx_distinct_keywords_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keywords per kind and month."""
    return an.approx_distinct_keywords(Inputs(spark, root).facts(need=("key_words",)))


def keyword_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Keywords carried by at least one percent of all facts."""
    return an.keyword_heavy_hitters(Inputs(spark, root).facts(need=("key_words",)))


def all_kinds_topic_trend(spark: SparkSession, root: str) -> DataFrame:
    """Facts per month, kind and topic."""
    inp = Inputs(spark, root)
    return an.kind_topic_trend(inp.facts(need=("topic_id",)), inp.topics())


def source_topic_mix(spark: SparkSession, root: str) -> DataFrame:
    """Facts per source and topic with the topic's share of the source."""
    inp = Inputs(spark, root)
    return an.source_topic_mix(inp.facts(need=("topic_id",)), inp.site_dim, inp.topics())


def source_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sources ranked by facts published in each month."""
    inp = Inputs(spark, root)
    return an.source_monthly_rank(inp.facts(need=()), inp.site_dim)


def source_rolling_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily facts per source with a trailing seven-day total."""
    inp = Inputs(spark, root)
    return an.source_rolling_activity(inp.facts(need=()), inp.site_dim)


def topic_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's monthly count and its change from the month before."""
    inp = Inputs(spark, root)
    return an.topic_month_over_month(inp.facts(need=("topic_id",)), inp.topics())


def keyword_monthly_top(spark: SparkSession, root: str) -> DataFrame:
    """The ten keywords carried by most facts in each month."""
    return an.keyword_monthly_top(Inputs(spark, root).facts(need=("key_words",)))


def entity_monthly_top(spark: SparkSession, root: str) -> DataFrame:
    """The ten most mentioned entities in each month."""
    return an.entity_monthly_top(Inputs(spark, root).facts(need=("entities",)))


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Facts mentioning each pair of distinct entities together."""
    return an.entity_pairs(Inputs(spark, root).facts(need=("entities",)))


def topic_rule_word_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic rule: items, and items matched only inside longer words."""
    return an.topic_rule_word_audit(_folded_current(Inputs(spark, root)))


def item_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every edit of every item as a dated version; written as a history table."""
    inp = Inputs(spark, root)
    history = an.version_history(inp.feed_items.select(*ORDER, "title", "summary"))
    path = scratch_dir(spark, "item_version_history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# DuckDB SQL stating the expected result over the raw tables.
_DATED = "month_start AS (SELECT *, CAST(date_trunc('month', published_at) AS TIMESTAMP) AS month FROM facts)"

SYNDICATED_GROUPS_SQL = f"""WITH {CURRENT_ITEMS_CTE},
texts AS (SELECT kind, item_id, {fold_sql('summary')} AS s FROM cur),
valid AS (SELECT * FROM texts WHERE s IS NOT NULL AND regexp_replace(s, '\\s', '', 'g') <> '')
SELECT kind, item_id,
       first_value(kind) OVER g AS first_kind, first_value(item_id) OVER g AS first_item_id, count(*) OVER (PARTITION BY s) AS copies
FROM valid
WINDOW g AS (PARTITION BY s ORDER BY kind, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY count(*) OVER (PARTITION BY s) > 1"""

SOURCE_FIRST_LAST_SQL = f"""WITH {FACTS_CTES}
SELECT source, count(*) AS items, min(published_at) AS first_published, max(published_at) AS last_published,
       count(DISTINCT CAST(published_at AS DATE)) AS active_days
FROM facts GROUP BY source"""

TOPIC_KEYWORD_TOP20_SQL = f"""WITH {FACTS_CTES}, {FACT_KEYWORDS_CTE},
counts AS (SELECT t.name AS topic, keyword, count(*) AS items
           FROM fact_kw JOIN facts USING (kind, item_id) JOIN topics t USING (topic_id) GROUP BY ALL)
SELECT topic, CAST(rank AS INTEGER) AS rank, keyword, items FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY items DESC, keyword) AS rank FROM counts)
WHERE rank <= 20"""

PUBLISH_WEEKDAY_HOUR_SQL = f"""WITH {FACTS_CTES}
SELECT kind, CAST(isodow(published_at) AS INTEGER) AS weekday, CAST(hour(published_at) AS INTEGER) AS hour,
       count(*) AS total
FROM facts WHERE published_at IS NOT NULL GROUP BY ALL"""

KEYWORD_BURST_MONTHS_SQL = f"""WITH {FACTS_CTES}, {FACT_KEYWORDS_CTE}, {_DATED},
counts AS (SELECT keyword, month, count(*) AS items FROM fact_kw JOIN month_start USING (kind, item_id)
           WHERE published_at IS NOT NULL GROUP BY ALL)
SELECT c.keyword, c.month, c.items,
       coalesce((SELECT sum(p.items) FROM counts p WHERE p.keyword = c.keyword
                 AND p.month >= c.month - INTERVAL 3 MONTH AND p.month < c.month), 0) / 3.0 AS baseline
FROM counts c WHERE c.items >= 20
  AND c.items >= 3 * coalesce((SELECT sum(p.items) FROM counts p WHERE p.keyword = c.keyword
                 AND p.month >= c.month - INTERVAL 3 MONTH AND p.month < c.month), 0) / 3.0"""

AUTHOR_BYLINES_SQL = f"""WITH {CURRENT_ITEMS_CTE},
bylines AS (SELECT DISTINCT a.name AS author, kind, item_id, news_site, published_at
            FROM (SELECT kind, item_id, news_site, published_at, unnest(authors) AS a FROM cur)
            WHERE a.name IS NOT NULL)
SELECT author, count(*) AS items, count(DISTINCT news_site) AS sites, min(published_at) AS first_published
FROM bylines GROUP BY author"""

LAUNCH_COVERAGE_SQL = f"""WITH {CURRENT_ITEMS_CTE},
links AS (SELECT kind, item_id, published_at, unnest(launches) AS l FROM cur),
ids AS (SELECT DISTINCT kind, item_id, published_at, json_extract_string(l, '$.launch_id') AS launch_id
        FROM links WHERE json_valid(l) AND json_type(l, '$.launch_id') = 'VARCHAR')
SELECT launch_id, count(*) AS items, list_sort(list(DISTINCT kind)) AS kinds, min(published_at) AS first_published
FROM ids GROUP BY launch_id"""

KEYWORDS_OVER_ONE_PERCENT_SQL = f"""WITH {FACTS_CTES}, {FACT_KEYWORDS_CTE}
SELECT keyword, CAST(count(*) AS DOUBLE) AS items FROM fact_kw GROUP BY keyword
HAVING count(*) >= 0.01 * (SELECT count(*) FROM facts)"""

KIND_TOPIC_MONTHS_SQL = f"""WITH {FACTS_CTES}
SELECT CAST(date_trunc('month', published_at) AS TIMESTAMP) AS month, kind, t.name AS topic, count(*) AS total
FROM facts JOIN topics t USING (topic_id) GROUP BY ALL"""

SOURCE_TOPIC_SHARES_SQL = f"""WITH {FACTS_CTES}
SELECT source, t.name AS topic, count(*) AS total,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM facts JOIN topics t USING (topic_id) GROUP BY source, t.name"""

SOURCE_MONTH_RANKS_SQL = f"""WITH {FACTS_CTES}
SELECT CAST(date_trunc('month', published_at) AS TIMESTAMP) AS month, source, count(*) AS total,
       CAST(rank() OVER (PARTITION BY date_trunc('month', published_at) ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM facts WHERE published_at IS NOT NULL GROUP BY date_trunc('month', published_at), source"""

SOURCE_SEVEN_DAY_TOTALS_SQL = f"""WITH {FACTS_CTES},
daily AS (SELECT source, CAST(published_at AS DATE) AS day, count(*) AS items
          FROM facts WHERE published_at IS NOT NULL GROUP BY ALL)
SELECT source, day, items,
       CAST(sum(items) OVER (PARTITION BY source ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling_7d
FROM daily"""

TOPIC_MONTH_CHANGES_SQL = f"""WITH {FACTS_CTES},
counts AS (SELECT t.name AS topic, CAST(date_trunc('month', published_at) AS TIMESTAMP) AS month, count(*) AS total
           FROM facts JOIN topics t USING (topic_id) WHERE published_at IS NOT NULL GROUP BY ALL)
SELECT c.topic, c.month, c.total, coalesce(p.total, 0) AS prev_total, c.total - coalesce(p.total, 0) AS change
FROM counts c LEFT JOIN counts p ON p.topic = c.topic AND p.month = c.month - INTERVAL 1 MONTH"""

MONTHLY_TOP10_KEYWORDS_SQL = f"""WITH {FACTS_CTES}, {FACT_KEYWORDS_CTE}, {_DATED},
counts AS (SELECT month, keyword, count(*) AS items FROM fact_kw JOIN month_start USING (kind, item_id)
           WHERE published_at IS NOT NULL GROUP BY ALL)
SELECT month, CAST(rank AS INTEGER) AS rank, keyword, items FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY items DESC, keyword) AS rank FROM counts)
WHERE rank <= 10"""

ITEM_VERSIONS_SQL = """WITH versions AS (
  SELECT kind, item_id, updated_at, min(run_id) AS first_run_id,
         arg_max({'title': title, 'summary': summary},
                 (fetched_at, run_id, page_no, title IS NOT NULL, summary IS NOT NULL,
                  coalesce(title, ''), coalesce(summary, ''))) AS text
  FROM feed_items GROUP BY kind, item_id, updated_at)
SELECT kind, item_id, CAST(row_number() OVER w AS INTEGER) AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY kind, item_id) AS is_current,
       first_run_id, text.title AS title, text.summary AS summary
FROM versions WINDOW w AS (PARTITION BY kind, item_id ORDER BY updated_at NULLS FIRST)"""
