"""Jobs on current item versions: selection and per-item text enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import enrich as en
from newsflow.plans.inputs import Inputs
from newsflow.plans.sql_common import CURRENT_ITEMS_CTE, TOPIC_CASE, TOPIC_NAMES_CTE, fold_sql

ORDER_COLUMNS = ("kind", "item_id", "updated_at", "fetched_at", "run_id", "page_no")
ITEM_COLUMNS = (
    "kind", "item_id", "run_id", "page_no", "page_key", "fetched_at", "title", "authors", "url",
    "image_url", "news_site", "summary", "published_at", "updated_at", "featured", "launches", "events",
)


def item_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every item, all columns unchanged."""
    return Inputs(spark, root).current().select(*ITEM_COLUMNS)


def item_text_fold(spark: SparkSession, root: str) -> DataFrame:
    """Current items with title and summary ASCII-folded."""
    cur = Inputs(spark, root).current(columns=ORDER_COLUMNS + ("title", "summary"))
    return en.with_folded(cur).select("kind", "item_id", "title", "summary")


def _folded_summaries(inp: Inputs) -> DataFrame:
    cur = inp.current(columns=ORDER_COLUMNS + ("summary",))
    return en.with_folded(cur, ("summary",)).select("kind", "item_id", "summary")


def item_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct non-stop-word tokens of each current item's folded summary."""
    inp = Inputs(spark, root)
    return en.with_keywords(_folded_summaries(inp), inp.table("stop_words")).select("kind", "item_id", "key_words")


def item_entities(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer people, organizations and places in each current item's folded summary."""
    inp = Inputs(spark, root)
    return en.with_entities(_folded_summaries(inp), inp.table("entity_gazetteer")).select(
        "kind", "item_id", "entities"
    )


def item_topic(spark: SparkSession, root: str) -> DataFrame:
    """First matching topic rule of each current item, with the topic's name."""
    inp = Inputs(spark, root)
    tagged = en.with_topic(_folded_summaries(inp))
    return tagged.join(F.broadcast(inp.topics().withColumnRenamed("name", "topic")), "topic_id").select(
        "kind", "item_id", "topic_id", "topic"
    )


# DuckDB SQL stating the expected result over the raw tables.

CURRENT_ITEM_VERSIONS_SQL = f"""WITH {CURRENT_ITEMS_CTE}
SELECT kind, item_id, run_id, page_no, page_key, fetched_at, title, authors, url, image_url, news_site,
       summary, published_at, updated_at, featured, launches, events
FROM cur"""

FOLDED_TEXT_SQL = f"""WITH {CURRENT_ITEMS_CTE}
SELECT kind, item_id, {fold_sql('title')} AS title, {fold_sql('summary')} AS summary FROM cur"""

ITEM_KEYWORDS_SQL = f"""WITH {CURRENT_ITEMS_CTE},
toks AS (
  SELECT kind, item_id, unnest(regexp_extract_all(lower({fold_sql('summary')}), '[a-z0-9_]{{2,}}')) AS tok FROM cur),
kw AS (
  SELECT kind, item_id, array_to_string(list_sort(list_distinct(list(tok))), ', ') AS key_words
  FROM toks WHERE tok NOT IN (SELECT lower(trim(word)) FROM stop_words WHERE word IS NOT NULL)
  GROUP BY kind, item_id)
SELECT c.kind, c.item_id, coalesce(kw.key_words, 'No keywords') AS key_words
FROM cur c LEFT JOIN kw USING (kind, item_id)"""

ITEM_TOPICS_SQL = f"""WITH {CURRENT_ITEMS_CTE}, {TOPIC_NAMES_CTE},
tagged AS (SELECT kind, item_id, {TOPIC_CASE} AS topic_id FROM (SELECT kind, item_id, lower({fold_sql('summary')}) AS s FROM cur))
SELECT kind, item_id, CAST(topic_id AS INTEGER) AS topic_id, t.name AS topic FROM tagged JOIN topics t USING (topic_id)"""
