"""Report jobs: topic trend, seasonality and source ranking per content kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import enrich as en
from newsflow.operators import report_updates
from newsflow.operators import reports as rp
from newsflow.plans.inputs import Inputs
from newsflow.plans.sql_common import FACTS_CTES
from newsflow.session import scratch_dir


def _trend(spark, root, kind):
    inp = Inputs(spark, root)
    return rp.topic_trend(inp.facts((kind,), need=("topic_id",)), inp.topics())


def _seasonality(spark, root, kind):
    inp = Inputs(spark, root)
    return rp.topic_seasonality(inp.facts((kind,), need=("topic_id",)), inp.topics())


def _ranking(spark, root, kind):
    inp = Inputs(spark, root)
    return rp.source_ranking(inp.facts((kind,), need=()), inp.site_dim)


def article_topic_trend(spark: SparkSession, root: str) -> DataFrame:
    """Articles per calendar month and topic, newest month first."""
    return _trend(spark, root, "article")


def blog_topic_trend(spark: SparkSession, root: str) -> DataFrame:
    """Blogs per calendar month and topic, newest month first."""
    return _trend(spark, root, "blog")


def report_topic_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reports per calendar month and topic, newest month first."""
    return _trend(spark, root, "report")


def article_topic_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Articles per month of the year (years pooled) and topic."""
    return _seasonality(spark, root, "article")


def blog_topic_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Blogs per month of the year (years pooled) and topic."""
    return _seasonality(spark, root, "blog")


def report_topic_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Reports per month of the year (years pooled) and topic."""
    return _seasonality(spark, root, "report")


def article_source_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All-time articles per source name, largest first."""
    return _ranking(spark, root, "article")


def blog_source_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All-time blogs per source name, largest first."""
    return _ranking(spark, root, "blog")


def report_source_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All-time reports per source name, largest first."""
    return _ranking(spark, root, "report")


COUNTED_COLUMNS = ("kind", "item_id", "run_id", "page_no", "updated_at", "published_at", "news_site", "summary")


def update_reports(items: DataFrame, inp: Inputs, folder: str) -> DataFrame:
    """Bring the nine reports in ``folder`` up to date with the landing runs of ``items``;
    returns all changes that runs have made to them."""
    sites = inp.site_lookup.select(F.col("name").alias("news_site"), F.col("name").alias("source"))
    topics = inp.topics().withColumnRenamed("name", "topic")

    def describe(rows: DataFrame) -> DataFrame:
        tagged = en.with_topic(en.with_folded(rows, ("summary",)), rules=inp.rules, default=inp.default)
        return tagged.join(sites, "news_site", "left").join(F.broadcast(topics), "topic_id")

    report_updates.update_reports(items.select(*COUNTED_COLUMNS), folder, describe)
    return report_updates.read_changes(items.sparkSession, folder)


def incremental_reports(spark: SparkSession, root: str) -> DataFrame:
    """What each landing run changed in the topic and source reports of each kind, edits
    included, with each changed group's count after the run."""
    inp = Inputs(spark, root)
    changes = update_reports(inp.feed_items, inp, scratch_dir(spark, "reports"))
    return changes.select("run_id", "kind", "report", "month", "month_of_year", "name", "change", "total")


# DuckDB SQL stating the expected result over the raw tables, one per report.
def _trend_sql(kind: str) -> str:
    return f"""WITH {FACTS_CTES}
SELECT CAST(date_trunc('month', published_at) AS TIMESTAMP) AS month, t.name AS topic, count(*) AS total
FROM facts f JOIN topics t USING (topic_id) WHERE f.kind = '{kind}'
GROUP BY ALL ORDER BY month DESC NULLS LAST, total DESC, topic"""


def _seasonality_sql(kind: str) -> str:
    return f"""WITH {FACTS_CTES}
SELECT CAST(month(published_at) AS INTEGER) AS month_of_year, t.name AS topic, count(*) AS total
FROM facts f JOIN topics t USING (topic_id) WHERE f.kind = '{kind}'
GROUP BY ALL ORDER BY month_of_year DESC NULLS LAST, total DESC, topic"""


def _ranking_sql(kind: str) -> str:
    return f"""WITH {FACTS_CTES}
SELECT source, count(*) AS total FROM facts WHERE kind = '{kind}'
GROUP BY source ORDER BY total DESC, source"""


ARTICLE_TOPIC_TREND_SQL = _trend_sql("article")
BLOG_TOPIC_TREND_SQL = _trend_sql("blog")
REPORT_TOPIC_TREND_SQL = _trend_sql("report")
ARTICLE_TOPIC_SEASONALITY_SQL = _seasonality_sql("article")
BLOG_TOPIC_SEASONALITY_SQL = _seasonality_sql("blog")
REPORT_TOPIC_SEASONALITY_SQL = _seasonality_sql("report")
ARTICLE_SOURCE_RANKING_SQL = _ranking_sql("article")
BLOG_SOURCE_RANKING_SQL = _ranking_sql("blog")
REPORT_SOURCE_RANKING_SQL = _ranking_sql("report")
