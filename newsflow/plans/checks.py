"""Check jobs: keys, orphans, widths, item validation and site-name hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import checks as ck
from newsflow.plans.inputs import Inputs
from newsflow.plans.sql_common import CURRENT_ITEMS_CTE, DIM_NAMES_CTE
from newsflow.session import scratch_dir
from newsflow.sources.warehouse import ParquetStore


def landing_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """(kind, item_id, run_id) keys a landing run stored more than once."""
    items = Inputs(spark, root).feed_items
    return ck.key_violations(items, ("kind", "item_id", "run_id"))


def fact_orphan_sources(spark: SparkSession, root: str) -> DataFrame:
    """Current items whose site name has no dimension member: the rows fact loads drop."""
    inp = Inputs(spark, root)
    cur = inp.current(columns=("kind", "item_id", "updated_at", "fetched_at", "run_id", "page_no", "news_site"))
    return ck.orphans(cur, inp.site_dim, "news_site", "name").select("kind", "item_id", "news_site")


def fact_width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact values wider than their warehouse column."""
    facts = Inputs(spark, root).facts()
    return ck.width_violations(facts, ("kind", "item_id"))


def item_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes valid current items on and rule breakers to a quarantine table;
    returns the quarantine rows (kind, item_id, rule)."""
    inp = Inputs(spark, root)
    valid, bad = ck.split_valid(inp.current())
    store = ParquetStore(spark, scratch_dir(spark, "quarantine"))
    bad.write.mode("overwrite").parquet(store.path("item_quarantine"))
    valid.write.mode("overwrite").parquet(store.path("valid_items"))
    return store.read("item_quarantine")


def _normal_form(c):
    """Site name without outer white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def site_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Item site names missing the dimension only by outer spaces or letter case."""
    inp = Inputs(spark, root)
    dim = inp.site_dim.where(F.col("name").isNotNull()).select("name").distinct()
    cur = inp.current(columns=("kind", "item_id", "updated_at", "fetched_at", "run_id", "page_no", "news_site"))
    counts = cur.where(F.col("news_site").isNotNull()).groupBy("news_site").agg(F.count(F.lit(1)).alias("items"))
    unmatched = counts.join(dim.withColumnRenamed("name", "news_site"), "news_site", "left_anti")
    canon = dim.groupBy(_normal_form(F.col("name")).alias("_norm")).agg(F.min("name").alias("canonical"))
    return (
        unmatched.withColumn("_norm", _normal_form(F.col("news_site")))
        .join(canon, "_norm")
        .select("news_site", "canonical", "items")
    )


def source_dim_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Site names stored under several keys, with all keys and the one to keep."""
    dim = Inputs(spark, root).table("source_dim")
    return (
        dim.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("source_id")).alias("ids"), F.min("source_id").alias("keep_id"))
        .where(F.size("ids") > 1)
    )


def dormant_catalog_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites of the latest non-empty catalog that no current item carries."""
    inp = Inputs(spark, root)
    cat = inp.table("site_catalog").where(F.size("news_sites") > 0)
    latest = cat.agg(F.max_by("news_sites", F.struct("fetched_at", "snapshot_id")).alias("news_sites"))
    names = latest.select(F.explode("news_sites").alias("name")).where(F.col("name").isNotNull()).distinct()
    cur = inp.current(columns=("kind", "item_id", "updated_at", "fetched_at", "run_id", "page_no", "news_site"))
    seen = cur.select(F.col("news_site").alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.join(seen, "name", "left_anti")


# DuckDB SQL stating the expected result over the raw tables.
REPEATED_LANDING_KEYS_SQL = """SELECT kind, item_id, run_id, count(*) AS rows FROM feed_items
GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_SITE_ITEMS_SQL = f"""WITH {CURRENT_ITEMS_CTE}, {DIM_NAMES_CTE}
SELECT kind, item_id, news_site FROM cur
WHERE news_site IS NOT NULL AND news_site NOT IN (SELECT name FROM dim_names WHERE name IS NOT NULL)"""

QUARANTINED_ITEM_RULES_SQL = f"""WITH {CURRENT_ITEMS_CTE}
SELECT kind, item_id, rule FROM (
  SELECT kind, item_id, unnest([
    CASE WHEN title IS NULL THEN 'null_title' END,
    CASE WHEN url IS NULL THEN 'null_url' END,
    CASE WHEN url IS NOT NULL AND NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'bad_url' END,
    CASE WHEN published_at IS NULL THEN 'null_published' END,
    CASE WHEN updated_at < published_at THEN 'edit_before_publish' END,
    CASE WHEN news_site IS NULL THEN 'null_site' END,
    CASE WHEN summary IS NULL OR regexp_replace(summary, '\\s', '', 'g') = '' THEN 'blank_summary' END]) AS rule
  FROM cur)
WHERE rule IS NOT NULL"""

DUPLICATE_SITE_NAMES_SQL = """SELECT name, list_sort(list(source_id)) AS ids, min(source_id) AS keep_id
FROM source_dim WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1"""

DORMANT_SITES_SQL = f"""WITH {CURRENT_ITEMS_CTE},
latest AS (SELECT news_sites FROM site_catalog WHERE len(news_sites) > 0
           ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1)
SELECT DISTINCT name FROM (SELECT unnest(news_sites) AS name FROM latest)
WHERE name IS NOT NULL AND name NOT IN (SELECT news_site FROM cur WHERE news_site IS NOT NULL)"""
