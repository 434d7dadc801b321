"""Shared inputs of the jobs: raw tables and the intermediates many jobs build on.

An :class:`Inputs` belongs to one job run. It reads each raw table once and
builds the current item versions, the site dimension after the catalog load
and the enriched facts lazily, as DataFrame plans; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import text as tx
from newsflow.operators import enrich as en
from newsflow.operators import star
from newsflow.operators.versions import ITEM_KEY, latest_versions
from newsflow.sources.tables import read_table

# Columns of a current item the fact loads need.
FACT_INPUT_COLUMNS = (
    "kind", "item_id", "updated_at", "fetched_at", "run_id", "page_no",
    "title", "url", "news_site", "summary", "published_at",
)


class Inputs:
    def __init__(self, spark: SparkSession, root: str, rules=tx.TOPIC_RULES, default=tx.DEFAULT_TOPIC):
        self.spark = spark
        self.root = root
        # Topic rules of the facts, and the topic of items that match none.
        self.rules = rules
        self.default = default

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def feed_items(self) -> DataFrame:
        return self.table("feed_items")

    def current(self, kinds=None, columns=None, rows_per_task: int | None = None) -> DataFrame:
        """Current version of each item (optionally only some kinds and columns).

        With ``rows_per_task`` the items are dealt to tasks of about so many landed rows, for jobs
        that make many rows of each item: then more items mean more tasks, not larger ones."""
        items = self.feed_items
        if kinds is not None:
            items = items.where(F.col("kind").isin(list(kinds)))
        if columns is not None:
            items = items.select(*columns)
        if rows_per_task is not None:
            items = items.repartition(items.count() // rows_per_task + 1, *ITEM_KEY)
        return latest_versions(items)

    @cached_property
    def site_dim(self) -> DataFrame:
        """The site dimension after the catalog load (source_dim plus new names)."""
        return star.extend_dim(self.table("source_dim"), star.catalog_names(self.table("site_catalog")))

    @cached_property
    def site_lookup(self) -> DataFrame:
        return star.dim_lookup(self.site_dim)

    def enriched(self, items: DataFrame, need=en.ENRICHMENTS) -> DataFrame:
        return en.enrich(items, self.table("stop_words"), self.table("entity_gazetteer"), need, self.rules, self.default)

    def facts(self, kinds=None, lookup: DataFrame | None = None, need=en.ENRICHMENTS) -> DataFrame:
        """Enriched facts of all (or some) kinds: kind, item_id and the fact columns.

        The site lookup runs before enrichment so that dropped items are never
        enriched.
        """
        current = self.current(kinds, FACT_INPUT_COLUMNS)
        keyed = star.lookup_source(current, self.site_lookup if lookup is None else lookup)
        enriched = self.enriched(keyed, need)
        for col in en.ENRICHMENTS:
            if col not in need:
                enriched = enriched.withColumn(col, F.lit(None).cast("int" if col == "topic_id" else "string"))
        return star.to_fact(enriched)

    def topics(self) -> DataFrame:
        return star.topic_dim(self.spark, self.rules, self.default)
