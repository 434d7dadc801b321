"""Analytics over facts and current items: keyword, entity, source and topic
statistics.

Every aggregation is a grouped count or sketch with partial aggregation before
the shuffle, so a hot source, topic or keyword costs one partial row per task.
Per-group rankings run on already aggregated rows, whose groups are bounded by
the number of distinct keywords, entities or sources, never by item counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions import text as tx
from newsflow.functions.time import iso_weekday, month_start

ITEM_KEY = ("kind", "item_id")


def keyword_rows(facts: DataFrame, *extra) -> DataFrame:
    """One row per fact and keyword (keywords of a fact are distinct)."""
    return facts.select(*ITEM_KEY, *extra, F.explode(tx.split_list(F.col("key_words"), tx.NO_KEYWORDS)).alias("keyword"))


def entity_rows(facts: DataFrame, *extra) -> DataFrame:
    """One row per entity mention of a fact, repeats kept."""
    return facts.select(*ITEM_KEY, *extra, F.explode(tx.split_list(F.col("entities"), tx.NO_ENTITIES)).alias("entity"))


def top_n(df: DataFrame, group, order, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def with_source_name(facts: DataFrame, dim: DataFrame) -> DataFrame:
    return facts.join(dim.select("source_id", F.col("name").alias("source")), "source_id")


def with_topic_name(facts: DataFrame, topics: DataFrame) -> DataFrame:
    return facts.join(F.broadcast(topics.select("topic_id", F.col("name").alias("topic"))), "topic_id")


def syndicated(items: DataFrame) -> DataFrame:
    """Items sharing an exact (folded) summary with at least one other item.

    The group statistics are a partial aggregation per summary, joined back to
    the items; a summary copied onto a third of all items is split by adaptive
    skew-join handling rather than gathered into one task.
    """
    texts = items.where(F.col("summary").isNotNull() & (F.trim(F.regexp_replace("summary", r"\s", " ")) != ""))
    texts = texts.withColumn("_h", F.xxhash64("summary"))
    groups = (
        texts.groupBy("_h", "summary")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("kind", "item_id")).alias("_first"))
        .where(F.col("copies") > 1)
    )
    return texts.join(groups, ["_h", "summary"]).select(
        "kind", "item_id", F.col("_first.kind").alias("first_kind"), F.col("_first.item_id").alias("first_item_id"),
        "copies",
    )


def source_first_last(facts: DataFrame, dim: DataFrame) -> DataFrame:
    return with_source_name(facts, dim).groupBy("source").agg(
        F.count(F.lit(1)).alias("items"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.count_distinct(F.to_date("published_at")).alias("active_days"),
    )


def topic_keyword_profile(facts: DataFrame, topics: DataFrame, n: int = 20) -> DataFrame:
    counts = (
        keyword_rows(with_topic_name(facts, topics), "topic")
        .groupBy("topic", "keyword").agg(F.count(F.lit(1)).alias("items"))
    )
    return top_n(counts, ["topic"], [F.col("items").desc(), F.col("keyword").asc()], n).select(
        "topic", F.col("rank").cast("int"), "keyword", "items"
    )


def publish_time_profile(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("published_at").isNotNull())
        .groupBy("kind", iso_weekday(F.col("published_at")).cast("int").alias("weekday"),
                 F.hour("published_at").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total"))
    )


def monthly_keyword_counts(facts: DataFrame) -> DataFrame:
    dated = facts.where(F.col("published_at").isNotNull()).withColumn("month", month_start(F.col("published_at")))
    return keyword_rows(dated, "month").groupBy("keyword", "month").agg(F.count(F.lit(1)).alias("items"))


def keyword_bursts(facts: DataFrame, min_items: int = 20, factor: float = 3.0, lookback: int = 3) -> DataFrame:
    """Keyword months with at least ``min_items`` items and ``factor`` times the
    mean of the ``lookback`` preceding calendar months (missing months are 0).

    The preceding counts come from shifting each month's count forward by 1 to
    ``lookback`` months and summing per target month: an equi-join, no window.
    """
    counts = monthly_keyword_counts(facts)
    shifted = counts.select(
        "keyword", F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("_k"), "month", "items"
    ).select("keyword", F.add_months(F.to_date("month"), F.col("_k")).cast("timestamp_ntz").alias("month"),
             F.col("items").alias("_prev"))
    prior = shifted.groupBy("keyword", "month").agg(F.sum("_prev").alias("_prior"))
    hot = counts.where(F.col("items") >= min_items)
    return (
        hot.join(prior, ["keyword", "month"], "left")
        .withColumn("baseline", F.coalesce(F.col("_prior"), F.lit(0)).cast("double") / F.lit(float(lookback)))
        .where(F.col("items") >= F.lit(factor) * F.col("baseline"))
        .select("keyword", "month", "items", "baseline")
    )


def author_counts(items: DataFrame) -> DataFrame:
    bylines = (
        items.select(*ITEM_KEY, "news_site", "published_at", F.explode("authors").alias("_a"))
        .select(*ITEM_KEY, "news_site", "published_at", F.col("_a.name").alias("author"))
        .where(F.col("author").isNotNull())
        .dropDuplicates(["author", *ITEM_KEY])
    )
    return bylines.groupBy("author").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("news_site").alias("sites"),
        F.min("published_at").alias("first_published"),
    )


def launch_mentions(items: DataFrame) -> DataFrame:
    """Launch links per launch id; elements that are not JSON objects with a
    string ``launch_id`` are ignored."""
    links = items.select(*ITEM_KEY, "published_at", F.explode("launches").alias("_l")).withColumn(
        "_v", F.try_variant_get(F.try_parse_json("_l"), "$.launch_id", "variant")
    )
    ids = links.where(F.schema_of_variant("_v") == "STRING").select(
        *ITEM_KEY, "published_at", F.variant_get("_v", "$", "string").alias("launch_id")
    ).dropDuplicates(["launch_id", *ITEM_KEY])
    return ids.groupBy("launch_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.min("published_at").alias("first_published"),
    )


def tfidf_top_terms(items: DataFrame, stop_words: Column, n: int = 5) -> DataFrame:
    """Top ``n`` terms per item by tf * (ln((1 + N) / (1 + df)) + 1).

    Term frequencies come from one explode and a grouped count; document
    frequencies from a grouped count per term, joined back. ``stop_words`` is an
    array of words to leave out.
    """
    kept = F.filter(tx.tokens(F.col("summary")), lambda term: ~F.array_contains("_stops", term))
    toks = items.withColumn("_stops", stop_words).select(*ITEM_KEY, F.explode(kept).alias("term"))
    tf = toks.groupBy(*ITEM_KEY, "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    total = items.agg(F.count(F.lit(1))).scalar()
    idf = F.log((F.lit(1.0) + total) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    scored = tf.join(df, "term").withColumn("score", F.col("tf") * idf)
    return top_n(scored, ITEM_KEY, [F.col("score").desc(), F.col("term").asc()], n).select(
        *ITEM_KEY, F.col("rank").cast("int"), "term", "score"
    )


def entity_source_reach(facts: DataFrame, dim: DataFrame) -> DataFrame:
    mentions = entity_rows(with_source_name(facts, dim), "source").dropDuplicates(["entity", *ITEM_KEY])
    return mentions.groupBy("entity").agg(
        F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("items")
    )


def approx_distinct_keywords(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keywords per kind and month."""
    dated = facts.where(F.col("published_at").isNotNull()).withColumn("month", month_start(F.col("published_at")))
    # Months whose facts have no keyword count 0.
    months = dated.select(*ITEM_KEY, "month", F.lit(None).cast("string").alias("keyword"))
    return (
        keyword_rows(dated, "month").unionByName(months)
        .groupBy("kind", "month")
        .agg(F.approx_count_distinct("keyword", rsd).cast("double").alias("distinct_keywords"))
    )


def keyword_heavy_hitters(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Keywords carried by at least ``share`` of all facts.

    Counting every keyword exactly is a partial-aggregated grouped count whose
    shuffle is bounded by the vocabulary, so the counts reported are exact.
    """
    total = facts.agg(F.count(F.lit(1))).scalar()
    counts = keyword_rows(facts).groupBy("keyword").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        "keyword", F.col("_n").cast("double").alias("items")
    )


def kind_topic_trend(facts: DataFrame, topics: DataFrame) -> DataFrame:
    return (
        with_topic_name(facts, topics)
        .groupBy(month_start(F.col("published_at")).alias("month"), "kind", "topic")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def source_topic_mix(facts: DataFrame, dim: DataFrame, topics: DataFrame) -> DataFrame:
    counts = with_topic_name(with_source_name(facts, dim), topics).groupBy("source", "topic").agg(
        F.count(F.lit(1)).alias("total")
    )
    return counts.withColumn("share", F.col("total") / F.sum("total").over(Window.partitionBy("source")))


def source_monthly_rank(facts: DataFrame, dim: DataFrame) -> DataFrame:
    dated = facts.where(F.col("published_at").isNotNull())
    counts = with_source_name(dated, dim).groupBy(month_start(F.col("published_at")).alias("month"), "source").agg(
        F.count(F.lit(1)).alias("total")
    )
    return counts.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("total").desc())).cast("int"))


def source_rolling_activity(facts: DataFrame, dim: DataFrame, days: int = 7) -> DataFrame:
    dated = facts.where(F.col("published_at").isNotNull())
    daily = with_source_name(dated, dim).groupBy("source", F.to_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("items")
    )
    w = Window.partitionBy("source").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_7d", F.sum("items").over(w).cast("bigint"))


def topic_month_over_month(facts: DataFrame, topics: DataFrame) -> DataFrame:
    dated = facts.where(F.col("published_at").isNotNull())
    counts = with_topic_name(dated, topics).groupBy("topic", month_start(F.col("published_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("total")
    )
    prev = counts.select(
        "topic", F.add_months(F.to_date("month"), 1).cast("timestamp_ntz").alias("month"),
        F.col("total").alias("prev_total"),
    )
    return (
        counts.join(prev, ["topic", "month"], "left")
        .withColumn("prev_total", F.coalesce("prev_total", F.lit(0)).cast("bigint"))
        .withColumn("change", F.col("total") - F.col("prev_total"))
    )


def keyword_monthly_top(facts: DataFrame, n: int = 10) -> DataFrame:
    counts = monthly_keyword_counts(facts)
    return top_n(counts, ["month"], [F.col("items").desc(), F.col("keyword").asc()], n).select(
        "month", F.col("rank").cast("int"), "keyword", "items"
    )


def entity_monthly_top(facts: DataFrame, n: int = 10) -> DataFrame:
    dated = facts.where(F.col("published_at").isNotNull()).withColumn("month", month_start(F.col("published_at")))
    counts = entity_rows(dated, "month").groupBy("month", "entity").agg(F.count(F.lit(1)).alias("mentions"))
    return top_n(counts, ["month"], [F.col("mentions").desc(), F.col("entity").asc()], n).select(
        "month", F.col("rank").cast("int"), "entity", "mentions"
    )


def entity_pairs(facts: DataFrame) -> DataFrame:
    """Items per unordered pair of distinct entities mentioned together.

    Each fact emits the pairs of its own distinct entity set (ordered by code
    point), so the work per fact is bounded by that fact's text.
    """
    ents = facts.select(F.array_sort(F.array_distinct(tx.split_list(F.col("entities"), tx.NO_ENTITIES))).alias("e"))
    pairs = ents.where(F.size("e") > 1).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("e") - 1),
                    lambda i: F.transform(
                        F.slice("e", i + 1, F.size("e") - i), lambda b: F.struct(F.element_at("e", i).alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("entity_a"), F.col("p.b").alias("entity_b")).agg(
        F.count(F.lit(1)).alias("items")
    )


def whole_word_regex(patterns) -> str:
    """Java regex matching any pattern not touching a letter, digit or underscore."""
    alts = "|".join(tx._regex_escape(p) for p in patterns)
    return f"(?<![A-Za-z0-9_])(?:{alts})(?![A-Za-z0-9_])"


def topic_rule_word_audit(items: DataFrame, rules=tx.TOPIC_RULES) -> DataFrame:
    """Per rule topic: items, and items whose winning rule matched only inside longer words."""
    lower = F.lower(F.col("summary"))
    whole = None
    for rule_id, _name, patterns in rules:
        cond = F.when(F.col("topic_id") == rule_id, lower.rlike(whole_word_regex(patterns)))
        whole = cond if whole is None else whole.when(F.col("topic_id") == rule_id, lower.rlike(whole_word_regex(patterns)))
    tagged = items.withColumn("topic_id", tx.topic_id(lower)).where(F.col("topic_id") <= len(rules))
    return tagged.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(~whole, 1)).alias("in_word_only"),
    )


def version_history(items: DataFrame) -> DataFrame:
    """Every distinct (kind, item_id, updated_at) as a numbered version with its
    validity period; title and summary from the version's latest landing."""
    versions = items.groupBy(*ITEM_KEY, "updated_at").agg(
        F.min("run_id").alias("first_run_id"),
        # Rows tied on landing order should be copies; if they differ anyway,
        # prefer present text, then the larger text, so the choice is stable.
        F.max_by(
            F.struct("title", "summary"),
            F.struct("fetched_at", "run_id", "page_no", F.col("title").isNotNull(), F.col("summary").isNotNull(),
                     F.coalesce("title", F.lit("")), F.coalesce("summary", F.lit(""))),
        ).alias("_text"),
    )
    w = Window.partitionBy(*ITEM_KEY).orderBy(F.col("updated_at").asc_nulls_first())
    last = Window.partitionBy(*ITEM_KEY)
    return versions.select(
        *ITEM_KEY,
        F.row_number().over(w).cast("int").alias("version_no"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        (F.row_number().over(w) == F.count(F.lit(1)).over(last)).alias("is_current"),
        "first_run_id",
        F.col("_text.title").alias("title"),
        F.col("_text.summary").alias("summary"),
    )
