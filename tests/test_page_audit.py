"""Jobs on raw page records, rebuilt facts, topic rules and story sources, against plain Python."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from newsflow.functions import text as tx
from newsflow.operators import star
from newsflow.plans import analytics
from newsflow.plans.inputs import Inputs
from newsflow.sources.raw_pages import parse_pages, split_records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return str(Path(data_dir("sf0.001")).parent / request.param)


def test_split_records_keeps_each_record_as_it_stands():
    # Made-up page bodies.
    assert split_records(' [ {"a" : 1.50,\n "b":"\\u00e9, ]"} , null,[1, 2] ]\n') == ['{"a" : 1.50,\n "b":"\\u00e9, ]"}', "null", "[1, 2]"]
    assert split_records("[]") == []
    assert [split_records(t) for t in (None, "", "{}", '[{"a": 1}', "[1 2]", "[1,")] == [None] * 6


def test_entity_source_reach(spark, folder):
    inp = Inputs(spark, folder)
    names = {r.source_id: r.name for r in inp.site_dim.collect()}
    sources, items = defaultdict(set), defaultdict(set)
    for r in inp.facts().collect():
        for entity in [] if r.entities == tx.NO_ENTITIES else r.entities.split(tx.LIST_SEPARATOR):
            sources[entity].add(names[r.source_id])
            items[entity].add((r.kind, r.item_id))
    got = {r.entity: (r.sources, r["items"]) for r in analytics.entity_source_reach(spark, folder).collect()}
    assert got == {e: (len(sources[e]), len(items[e])) for e in items}


def test_repaired_keys(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (3, "a"), (4, None)], "source_id int, name string")
    facts = spark.createDataFrame([(10, 1), (10, 2), (11, 2), (12, 3), (13, 4)], "item_id long, source_id int")
    repaired = star.kept_keys(facts, dim)
    assert sorted(map(tuple, repaired.select("item_id", "source_id", "old_rows").collect())) == [(10, 1, 2), (11, 1, 1), (12, 3, 1), (13, 4, 1)]
    again = star.kept_keys(repaired.drop("old_rows"), dim).where(F.col("old_rows") != 1)
    assert again.count() == 0
