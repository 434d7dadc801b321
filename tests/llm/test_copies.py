"""Exact copies equal a plain grouping of whole texts."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from newsflow.llm import copies

SCHEMA = "doc_id long, text string, kept string, size int, row string"


def by_plain_grouping(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for doc_id in ids:
            expected[doc_id, text, keep, len(ids)] += 1
    return expected, len(groups)


@pytest.mark.parametrize("first, growth", [(copies.FIRST_BYTES, copies.GROWTH), (1, 2)])
def test_groups_equal_plain_grouping(spark, monkeypatch, first, growth):
    monkeypatch.setattr(copies, "FIRST_BYTES", first)
    monkeypatch.setattr(copies, "GROWTH", growth)
    long = "é word " * 3000
    texts = ["", None, " ", "a", "a", "A", "a ", "ab" * 32, "ab" * 32, "ab" * 31 + "aé", "ab" * 256, "ab" * 256 + "\0", long, long, long + "x", "日本", "日本"]
    rows = [(i, text, "x", 1, "y") for i, text in enumerate(texts)]
    rows += [(i + 100, "copied all over", "x", 1, "y") for i in range(300)]
    # Repeated rows, repeated keys of other texts, and rows without a key.
    rows += [rows[3], rows[3], (4, "other", "x", 1, "y"), (4, "ab" * 32, "x", 1, "y"), (None, "a", "x", 1, "y"), (None, "n", "x", 1, "y"), (None, "n", "x", 1, "y")]
    got = copies.copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    expected, groups = by_plain_grouping(rows)
    assert Counter((r.doc_id, r.text or "", r.keep_id, r.group_size) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text or "" for r in kept}) == groups
    assert all(r.doc_id == r.keep_id for r in kept)


def test_kept_documents_have_the_input_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1, "y"), (2, "a", "z", 2, None)], SCHEMA)
    assert [tuple(r) for r in copies.without_copies(docs).collect()] == [(2, "a", "z", 2, None)]


def test_no_documents(spark):
    assert copies.copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_equals_sql(spark, small_dir):
    got = copies.exact_copies(spark, small_dir)
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    want = db.sql(copies.EXACT_COPIES_SQL)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())
