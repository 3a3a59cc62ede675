"""Repeated words, filter audits and lexical search against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import filter_audit, lexical_search, word_spans
from tests.llm import expected

WORDS = "The of and to in that was # his with For had which from they".split()


def text_of(r: random.Random, size: int, words=WORDS) -> str:
    return " ".join(r.choice(words) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Odd texts, copies, and passages that several documents or one of them repeat."""
    r = random.Random(11)
    own = [text_of(r, r.randint(1, 120)) for _ in range(50)]
    shared = [text_of(r, 45) for _ in range(4)]
    own += [f"{text_of(r, r.randint(0, 30))} {r.choice(shared)}\n{text_of(r, r.randint(0, 30))}" for _ in range(40)]
    own += [own[3]] * 4 + [" ".join(own[60].split()[:-7])] * 2 + [f"{own[70]} x {own[70]}", text_of(r, 5000), "same " * 90, "a b " * 60, "w" * 3000]
    own += [None, None, "", " \n", "\0", "é ü \x1f x", "漢字 " * 25, "漢字 " * 25, "A1-b2 C", "$$$"]
    r.shuffle(own)
    return list(enumerate(own))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    return rows.withColumns({name: F.lit("clash") for name in ("row", "holder", "key", "gone", "size", "good")})


@pytest.mark.parametrize("window, crowded, piece", [(20, 10_000, 1 << 20), (20, 2, 64), (6, 3, 200), (3, 10_000, 1 << 20)])
def test_repeated_words_go(docs, texts, window, crowded, piece, monkeypatch):
    monkeypatch.setattr(word_spans, "CROWDED", crowded)
    monkeypatch.setattr(word_spans.word_runs, "__defaults__", (0, piece))
    found = word_spans.drop_repeated_words(docs, window).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert [tuple(r)[1:] for r in sorted(found)] == expected.kept_words(texts, window)


def test_repeated_words_of_rows_without_or_with_one_id(spark):
    text = text_of(random.Random(2), 30)
    rows = [(None, text), (None, text), (4, text), (4, text), (2, "x " + text)]
    found = word_spans.drop_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.row.doc_id or 9, r.n_removed) for r in found.collect()) == [(2, 0), (4, 30), (4, 30), (9, 30), (9, 30)]
    same = word_spans.drop_repeated_words(spark.createDataFrame(rows[2:4], "doc_id long, text string"))
    assert [r.n_removed for r in same.collect()] == [0, 0]
    assert word_spans.drop_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_automaton_finds_the_longest_matches():
    r = random.Random(5)
    known = [[r.choice("abc").encode() for _ in range(r.randint(1, 25))] for _ in range(12)]
    shard = word_spans.Automaton()
    for words in known:
        shard.add(words)
    parts = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i + 1, len(k) + 1)}
    asked = [r.choice("abcd").encode() for _ in range(300)]
    want = [max((n for n in range(1, min(i, 25) + 1) if tuple(asked[i - n : i]) in parts), default=0) for i in range(1, len(asked) + 1)]
    assert shard.matches(asked) == want


def test_filter_audit(spark, docs, texts):
    sources = ["web", "news", None]
    labels = {i: (i % 3 == 0 or None, int(i % 5 == 0)) for i in range(0, len(texts), 2)}
    marked = docs.withColumn("source", F.when(F.col("doc_id") % 3 == 0, "web").when(F.col("doc_id") % 3 == 1, "news"))
    table = spark.createDataFrame([(i, q and 1, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(marked, table.unionByName(table.limit(5)), F.col("source")).collect()
    want = expected.filter_audit([(i, t, sources[i % 3]) for i, t in texts], labels)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want) == 1800
    assert filter_audit.audit_filters(marked.limit(0), table, F.col("source")).count() == 0
    assert filter_audit.audit_filters(marked, table.limit(0), F.col("source")).filter("good_lost + toxic_lost > 0").count() == 0


def test_rows_with_one_id_are_no_copies_of_each_other(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a")], "doc_id long, text string")
    found = filter_audit.audit_filters(rows, spark.createDataFrame([], "doc_id long, quality int, toxic int"), F.lit("x"))
    assert found.filter("filter_order = 'EABCD' and step = 1").first().removed == 2


def test_large_counts_stay_in_their_fields():
    most = 2**62
    total = filter_audit.unpacked(most * filter_audit.packed(31, True, True) + (most - 1) * filter_audit.packed(31, True, True))
    assert total.max() == 2 * most - 1 and set(np.unique(total).tolist()) == {0, 2 * most - 1}


@pytest.mark.parametrize("top, block", [(20, 4096), (3, 7)])
def test_lexical_search(spark, docs, texts, top, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    r = random.Random(4)
    items = [(i, text_of(r, r.randint(1, 25))) for i in range(15)] + [(20, "same same A1 ü"), (21, None), (22, "??"), (23, "漢字 nowhere")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.rank_documents(docs, table, top).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected.ranked(texts, items, top))
    assert lexical_search.rank_documents(docs.limit(0), table).count() == 0
    assert lexical_search.rank_documents(docs, table.limit(0)).count() == 0


def test_pair_bounds_skip_documents_that_single_terms_would_not():
    import pyarrow as pa

    # Documents made up for the test: two terms that never meet, and a stronger third.
    rows = {"doc_id": range(6), "size": [4] * 6, "terms": [[0], [1], [0], [1], [2], [2]], "times": [[1]] * 6}
    batch = pa.RecordBatch.from_pydict(rows, pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))]))
    block = lexical_search.Block(batch, np.array([100, 100, 150]), 6, 24)
    block.add_pairs({(0, 1)})
    assert block.pairs[0, 1] == block.best[0] < block.best[2] < block.best[0] + block.best[1]
    doc_ids, _ = lexical_search.search(block, {0: 1, 1: 1, 2: 1}, [(0, 1), (2,)], int(block.best[2]))
    assert doc_ids.tolist() == [4, 5]
