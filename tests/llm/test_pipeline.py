"""Each stage of the corpus pipeline on small tables, with rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import GERMAN, sentence

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with benchmark items, and documents with nulls, repeated rows and copies."""
    r = random.Random(8)
    items = [(i, sentence(r, 30)) for i in range(3)] + [(9, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    line = "A line that two documents hold"
    texts = [sentence(r, 60) for _ in range(12)] + [sentence(r, 60, GERMAN) for _ in range(12)]
    texts += [f"{line}\n{sentence(r, 40)}", f"{sentence(r, 40)}\n {line.upper()} ", texts[0], f"{items[1][1]} {sentence(r, 5)}", None, "", "12 34"]
    rows = [(i, t, "de" if 12 <= i < 24 else "en", None if i % 5 else "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_documents_without_letters_go(spark, tables, docs):
    found = STAGES["language"](spark, docs, tables)
    assert found.columns == COLUMNS and ids(found) == sorted([*range(28), 3])


def test_repeated_lines_go_and_lengths_follow(spark, tables, docs):
    found = STAGES["repeated_lines"](spark, docs, tables)
    kept = {r.doc_id: r for r in found.collect()}
    assert found.columns == COLUMNS and ids(found) == sorted([*range(31), 3])
    assert kept[24].text.startswith("A line") and "LINE" not in kept[25].text and kept[26].text == ""
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_one_document_of_each_group_stays(spark, tables, docs):
    found = STAGES["near_duplicates"](spark, docs, tables)
    # 26 copies 0, a row repeats document 3, and a null text is like an empty one.
    assert found.columns == COLUMNS and ids(found) == [i for i in range(31) if i not in (26, 29)]


def test_contaminated_documents_go(spark, tables, docs):
    found = STAGES["benchmark_passages"](spark, docs, tables)
    assert found.columns == COLUMNS and ids(found) == sorted([*(i for i in range(31) if i != 27), 3])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_texts_are_encoded_and_decoded(spark, tables, docs):
    found = STAGES["pieces"](spark, docs, tables)
    assert found.columns == [*COLUMNS, "ids", "decoded"] and found.count() == 32
    assert found.where("n_chars > 0 AND text NOT LIKE '%\\n%' AND trim(text) != trim(decoded)").count() == 0
    assert {len(r.ids) for r in found.where("coalesce(text, '') = ''").collect()} == {0}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_in_a_row(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == [*COLUMNS, "ids", "decoded"]
    # The repeated row, the contaminated text and those without letters are gone; the copy has lost its line.
    assert ids(found) == [*range(27)] and found.where("doc_id = 26").first().text == ""


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_empty_tables(spark, tables, docs, name):
    if name == "pieces" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = STAGES[name](spark, docs.where(F.lit(False)), tables)
    assert found.columns[:5] == COLUMNS and found.count() == 0
