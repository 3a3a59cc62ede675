"""Prepare a corpus for training: five stages from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and works on every document that the
stage before it kept. Its result is written as Parquet and read again, so a
stage that fails is repeated from there. All but the last return the columns of
the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import decontamination, language, line_dedup, pieces, simhash
from crashlens.llm.common import order_id, saved, table
from crashlens.llm.queries import learns


def _with_columns(docs: DataFrame, new: dict[str, Column]) -> list[Column]:
    """The columns held in ``row``, with new ones in the place of those of the same name."""
    own = {name.lower(): name for name in docs.columns}
    held = [new.get(name.lower(), F.col("row")[name]).alias(name) for name in docs.columns]
    return held + [value.alias(name) for name, value in new.items() if name not in own]


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one or several known languages; those without any letter go."""
    found = language.languages(F.col("text"), docs.filter(learns(F.col("doc_id"))))
    judged = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return judged.filter(F.col("found.lang_pred") != language.UNKNOWN).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds; every document stays with the rest of its text."""
    new = {"text": F.col("kept")}
    if "n_chars" in (name.lower() for name in docs.columns):
        new["n_chars"] = F.char_length("kept").cast("long")
    return line_dedup.drop_repeated_lines(docs).select(_with_columns(docs, new))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out documents that consist of benchmark passages to a notable part."""
    found = decontamination.find_contamination(docs, table(spark, tables_dir, "benchmark")).filter("contaminated")
    marked = saved(found.select(order_id(F.col("doc_id")).alias("holder"), "version").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), order_id(F.col("doc_id")).alias("holder"), F.xxhash64("text").alias("version"))
    return rows.join(marked, ["holder", "version"], "left_anti").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text and the text they decode to."""
    found = pieces.encoded(docs, pieces.model_path())
    return found.select(_with_columns(docs, {"ids": F.col("ids"), "decoded": F.col("decoded")}))


STAGES = [
    ("language", identify_language),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
