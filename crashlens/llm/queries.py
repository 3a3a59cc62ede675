"""Each operator over the whole stored table it is meant for, one function per query.

All take (spark, tables_dir) and return a DataFrame. Texts, spans and files
appear in the results as counts and digests, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import decontamination, filter_audit, language, lexical_search, line_dedup, neighbours, pieces, simhash, spans, token_files, url_rules, warc, word_spans
from crashlens.llm.common import table

#: (host, path, verdict) rules for crawled pages.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Every so many vectors one is a query.
QUERY_STEP = 20


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _joined(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def learns(doc_id: Column) -> Column:
    """Whether a document may teach the language model; the other third is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 != 1


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many an earlier document holds, and a digest of the rest."""
    found = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", _digest(F.col("kept")).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words inside benchmark passages and the items they come from."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    listed = _joined(F.array_sort(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _digest(listed).alias("items_sha256"), "contaminated")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number and digest of its SentencePiece ids, and a digest of their text."""
    found = pieces.encoded(table(spark, tables_dir, "documents"), pieces.model_path())
    return found.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest(_joined(F.col("ids"))).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids as binary files; per document, its place, size and checksum in them."""
    folder = token_files.write_token_files(table(spark, tables_dir, "documents"), token_files.model_path())
    return token_files.read_token_files(spark, folder)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawled page, the url rule that fits it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), rules)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to compressed WARC archives and list the records read back from them."""
    folder = warc.write_archives(table(spark, tables_dir, "pages"))
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return warc.read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the bytes inside long strings that an earlier document holds, and a digest of the rest."""
    found = spans.drop_repeated_spans(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its main language and that language's share, learned from two thirds of the documents."""
    docs = table(spark, tables_dir, "documents")
    found = language.languages(F.col("text"), docs.filter(learns(F.col("doc_id"))))
    return docs.select("doc_id", (~learns(F.col("doc_id"))).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside long passages that start earlier too, and a digest of the rest."""
    found = word_spans.drop_repeated_words(table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, what each of five quality filters removes in every order of them."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), F.col("source"))


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
