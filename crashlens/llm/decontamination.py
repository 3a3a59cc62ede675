"""Find benchmark passages in training documents by winnowing.

Both sides keep the smallest k-gram hash of every sliding window of k-grams. A
window is as long as the shortest span that counts as a match, so two texts that
share such a span keep a common fingerprint in it. Documents and benchmark are
joined on fingerprints, and each hit is extended to the spans around it, which
must then equal a whole benchmark span.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import hash_pair, lower_ascii, order_id, saved

#: Words of a span that counts as a match, and of the k-grams that are hashed.
SPAN = 13
GRAM = 5
#: A document is contaminated if at least one word in so many is hit.
ONE_IN = 20
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; none for null."""
    found = F.split(lower_ascii(F.coalesce(text, F.lit(""))), GAPS)
    return F.filter(found, lambda w: w != "")


def _starts(size: Column, span: int) -> Column:
    """Where runs of ``span`` elements begin among ``size``, from 1."""
    return F.when(size >= span, F.sequence(F.lit(1), size - span + 1)).otherwise(F.array().cast("array<int>"))


def _grams(hashes: Column, span: int) -> Column:
    """The hash of each run of min(GRAM, span) words."""
    size = min(GRAM, span)
    return F.transform(_starts(F.size(hashes), size), lambda i: F.xxhash64(F.lit(size), *(F.get(hashes, i + j - 1) for j in range(size))))


def _fingerprints(hashes: Column, span: int) -> Column:
    """The smallest gram hash of every window that one span fills."""
    width = span - min(GRAM, span) + 1
    return _let(
        _grams(hashes, span),
        lambda g: F.array_distinct(F.transform(_starts(F.size(g), width), lambda i: F.array_min(F.slice(g, i, width)))),
    )


def _all_fingerprints(found: Column, spans: list[int]) -> Column:
    if not spans:
        return F.array().cast("array<long>")
    hashes = F.transform(found, lambda w: F.xxhash64(w))
    return _let(hashes, lambda h: F.flatten(F.array(*(_fingerprints(h, s) for s in spans))))


def _near_hits(suspects: DataFrame, marks: DataFrame, spans: list[int]) -> DataFrame:
    """Per row key of ``suspects``, ``runs``: (start, span) of every run of words around a gram that hit.

    Each gram is a row of its own, so the work grows with the length of a text.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    sizes = sorted({min(GRAM, s) for s in spans})
    grams = [suspects.select("holder", "version", F.posexplode(_let(hashes, lambda h: _grams(h, size))).alias("at", "mark")) for size in sizes]
    before = F.col("span") - F.least("span", F.lit(GRAM))
    starts = F.sequence(F.greatest(F.lit(1), F.col("at") + 1 - before), F.col("at") + 1)
    found = reduce(DataFrame.unionByName, grams).join(marks, "mark").select("holder", "version", "span", F.explode(starts).alias("start"))
    return found.distinct().groupBy("holder", "version").agg(F.collect_list(F.struct("start", "span")).alias("runs"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, one_in: int = ONE_IN) -> DataFrame:
    """(doc_id, version, n_words, n_hit, items, contaminated) per row of ``docs`` (doc_id, text).

    A match is ``span`` consecutive words of a benchmark item, or all words of a
    shorter one, anywhere in a document. ``n_hit`` counts the document's words
    inside matches, ``items`` lists the item_ids with matches in order, and a
    document is contaminated if it has hits and at least one word in ``one_in`` is hit.

    Null and empty texts have no words and match nothing; items without words
    match nothing either. Items without item_id count as hits but are not
    listed. ``version`` is a hash of the text: rows with equal doc_id and text
    have equal results. Other columns are not read.
    """
    items = saved(benchmark.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0), "benchmark_words")
    length = F.least(F.size("words"), F.lit(span))
    spans = sorted(r[0] for r in items.select(length).distinct().collect())  # at most `span` numbers
    keys = [order_id(F.col("doc_id")).alias("holder"), F.xxhash64("text").alias("version")]

    marks = None
    for s in spans:
        own = items.filter(length == s).select(F.explode(_all_fingerprints(F.col("words"), [s])).alias("mark"), F.lit(s).alias("span"))
        marks = own if marks is None else marks.unionByName(own)
    counted = saved(
        docs.select("doc_id", *keys, words(F.col("text")).alias("words")).select(
            "doc_id", "holder", "version", F.size("words").cast("long").alias("n_words"), _all_fingerprints(F.col("words"), spans).alias("marks")
        ),
        "fingerprints",
    )
    if marks is None:
        found = counted.select("holder", "version", F.lit(0).alias("n_hit"), F.array().cast("array<long>").alias("items")).limit(0)
    else:
        marked = counted.select("holder", "version", F.explode("marks").alias("mark"))
        marks = saved(marks.distinct(), "benchmark_fingerprints")
        hits = saved(marked.join(marks, "mark", "left_semi").select("holder", "version").distinct(), "hits")
        suspects = saved(
            docs.select(*keys, "text").join(hits, ["holder", "version"], "left_semi").select("holder", "version", words(F.col("text")).alias("words")),
            "hit_documents",
        )
        # Only hashes leave the row: exploding a text beside its own words would copy it for each word.
        stamp = lambda start, size: [h.alias(n) for h, n in zip(hash_pair(F.slice("words", start, size)), ("a", "b"))]
        inside = F.filter("runs", lambda r: r["start"] + r["span"] - 1 <= F.size("words"))
        runs = (
            suspects.join(_near_hits(suspects, marks, spans), ["holder", "version"])
            .select("holder", "version", F.explode(F.transform(inside, lambda r: F.struct(r.alias("run"), *stamp(r["start"], r["span"])))).alias("passage"))
            .select("holder", "version", "passage.*")
        )
        places = F.sequence(F.lit(1), F.size("words") - length + 1)
        passages = items.select("item_id", F.explode(F.transform(places, lambda i: F.struct(*stamp(i, length)))).alias("passage"))
        known = passages.select("item_id", "passage.*").groupBy("a", "b").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        covered = F.transform(F.col("runs"), lambda r: F.sequence(r["start"], r["start"] + r["span"] - 1))
        found = (
            runs.join(saved(known, "benchmark_passages"), ["a", "b"])
            .groupBy("holder", "version")
            .agg(F.collect_set("run").alias("runs"), F.collect_set("items").alias("lists"))
            .select("holder", "version", F.size(F.array_distinct(F.flatten(covered))).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("lists"))).alias("items"))
        )
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("long")
    return counted.drop("marks").join(found, ["holder", "version"], "left").select(
        "doc_id",
        "version",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )
