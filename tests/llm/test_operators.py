"""The corpus operators against plain versions of them, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm import components, decontamination, language, line_dedup, neighbours, pieces, simhash, spans, token_files, url_rules, warc
from tests.llm import expected

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ENGLISH = "the of and to in that was his with for had which from they their this not but were have been".split()
GERMAN = "und der die nicht auch einer sich werden für ist auf dem eine durch nach über können zwischen".split()


def sentence(r: random.Random, size: int, words=ENGLISH) -> str:
    return " ".join(r.choice(words) + r.choice(["", "", "er", "ing", "É", "ß"]) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Odd texts and copies of every kind: whole, near, by line and by passage."""
    r = random.Random(7)
    passage, line = sentence(r, 40), sentence(r, 12)
    own = [sentence(r, r.randint(1, 90)) + "\n" + sentence(r, 9) for _ in range(60)]
    own += [f"{sentence(r, 20)} {passage} {sentence(r, 8)}" for _ in range(12)]
    own += [f"{sentence(r, 5)}\n  {line.upper()}\t\n{sentence(r, 7)}\n{line}" for _ in range(12)]
    own += [own[3]] * 5 + [own[8] + " x"] * 3 + [own[60][:-30], sentence(r, 9000), "no-spaces" * 900]
    own += [None, "", " ", "\n\n", "a", "\0 \x1f", "漢字かな交じり文 " * 9, "😀 é ﬁ ▁ <s>", "word " * 70]
    r.shuffle(own)
    return list(enumerate(own))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(5).withColumn("version", F.lit("clash")).withColumn("row", F.lit(1))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(rows):
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r[0])]


@pytest.mark.parametrize("batches, fanout", [(1, 4), (5, 2)])
def test_lines_stay_in_their_first_document(docs, texts, batches, fanout):
    found = line_dedup.drop_repeated_lines(docs, batches=batches, fanout=fanout)
    assert by_id(found.select("row.doc_id", "n_lines", "n_dropped", "kept").collect()) == expected.kept_lines(texts)


def test_line_runs_merge_and_keep_the_first_holder(spark):
    index = line_dedup.LineRuns(spark, fanout=2)
    for batch in range(5):
        index.add(spark.createDataFrame([(k, 0, batch) for k in range(batch + 1)], "key_a long, key_b long, holder long"))
    assert sorted((r.key_a, r.holder) for r in index.known().collect()) == [(k, k) for k in range(5)]
    assert all(len(level) < 2 for level in index.levels)


def test_rows_without_or_with_repeated_ids(spark, empty):
    line = "a line that several rows hold"
    rows = [(None, line), (None, line), (4, line), (4, line), (2, line + "\nx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs).select("row.doc_id", "n_dropped").collect()
    assert sorted((r[0] or 99, r[1]) for r in found) == [(2, 0), (4, 1), (4, 1), (99, 1), (99, 1)]
    assert simhash.one_of_each(docs).count() == 2
    assert spans.drop_repeated_spans(docs).count() == 5
    for operator in (line_dedup.drop_repeated_lines, simhash.near_duplicates, simhash.one_of_each, spans.drop_repeated_spans):
        assert operator(empty).count() == 0


def test_benchmark_passages(spark, docs, texts, empty):
    r = random.Random(3)
    whole = [t for _, t in texts if t and 15 < len(t.split()) < 200]
    items = [(i, " ".join(r.choice(whole).split()[2:40])) for i in range(12)]
    items += [(20, items[0][1]), (21, "漢字かな交じり文"), (22, None), (23, "..."), (24, "a"), (25, " ".join(whole[1].split()[1:9])), (None, items[2][1])]
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    want = expected.benchmark_hits(texts, items)
    assert by_id(found.select("doc_id", "n_words", "n_hit", "items").collect()) == want
    assert by_id(found.select("doc_id", "contaminated").collect()) == [(hit > 0 and 20 * hit >= n,) for n, hit, _ in want]
    none = decontamination.find_contamination(docs, empty.withColumnRenamed("doc_id", "item_id"))
    assert none.filter("n_hit > 0 or contaminated").count() == 0


@pytest.mark.parametrize("cell", [4096, 3])
def test_near_duplicates(docs, texts, cell, monkeypatch):
    monkeypatch.setattr(simhash.near_links, "__defaults__", (simhash.DISTANCE, cell))
    prints = [expected.fingerprint(t) for _, t in texts]
    group = expected.components(prints)
    smallest = {g: min(i for i, own in enumerate(group) if own == g) for g in set(group)}
    found = by_id(simhash.near_duplicates(docs).select("doc_id", "bits", "component_id").collect())
    assert [(b % 2**64, c) for b, c in found] == [(p, smallest[g]) for p, g in zip(prints, group)]
    assert sorted(r.doc_id for r in simhash.one_of_each(docs).collect()) == sorted(smallest.values())


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


@needs_tokenizers
def test_pieces_equal_the_library(docs, texts):
    found = pieces.encoded(docs, pieces.model_path()).select("row.doc_id", "ids", "decoded").collect()
    library = pieces.PieceCodec(pieces.model_path()).model
    want = [library.encode(t or "") for _, t in texts]
    assert by_id(found) == [(ids, library.decode(ids)) for ids in want]


@needs_tokenizers
def test_any_text_and_any_ids_round_trip():
    codec, r = pieces.PieceCodec(pieces.model_path()), random.Random(1)
    bits = ["▁", " ", "  ", "\n", "a", "the", "ing", "é", "\u0301", "😀", "<s>", "<0x41>", "\0", "ß", "..", "'", "梦", "ﬁ", "=="]
    for _ in range(3000):
        text = "".join(r.choice(bits) for _ in range(r.randint(0, 40)))
        assert codec.encode(text).tolist() == codec.model.encode(text)
        ids = [r.choice([0, 1, 2, r.randrange(3, 259), r.randrange(259, 32000)]) for _ in range(r.randint(0, 9))]
        assert codec.decode(ids) == codec.model.decode(ids)


@needs_tokenizers
def test_token_files_read_back(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer, start, want = Tokenizer.from_file(token_files.model_path()), 0, []
    for _, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    folder = token_files.write_token_files(docs, token_files.model_path())
    assert by_id(token_files.read_token_files(spark, folder).collect()) == want
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, token_files.model_path())).count() == 0


@needs_tokenizers
def test_word_ids_are_those_of_the_library():
    words, r = token_files.WordIds(token_files.model_path()), random.Random(2)
    words.encode(pa.array(["Été, été. ÉTÉ!", None]))
    assert set(words.known) == {"", "été", ",", ".", "!"}
    bits = ["a", "B", "É", "é", "\u0301", "ß", "Σ", "İ", "'", "'s", "'LL", "<|endoftext|>", "<|", "|>", "endoftext", "1", "²", "ª", "×", "中", "=", "\u0338", " ", "\n", "\t", "\xa0"]
    texts = ["".join(r.choice(bits) for _ in range(r.randint(0, 12))) for _ in range(5000)]
    want = [np.array(e.ids, words.width).tobytes() for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert words.encode(pa.array(texts)) == want


@pytest.mark.parametrize("share_urls", [url_rules.SHARE_URLS, 1])
def test_url_rules(spark, share_urls):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/", "block"), ("com", "/fr/", "block")]
    hosts = ["org", "a.org", "b.a.org", "c.b.a.org", "xa.org", "COM", "w.com", "é.org", "", "a..org", "a.org:80"]
    urls = [f"{s}{h}{p}" for s in ("http://", "") for h in hosts for p in ("", "/", "/x/", "/x/yz?q#f", "/fr/1", "?u=http://org/", "#/x")]
    pages = [(i, u) for i, u in enumerate([*urls, None, "http://", "A://a.ORG/X/"])]
    table = spark.createDataFrame(pages * 2, "page_id long, url string").withColumn("rule", F.lit("clash")).withColumn("host", F.lit(1))
    held = spark.createDataFrame([*rules, ("org", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    found = url_rules.judge_urls(table, held, share_urls=share_urls)
    assert by_id(found.collect()) == [expected.url_verdict(u, rules) for _, u in pages for _ in range(2)]
    assert url_rules.judge_urls(table.limit(0), held).count() == 0
    assert url_rules.judge_urls(table, held.limit(0)).filter("verdict != 'allow' or rule is not null").count() == 0


def test_archives_round_trip(spark):
    page = "<p>" + "shared " * 60
    pages = [(3, "http://a/\r\nb", page), (1, None, page), (2, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "é", "ü" * 90_000), (None, "u", page), (1, "v", page)]
    folder = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = warc.read_archives(spark, folder).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in found) == [
        (0, "revisit", 1, 423), (1, "response", None, 423), (1, "response", None, 423), (2, "response", None, 5),
        (3, "revisit", 1, 423), (5, "response", None, 5), (6, "response", None, 0), (7, "response", None, 180_000),
    ]
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {page, "short", "", "ü" * 90_000}
    archives = [path.read_bytes() for path in Path(folder.removeprefix("file:")).glob("data/*.warc.zst")]
    assert len(archives) > 0 and sum(len(list(warc.read_archive(io.BytesIO(a)))) for a in archives) == len(pages)


def test_damaged_archives_are_refused():
    payload = b"text " * 50
    records = [warc.record(i, "u", payload + b"%d" % i, hashlib.sha256(payload + b"%d" % i).hexdigest(), None, "2020-01-01T00:00:00Z") for i in range(300)]
    out = io.BytesIO()
    assert warc.write_archive(out, iter(records)) == 300
    data = out.getvalue()
    assert data[:4] == b"\x5d\x2a\x4d\x18" and list(warc.read_archive(io.BytesIO(data))) == records
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(data[:-9])))
    for broken in (records[0][:-1], records[0].replace(b"text text", b"next text", 1), b"WARC/1.1\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.parsed(broken)


def test_archives_of_other_writers(spark, tmp_path):
    # Records made up for this test, in the form that crawlers write.
    def made(kind, content, block, **more):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", "WARC-Date": "2020-01-01T00:00:00Z", "Content-Type": content, **more, "content-length": len(block)}
        return "\r\n".join(["WARC/1.0", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items())]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"page").digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\nServer: x\r\n\r\n"
    records = [
        made("warcinfo", "application/warc-fields", b"software: x\r\n"),
        made("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        made("response", "application/http; msgtype=response", http + b"page", WARC_Payload_Digest=digest),
        made("response", "application/http", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\npage\r\n0\r\n\r\n", WARC_Payload_Digest=digest),
        made("revisit", "application/http", http, WARC_Payload_Digest=digest, WARC_Refers_To="<urn:uuid:response>"),
        made("metadata", "application/warc-fields", b"a: b", WARC_Payload_Digest="other:1"),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "one.warc.zst").write_bytes(b"".join(map(zstandard.compress, records)))
    found = [(r.record_id, r.refers_to_id, r.payload_bytes, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, str(tmp_path)).collect()]
    assert found == [
        ("urn:uuid:warcinfo", None, 13, b"software: x\r\n"), ("urn:uuid:request", None, 0, b""), ("urn:uuid:response", None, 4, b"page"),
        ("urn:uuid:response", None, 4, b"page"), ("urn:uuid:revisit", "urn:uuid:response", 4, None), ("urn:uuid:metadata", None, 4, b"a: b"),
    ]
    with pytest.raises(ValueError):
        warc.parsed(records[2].replace(b"page", b"gape"))


@pytest.mark.parametrize("anchors, places, shard", [(2_000_000, 40_000, 10_000), (500, 60, 7)])
def test_repeated_spans(docs, texts, anchors, places, shard, monkeypatch):
    monkeypatch.setattr(spans, "BUCKET_ANCHORS", anchors)
    monkeypatch.setattr(spans, "BUCKET_PLACES", places)
    monkeypatch.setattr(spans.equal_strings, "__defaults__", (shard,))
    found = spans.drop_repeated_spans(docs).select("doc_id", "n_bytes", "n_removed", F.size("spans"), "kept").collect()
    assert [(*r[:3], bytes(r[3])) for r in by_id(found)] == expected.kept_bytes(texts)


def test_chunks_with_repeated_anchors_are_spread_over_tasks(spark, monkeypatch):
    r = random.Random(3)
    shared = [sentence(r, 30) for _ in range(20)]
    rows = [(i, sentence(r, 30) + shared[i % 20]) for i in range(200)]
    files, keep = {}, spans.saved

    def counted(df, name):
        out = keep(df, name)
        files[name] = len(out.inputFiles())
        return out

    monkeypatch.setattr(spans, "saved", counted)
    monkeypatch.setattr(spans, "CHUNK_BYTES", 2000)
    spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert files["surroundings"] > 4


def test_a_phrase_between_many_neighbours_is_dealt_out(spark, monkeypatch):
    r = random.Random(11)
    phrase = " All rights reserved by the authors. "
    around = [(sentence(r, 9), sentence(r, 9)) for _ in range(300)]
    rows = [(i, before + phrase + after) for i, (before, after) in enumerate(around)]
    rows += [(300 + i, around[i][0][-25:] + phrase + around[-i][1]) for i in range(1, 60)] + [(400, phrase + phrase), (401, phrase * 2)]
    whole, limit = spans.equal_strings, 80

    def bounded(text):
        assert len(text) <= limit
        return whole(text)

    for name, value in {"equal_strings": bounded, "BUCKET_PLACES": limit, "GROUP_PLACES": 1, "SHARE_STRINGS": 200, "CHUNK_BYTES": 5000}.items():
        monkeypatch.setattr(spans, name, value)
    found = spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(*r[:3], bytes(r[3])) for r in by_id(found.select("doc_id", "n_bytes", "n_removed", F.size("spans"), "kept").collect())] == expected.kept_bytes(rows)


@pytest.mark.parametrize("shard_rows, block_rows", [(neighbours.SHARD_ROWS, neighbours.BLOCK_ROWS), (700, 20)])
def test_nearest_vectors(spark, shard_rows, block_rows, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    r = np.random.default_rng(5)
    points = r.normal(size=(2500, 16)) * r.uniform(0.2, 3, size=(2500, 1))
    points[100:700] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [None] * 16), (9006, [1.0, 2.0]), (5, rows[5][1]), (None, rows[5][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("graph", F.lit("clash")).withColumn("dims", F.lit(1))
    assert neighbours.nearest(vectors.limit(0), vectors).count() == neighbours.nearest(vectors, vectors.limit(0)).count() == 0
    found: dict[int, list] = {}
    for row in neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    hits = 0
    for query, near in found.items():
        score = (points * points[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(2500), -score)).tolist() if i != query][:20]
        hits += len(set(best) & {n.vec_id for n in near})
        assert [n.rank for n in near] == list(range(1, 21)) and query not in {n.vec_id for n in near}
        assert all(abs(n.score - score[n.vec_id]) < 1e-9 for n in near)
    assert len(found) == 50 and hits >= 0.9 * 20 * len(found)


def test_languages_of_documents(spark):
    r = random.Random(2)
    samples = [(sentence(r, 80, w), name) for w, name in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(20)] + [(None, "en"), ("x", None)]
    mixed = sentence(r, 200, GERMAN) + " " + sentence(r, 100)
    rows = [(0, sentence(r, 60)), (1, sentence(r, 60, GERMAN)), (2, mixed), (3, None), (4, "12 !? _"), (5, "漢字")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    taught = spark.createDataFrame(samples, "text string, lang string")
    found = by_id(docs.select("doc_id", language.languages(F.col("text"), taught).alias("r")).select("doc_id", "r.*").collect())
    assert [f[0] for f in found[:5]] == ["en", "de", "de", "und", "und"]
    assert found[0][1] == 1.0 and 0.55 < found[2][1] < 0.78 and set(found[2][2]) == {"en", "de"} and found[3][1] == 0.0
    none = docs.select(language.languages(F.col("text"), taught.limit(0)).alias("r")).select("r.lang_pred").distinct().collect()
    assert [r[0] for r in none] == ["und"]


def test_documents_in_three_languages_stay(spark):
    r = random.Random(4)
    words = {"en": ENGLISH, "de": GERMAN, "fi": "ja on ei että hän oli mutta kun niin myös sitten vain kuin joka tämä".split()}
    rows = [(i, sentence(r, 80, own), name) for i, (name, own) in enumerate(list(words.items()) * 20)]
    mixed = " ".join(sentence(r, n, own) for n, own in zip((120, 105, 90), words.values()))
    docs = spark.createDataFrame([*rows, (900, mixed, None), (901, "12 !?", None)], "doc_id long, text string, lang string")
    judged = docs.filter("doc_id = 900").select(language.languages(F.col("text"), docs).alias("found")).first().found
    assert judged.score < 0.5 and len(judged.shares) == 3
    kept = {row.doc_id for row in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == {*range(60), 900}
