"""WARC archives compressed with Zstandard: one frame per record and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary its records
were compressed with. A payload that several pages share is stored once, as a
response record; the other pages are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import open_folder, saved
from crashlens.workspace import run_folder

DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads shorter than this are always stored in full.
SHARED_BYTES = 100
#: Records from which an archive's dictionary is trained, the part of each that is used, and its size.
SAMPLES, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 16_384, 32_768
CHUNK = 1 << 16
#: Digests that are checked; a record with another one is taken as it is.
DIGESTS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}
#: The ids as they stand in the archive, and as numbers where they name a page of ``write_archives``.
RECORD = "page_id long, record_id string, uri string, record_type string, refers_to long, refers_to_id string, payload_bytes long, payload_digest string"


def record(page_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers of the payload and leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((uri or "").split()) or None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": PROFILE if refers_to is not None else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write records to an open file; their number. The first ones train the dictionary."""
    first = list(islice(records, SAMPLES))
    options, count = {}, 0
    try:
        held = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES] for r in first])
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(held.as_bytes())) + held.as_bytes())
        options["dict_data"] = held
    except zstandard.ZstdError:
        pass  # too few or too small records for a dictionary: the archive has none
    packer = zstandard.ZstdCompressor(write_checksum=True, **options)
    for count, data in enumerate(chain(first, records), 1):
        out.write(packer.compress(data))
    return count


def read_archive(source) -> Iterator[bytes]:
    """The records of an open archive, decoded one frame at a time."""
    data, options = source.read(8), {}
    if data[:4] == struct.pack("<I", DICTIONARY_FRAME):
        held = source.read(struct.unpack("<I", data[4:])[0])
        if held[:4] == FRAME:
            held = zstandard.ZstdDecompressor().decompress(held)
        options["dict_data"] = zstandard.ZstdCompressionDict(held)
        data = b""
    reader = zstandard.ZstdDecompressor(**options)
    while data or (data := source.read(CHUNK)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    """The first line of a header and its fields by lower-case name."""
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).splitlines() or [""]
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _agrees(digest: str | None, *versions: bytes) -> bool:
    """Whether a digest, in base 16 or 32, is that of one of the versions; true if its algorithm is unknown."""
    kind, _, value = (digest or "").partition(":")
    if (kind := kind.lower().replace("-", "")) not in DIGESTS:
        return True
    found = [hashlib.new(kind, v).digest() for v in versions]
    return any(value.lower() == f.hex() or value.upper().rstrip("=") == base64.b32encode(f).decode().rstrip("=") for f in found)


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, put together; one that has no such form as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        if not (length := int(size[1], 16)):
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return body


def parsed(data: bytes) -> dict:
    """The fields of a record of any type; a ValueError if a header, a length or a digest is wrong.

    The payload is the body of an HTTP message and the whole block of any other
    record; a revisit has none. Only a part of a payload has no digest of its own.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not gap or not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        raise ValueError(f"not a WARC record: {data[:80]!r}")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"wrong length of record {fields['warc-record-id']}")
    kind, block = fields["warc-type"].lower(), rest[:-4]
    payload, http = block, {}
    stored = [block]
    if fields.get("content-type", "").lower().startswith("application/http"):
        top, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http, payload = _fields(top)[1], body[0] if body else b""
        stored = [payload]
        if "chunked" in http.get("transfer-encoding", "").lower():
            payload = _unchunked(payload)
            stored.append(payload)  # archives hold the digest of either form
    whole = kind != "revisit" and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    if not _agrees(fields.get("warc-block-digest"), block) or whole and not _agrees(fields.get("warc-payload-digest"), *stored):
        raise ValueError(f"damaged payload of record {fields['warc-record-id']}")
    named = lambda name: fields[name].removeprefix("<").removesuffix(">") if name in fields else None
    number = lambda name: int(x[1]) if (x := re.fullmatch(r"urn:page:(-?[0-9]{1,19})", named(name) or "")) else None
    size = http.get("content-length", "") if kind == "revisit" else len(payload)
    return {
        "page_id": number("warc-record-id"),
        "record_id": named("warc-record-id"),
        "uri": named("warc-target-uri"),
        "record_type": kind,
        "refers_to": number("warc-refers-to"),
        "refers_to_id": named("warc-refers-to"),
        "payload_bytes": int(size) if re.fullmatch("[0-9]{1,18}", str(size)) else None,
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": payload if kind != "revisit" else None,
    }


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        rows = (r for batch in batches for at in range(0, len(batch), 64) for r in batch.slice(at, 64).to_pylist())
        if (first := next(rows, None)) is None:
            return
        made = (record(r["page_id"], r["url"], (r["html"] or "").encode(), r["digest"], r["refers_to"], date) for r in chain([first], rows))
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"  # a repeated task writes a new archive; the list names those that count
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            count = write_archive(out, made)
        yield pa.RecordBatch.from_pylist([{"name": name, "records": count}])

    return run


def write_archives(pages: DataFrame, shared_bytes: int = SHARED_BYTES) -> str:
    """Write a record per row of ``pages`` (page_id, url, html) to archives; their folder.

    Of pages with equal payloads of at least ``shared_bytes`` bytes, the one
    with the smallest page_id holds the payload and the others refer to it. A
    null html is an empty payload. Rows without page_id refer to a page that
    has one, or hold their payload; rows that repeat the smallest page_id all
    hold it. Other columns are not read.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "archives")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    shared = rows.filter(F.col("size") >= shared_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    shared = saved(shared.filter("pages > 1 and first is not null").select("digest", "first"), "shared_payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    named = rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    named.mapInArrow(_writer(f"{folder}/data", date), "name string, records long").write.parquet(f"{folder}/list")
    return folder


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of archives, checked; with their payloads if asked for.

    The folder is one of ``write_archives``, or any with ``.warc.zst`` files in it.
    Each archive is read by one task, one record at a time. A record or archive
    that is cut short, has wrong lengths or a wrong digest stops the job.
    """
    schema = RECORD + ", payload binary" * payloads
    store, root = open_folder(folder)
    own = store.get_file_info(f"{root}/list").type == fs.FileType.Directory
    data = f"{folder}/data" if own else folder

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(data)
        names = [n.partition(" ")[0] for n in schema.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        form = pa.schema([(n, kinds[c.partition(" ")[2]]) for n, c in zip(names, schema.split(", "))])
        for archive in (r for batch in batches for r in batch.to_pylist()):
            with files.open_input_stream(f"{path}/{archive['name']}", compression=None) as source:
                records, count = map(parsed, read_archive(source)), 0
                while part := list(islice(records, 64)):
                    count += len(part)
                    yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in part], schema=form)
            if archive["records"] not in (None, count):
                raise ValueError(f"archive {archive['name']} has {count} records, not {archive['records']}")

    if own:
        archives = spark.read.parquet(f"{folder}/list")
        count = archives.count()
    else:
        inside = [f.path for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file and f.path.endswith(".warc.zst")]
        archives = spark.createDataFrame([(f[len(root.rstrip("/")) + 1 :], None) for f in inside], "name string, records long")
        count = len(inside)
    return archives.repartition(max(1, count), "name").mapInArrow(run, schema)
