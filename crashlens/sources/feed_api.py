"""The paged crash feed as a Spark data source.

The feed serves records dated after a cursor in pages of ``page_size`` records
(limit/offset). Instead of paging serially on the driver, this source plans one
Spark partition per page and fetches pages on the executors, in the order of the
feed's own unique row id, so no record stands on two pages or on none. The number of pages comes from a count request; the last
partition keeps reading until it meets an empty page, so records added after
the count are still read. A page that cannot be fetched after ``retries``
attempts fails its task, and with it the read: a partial extract is never
returned.

Two transports exist: ``http`` for the live endpoint, and ``folder`` for a
folder of landed page files on any file system that Arrow opens (local, HDFS,
object stores), read in name order. Their paths are listed once, when the read
is planned; files that land later belong to the next read. The source's classes
travel to the Python workers by value, so the package need not be installed
on the executors.

Usage::

    register(spark)
    feed = (spark.read.format("crash_feed")
            .option("url", "https://host/resource.json")
            .option("after", "2024-08-31")
            .load())
"""

from __future__ import annotations

import json
import math
import re
import sys
import time
import urllib.parse
import urllib.request
from typing import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from crashlens.schema import FEED_RECORD_COLUMNS

PAGE_SIZE = 50_000

# DDL of what the source returns: the record fields, then the page position.
_FIELDS = [
    "location STRUCT<latitude: STRING, longitude: STRING>" if c == "location" else f"{c} STRING"
    for c in FEED_RECORD_COLUMNS
]
FEED_API_SCHEMA = ", ".join([*_FIELDS, "page_no BIGINT", "row_no INT"])


class PagePartition(InputPartition):
    """The pages one task reads: the number of each and where it is found. The
    task that holds ``read_on_after`` reads on behind it until a page is empty."""

    def __init__(self, index: int, pages: list[tuple[int, str]], read_on_after: int | None):
        super().__init__(index)
        self.pages = pages
        self.read_on_after = read_on_after


def _http_get(url: str, params: dict, retries: int, timeout: float) -> list:
    query = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
    error = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(query, timeout=timeout) as response:
                return json.loads(response.read().decode("utf-8"))
        except Exception as err:  # retried below, then raised
            error = err
            time.sleep(min(2**attempt, 30))
    raise RuntimeError(f"feed page request failed after {retries + 1} attempts: {query}") from error


class _HttpTransport:
    grows = True  # records can be added after the count

    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.after = options.get("after")
        self.retries = int(options.get("retries", 3))
        self.timeout = float(options.get("timeout", 120))

    def _where(self) -> dict:
        if not self.after:
            return {}
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", self.after):
            raise ValueError(f"'after' must be a yyyy-MM-dd date, not {self.after!r}")
        return {"$where": f"crash_date > '{self.after}'"}

    def places(self) -> list[str]:
        """Where each page is found: the feed's address, at least once."""
        rows = _http_get(self.url, {**self._where(), "$select": "count(*) AS n"}, self.retries, self.timeout)
        return [self.url] * max(1, math.ceil(int(rows[0]["n"]) / self.page_size) if rows else 0)

    def page(self, page_no: int, place: str) -> list:
        params = {**self._where(), "$order": ":id", "$limit": self.page_size, "$offset": page_no * self.page_size}
        return _http_get(place, params, self.retries, self.timeout)


class _FolderTransport:
    """Page files ``*.json`` in a folder that every executor can open; a file
    holds a JSON array of records or one record per line."""

    grows = False

    def __init__(self, options: dict):
        url = options["url"]
        if re.match("file:/(?!/)", url):  # as Spark writes local paths
            url = url.replace("file:", "file://", 1)
        self.files, self.folder = fs.FileSystem.from_uri(url) if "://" in url else (fs.LocalFileSystem(), url)
        self.after = options.get("after")

    def places(self) -> list[str]:
        """The paths of the pages in name order."""
        found = self.files.get_file_info(fs.FileSelector(self.folder))
        return sorted(f.path for f in found if f.type == fs.FileType.File and f.path.endswith(".json"))

    def page(self, page_no: int, place: str) -> list:
        with self.files.open_input_stream(place) as source:
            text = source.read().decode("utf-8").strip()
        if not text.startswith("["):
            text = "[" + ",".join(line for line in text.split("\n") if line.strip()) + "]"
        records = json.loads(text)
        if self.after:
            records = [r for r in records if (r.get("crash_date") or "")[:10] > self.after]
        return records


def _transport(options: dict):
    kind = options.get("transport", "http")
    if kind == "folder":
        return _FolderTransport(options)
    if kind == "http":
        return _HttpTransport(options)
    raise ValueError(f"unknown transport {kind!r}")


def _text(v):
    return None if v is None else str(v)


def _batch(records: list, page_no: int) -> pa.RecordBatch:
    """The records of a page as one Arrow batch."""
    columns = {c: pa.array([_text(r.get(c)) for r in records], pa.string()) for c in FEED_RECORD_COLUMNS if c != "location"}
    points = [r.get("location") for r in records]
    columns["location"] = pa.array(
        [None if p is None else {k: _text(p.get(k)) for k in ("latitude", "longitude")} for p in points],
        pa.struct([("latitude", pa.string()), ("longitude", pa.string())]),
    )
    position = [pa.array([page_no] * len(records), pa.int64()), pa.array(range(len(records)), pa.int32())]
    return pa.record_batch(
        [columns[c] for c in FEED_RECORD_COLUMNS] + position, [*FEED_RECORD_COLUMNS, "page_no", "row_no"]
    )


class CrashFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        transport = _transport(self.options)
        pages = list(enumerate(transport.places()))
        last = len(pages) - 1 if transport.grows else None
        # With max_parallel, partition k reads pages k, k + n, k + 2n, ... so
        # that no more than n requests run at once; by default one page each.
        width = min(int(self.options.get("max_parallel", 0)) or len(pages), len(pages))
        parts = [PagePartition(k, pages[k::width], last) for k in range(width)]
        return parts or [PagePartition(0, [], None)]

    def read(self, partition: PagePartition) -> Iterator[pa.RecordBatch]:
        transport = _transport(self.options)
        for page_no, place in partition.pages:
            records = transport.page(page_no, place)
            yield _batch(records, page_no)
            while records and partition.read_on_after is not None and page_no >= partition.read_on_after:
                page_no += 1
                records = transport.page(page_no, place)
                yield _batch(records, page_no)


class CrashFeedSource(DataSource):
    """``spark.read.format("crash_feed")``: the paged feed, one partition per page."""

    @classmethod
    def name(cls) -> str:
        return "crash_feed"

    def schema(self) -> str:
        return FEED_API_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return CrashFeedReader(self.options)


def register(spark) -> None:
    """Make ``crash_feed`` available to ``spark.read.format``.

    The source's classes are sent to the Python workers by value, so reading
    works even where only the driver can import this package (a notebook or
    a job run from a checkout); an installed package is then not required.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(CrashFeedSource)


def read_feed_api(
    spark,
    url: str,
    after: str | None = None,
    page_size: int = PAGE_SIZE,
    transport: str = "http",
    retries: int = 3,
    max_parallel: int = 0,
):
    """The feed records dated after ``after`` as a DataFrame, one partition per
    page of ``page_size``; pass it to the daily load as its extract."""
    register(spark)
    reader = (
        spark.read.format(CrashFeedSource.name())
        .option("url", url)
        .option("page_size", page_size)
        .option("transport", transport)
        .option("retries", retries)
        .option("max_parallel", max_parallel)
    )
    if after:
        reader = reader.option("after", after)
    return reader.load()
