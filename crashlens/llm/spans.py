"""Remove long strings that an earlier document holds, by merging suffix orders.

Texts lie in chunks, files in the shared folder that tasks open when they need
them. Winnowing picks anchors: in every string of ``SPAN`` bytes the smallest
hash of ``GRAM`` bytes, so equal strings have equal anchors. Only anchors that
occur in several documents go on, each with the strings it stands for. They are
dealt out by anchor, so that all copies of a string meet in one bucket.

A bucket takes a group of anchors at a time, sorts its suffixes shard by shard
and keeps each shard's Burrows-Wheeler transform, in which ``WORD`` bytes count
as one character. The transforms are merged by refining their interleave: a pass
over the merged transform sorts the interleave by one more character and shows
where common prefixes end. After ``SPAN`` bytes every interval without an end in
it is one repeated string, and its first document is known. No pass sorts the suffixes of different shards against each other.

An anchor can have more surroundings than a task holds, as a fixed phrase does in
a large corpus. The strings around it are dealt out one by one, by their place
around the anchor and a hash, so that equal strings still meet.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import LAST_ID, open_folder, order_id, saved
from crashlens.workspace import run_folder

SPAN, GRAM = 50, 20
WIDTH = SPAN - GRAM + 1
#: Bytes around an anchor that can share a string with it, and a byte that no UTF-8 text has.
AROUND, OUTSIDE = 2 * SPAN - GRAM, 0xFF
CHUNK_BYTES = 4 << 20
#: Anchors whose counts, and surroundings whose suffixes, one task holds.
BUCKET_ANCHORS, BUCKET_PLACES = 2_000_000, 100_000
#: An anchor with more than this part of a bucket's places is frequent.
FREQUENT_PART = 5
#: Strings around frequent anchors that one task compares.
SHARE_STRINGS = 400_000
#: Surroundings that are merged at once, few enough for a processor's cache, and those of one shard.
GROUP_PLACES, SHARD_PLACES = 1_000, 500
#: Bytes that count as one character in the transforms; SPAN is a multiple.
WORD = 5


class Chunk:
    """Some documents' bytes in a row, with the end and the order number of each."""

    def __init__(self, data: bytes, ends: np.ndarray, holders: np.ndarray):
        self.raw, self.data = data, np.frombuffer(data, np.uint8)
        self.ends, self.holders = ends, holders
        self.starts = np.r_[0, ends[:-1]].astype(np.int64)

    def write(self, folder: str, name: str) -> None:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        head = np.r_[len(self.ends), self.ends, self.holders].astype(np.int64).tobytes()
        with files.open_output_stream(f"{path}/{name}") as out:
            out.write(zstandard.compress(head + self.raw, 3))

    @classmethod
    def read(cls, folder: str, name: str) -> Chunk:
        files, path = open_folder(folder)
        with files.open_input_stream(f"{path}/{name}") as source:
            data = zstandard.decompress(source.read())
        docs = int(np.frombuffer(data, np.int64, 1)[0])
        ends, holders = np.frombuffer(data, np.int64, 2 * docs, 8).reshape(2, -1)
        return cls(data[8 + 16 * docs :], ends, holders)

    def anchors(self) -> tuple[np.ndarray, ...]:
        """Places and hashes of the anchors, in the order of the hashes, and where the
        first and the last string begin that each of them stands for."""
        if len(self.data) < SPAN:
            return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64))
        grams = _gram_hashes(self.data)
        # Half of each hash and its place: the first of equal hashes is the smallest.
        half = np.uint64(32)
        least = _running(grams >> half << half | np.arange(len(grams), dtype=np.uint64), WIDTH, np.minimum)
        whole = np.ones(len(least), bool)
        for end in self.ends.tolist():  # no string reaches over the end of its document
            whole[max(0, end - SPAN + 1) : end] = False
        strings = np.flatnonzero(whole)
        places = (least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        turns = np.flatnonzero(_begins(places))
        places, first, last = places[turns], strings[turns], strings[np.r_[turns, len(strings)][1:] - 1]
        hashes = _stirred(grams[places])
        order = np.argsort(hashes, kind="stable")
        return places[order], hashes[order], first[order], last[order]


def _stirred(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    return x * np.uint64(0xD6E8FEB86659FD93)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on, built from hashes of half the length."""
    halves = {1: _stirred(data.astype(np.uint64) + np.uint64(1))}
    size = 1
    while 2 * size <= GRAM:
        one = halves[size]
        halves[2 * size] = _stirred(one[:-size] ^ (one[size:] >> np.uint64(7)) ^ (one[size:] << np.uint64(9)))
        size *= 2
    total, covered = halves[size], size
    while covered < GRAM:
        part = max(s for s in halves if s <= GRAM - covered)
        more = halves[part][covered:]
        total = _stirred(total[: len(more)] ^ (more >> np.uint64(11)) ^ (more << np.uint64(5)))
        covered += part
    return total


def _running(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The pick (minimum or maximum) of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _begins(values: np.ndarray) -> np.ndarray:
    """Whether each of some sorted values is the first of its kind."""
    return np.r_[True, values[1:] != values[:-1]][: len(values)]


def _bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted hashes begins."""
    limits = [(b << 64) // buckets for b in range(1, buckets)]
    return np.r_[0, np.searchsorted(hashes, np.array(limits, np.uint64)), len(hashes)]


def _into_chunks(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        holders: list[int] = []

        def flush() -> pa.RecordBatch:
            name = uuid.uuid4().hex  # a repeated task writes chunks of its own; the saved list names those that count
            chunk = Chunk(b"".join(held), np.cumsum([len(t) for t in held]), np.array(holders))
            chunk.write(folder, name)
            held.clear()
            holders.clear()
            return pa.record_batch([pa.array([name]), pa.array([len(chunk.data)])], ["chunk", "bytes"])

        size = 0
        for batch in batches:
            for holder, text in zip(batch.column(0), batch.column(1)):
                held.append((text.as_py() or "").encode())
                holders.append(holder.as_py())
                size += len(held[-1])
                if size >= CHUNK_BYTES:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    return run


def _anchor_marks(folder: str, buckets: int):
    """Per chunk and bucket, a mark for each distinct anchor and whether two documents of the chunk hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            chunk = Chunk.read(folder, name)
            places, hashes, _, _ = chunk.anchors()
            doc = np.searchsorted(chunk.ends, places, side="right")
            first = np.flatnonzero(_begins(hashes))
            low, high = (f.reduceat(doc, first) if len(first) else doc for f in (np.minimum, np.maximum))
            marks, twice = hashes[first].astype(np.uint32), (low != high)
            edges = _bucket_edges(hashes[first], buckets)
            parts = [(b, name, marks[x:y].tobytes(), twice[x:y].tobytes()) for b, (x, y) in enumerate(zip(edges, edges[1:])) if x < y]
            if parts:
                yield pa.record_batch([pa.array(c) for c in zip(*parts)], ["bucket", "chunk", "marks", "twice"])

    return run


def _repeated(rows):
    """Which marks of each chunk occur in another document."""
    marks = [np.frombuffer(m.as_py(), np.uint32) for m in rows["marks"]]
    twice = [np.frombuffer(t.as_py(), bool) for t in rows["twice"]]
    _, which, count = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    hits = (count[which] > 1) | np.concatenate(twice)
    split = np.split(hits, np.cumsum([len(m) for m in marks])[:-1])
    return pa.table(
        {"bucket": rows["bucket"], "chunk": rows["chunk"], "hits": pa.array([np.packbits(h).tobytes() for h in split]), "size": pa.array([len(h) for h in split]), "found": pa.array([int(h.sum()) for h in split])}
    )


PLACES = "bucket long, chunk string, around binary, first binary, place binary, which binary, many map<long,long>"


def _surroundings(folder: str, buckets: int, few: int):
    """Per chunk and bucket, the distinct surroundings of repeated anchors, the first document
    of the chunk for each, the places that have them, and how many each anchor has if more than ``few``."""

    def run(key, rows):
        name = key[0].as_py()
        rows = sorted(rows.to_pylist(), key=lambda r: r["bucket"])
        hits = np.concatenate([np.unpackbits(np.frombuffer(r["hits"], np.uint8), count=r["size"]) for r in rows]).astype(bool)
        chunk = Chunk.read(folder, name)
        anchors = chunk.anchors()
        kept = hits[np.cumsum(_begins(anchors[1])) - 1]
        places, hashes, begin, end = (a[kept] for a in anchors)
        doc = np.searchsorted(chunk.ends, places, side="right")
        out = []
        windows = np.lib.stride_tricks.sliding_window_view(np.pad(chunk.data, (SPAN - GRAM, SPAN), constant_values=OUTSIDE), AROUND)
        step = np.arange(GRAM - SPAN, SPAN)
        edges = _bucket_edges(hashes, buckets)
        for bucket in np.flatnonzero(np.diff(edges)).tolist():
            own, docs, marks, low, high = (a[edges[bucket] : edges[bucket + 1]] for a in (places, doc, hashes, begin, end))
            text = windows[own]
            text[(step < (low - own)[:, None]) | (step >= (high + SPAN - own)[:, None])] = OUTSIDE
            distinct, which = _distinct(text)
            first = np.full(len(distinct), LAST_ID)
            np.minimum.at(first, which, chunk.holders[docs])
            turns = np.flatnonzero(_begins(marks))  # an anchor's surroundings are numbered in a row
            count = np.diff(np.maximum.reduceat(which, turns), prepend=-1)
            many = list(zip(marks[turns][count > few].view(np.int64).tolist(), count[count > few].tolist()))
            out.append((bucket, name, zstandard.compress(b"".join(distinct), 1), first.tobytes(), own.astype(np.int32).tobytes(), which.astype(np.int32).tobytes(), many))
        columns = zip(*out) if out else [[]] * 7
        kinds = [pa.int64(), pa.string(), *[pa.binary()] * 4, pa.map_(pa.int64(), pa.int64())]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "chunk", "around", "first", "place", "which", "many"])

    return run


def _distinct(text: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct rows, and which of them each row is."""
    numbers: dict[bytes, int] = {}
    data, size = text.tobytes(), text.shape[1]
    which = [numbers.setdefault(data[i : i + size], len(numbers)) for i in range(0, len(data), size)]
    return list(numbers), np.array(which, np.int64)


def _with_frequent(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple]:
    """The bucket, chunk, surroundings and first documents of each row, and which surroundings have a frequent anchor."""
    for row in (r for batch in batches for at in range(len(batch)) for r in batch.slice(at, 1).to_pylist()):
        text = np.frombuffer(zstandard.decompress(row["around"]), np.uint8).reshape(-1, AROUND)
        marks = _stirred(_gram_hashes(text[:, SPAN - GRAM : SPAN].ravel())[::GRAM])
        yield row["bucket"], row["chunk"], text, np.frombuffer(row["first"], np.int64), np.isin(marks.view(np.int64), frequent)


RARE = "bucket long, chunk string, around binary, first binary, at binary"


def _rare_surroundings(frequent: np.ndarray):
    """The surroundings without those of frequent anchors, and their numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, chunk, text, first, often in _with_frequent(batches, frequent):
            if len(at := np.flatnonzero(~often)):
                values = bucket, chunk, zstandard.compress(text[at].tobytes(), 1), first[at].tobytes(), at.astype(np.int32).tobytes()
                yield pa.record_batch([pa.array([v]) for v in values], ["bucket", "chunk", "around", "first", "at"])

    return run


STRINGS = "share long, bucket long, chunk string, step int, at binary, strings binary, first binary, which binary"


def _frequent_strings(frequent: np.ndarray, shares: int):
    """Per chunk and share, the distinct strings around frequent anchors, the first document
    of the chunk for each, and the surroundings that have them ``step`` bytes from their start."""
    weights = _stirred(np.arange(1, SPAN + 1, dtype=np.uint64))
    names = [c.split()[0] for c in STRINGS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), *[pa.binary()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, chunk, text, first, often in _with_frequent(batches, frequent):
            text, numbers = text[often], np.flatnonzero(often)
            for step in range(WIDTH if len(text) else 0):
                string = text[:, step : step + SPAN]
                share = (_stirred(string @ weights) >> np.uint64(32)) % np.uint64(shares)
                share[(string == OUTSIDE).any(axis=1)] = shares  # not a string of one document
                order = np.argsort(share, kind="stable")
                edges = np.searchsorted(share[order], np.arange(shares + 1, dtype=np.uint64))
                out = []
                for part in np.flatnonzero(np.diff(edges)).tolist():
                    own = order[edges[part] : edges[part + 1]]
                    distinct, which = _distinct(string[own])
                    least = np.full(len(distinct), LAST_ID)
                    np.minimum.at(least, which, first[numbers[own]])
                    packed = zstandard.compress(b"".join(distinct), 1)
                    out.append((part * WIDTH + step, bucket, chunk, step, numbers[own].astype(np.int32).tobytes(), packed, least.tobytes(), which.astype(np.int32).tobytes()))
                if out:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return run


FOUND = "bucket long, chunk string, step int, at binary, holders binary"


def _first_of_strings(rows):
    """For each chunk's strings around frequent anchors, the first document that holds them."""
    texts = [zstandard.decompress(t.as_py()) for t in rows["strings"]]
    distinct, which = _distinct(np.frombuffer(b"".join(texts), np.uint8).reshape(-1, SPAN))
    least = np.full(len(distinct), LAST_ID)
    np.minimum.at(least, which, np.concatenate([np.frombuffer(f.as_py(), np.int64) for f in rows["first"]]))
    parts = np.split(least[which], np.cumsum([len(t) // SPAN for t in texts])[:-1])
    packed = [zstandard.compress(part[np.frombuffer(w.as_py(), np.int32)].tobytes(), 1) for part, w in zip(parts, rows["which"])]
    return rows.select(["bucket", "chunk", "step", "at"]).append_column("holders", pa.array(packed, pa.binary()))


def _ranks(values: np.ndarray) -> np.ndarray:
    """The values numbered by size, equal ones alike."""
    order = np.argsort(values)
    found = np.empty(len(values), np.int64)
    found[order] = np.cumsum(_begins(values[order])) - 1
    return found


def _words(text: np.ndarray) -> np.ndarray:
    """The WORD bytes from each place of each row on, round its end, as numbers in their order."""
    word = np.zeros(text.shape, np.int64)
    for step in range(WORD):
        word = (word << 8) | np.roll(text, -step, axis=1)
    return _ranks(word.ravel()).reshape(text.shape)


def _transform(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted rotations of a shard's rows, compared over at least SPAN bytes, and the word before each."""
    rank, size = word, WORD
    while size < SPAN:
        base = int(rank.max()) + 1
        together = 3 if base < 1 << 21 else 2  # as many numbers as fit into one
        joined = rank
        for step in range(1, together):
            joined = joined * base + np.roll(rank, -step * size, axis=1)
        size *= together
        rank = _ranks(joined.ravel()).reshape(word.shape)
    order = np.argsort(rank.ravel())
    return order, np.roll(word, WORD, axis=1).ravel()[order]


def equal_strings(text: np.ndarray, shard: int = SHARD_PLACES) -> np.ndarray:
    """For each rotation of each row of bytes, a number that it shares with those that begin
    with the same SPAN bytes, from merging the transforms of shards of the rows."""
    word = _words(text)
    parts = [_transform(word[at : at + shard]) for at in range(0, len(word), shard)]
    sizes = [len(order) for order, _ in parts]
    before = np.concatenate([b for _, b in parts]).astype(np.min_scalar_type(int(word.max())))
    source = np.repeat(np.arange(len(parts), dtype=np.min_scalar_type(len(parts))), sizes)
    place = np.arange(len(source))  # of each shard's rotations in the interleave, shard by shard
    interval = np.zeros(len(source), np.int32)
    follows = np.empty_like(before)
    for _ in range(SPAN // WORD):  # each pass sorts by one more word
        follows[place] = before
        order = np.argsort(follows, kind="stable")
        interval, source, first = interval[order], source[order], follows[order]
        interval = np.cumsum(np.r_[False, (interval[1:] != interval[:-1]) | (first[1:] != first[:-1])], dtype=np.int32)
        place = np.argsort(source, kind="stable")
    found = np.empty(len(source), np.int32)
    starts = np.cumsum([0, *sizes[:-1]])
    found[np.concatenate([order + at for (order, _), at in zip(parts, starts)])] = interval[place]
    return found.reshape(text.shape)


def _by_anchor(text: np.ndarray) -> Iterator[np.ndarray]:
    """The numbers of the rows in groups of GROUP_PLACES or more, all rows of an anchor
    in one group. A row that is alone with its anchor has nothing to be compared with."""
    anchor = np.ascontiguousarray(text[:, SPAN - GRAM : SPAN]).view(f"V{GRAM}").ravel()
    _, which, count = np.unique(anchor, return_inverse=True, return_counts=True)
    order = np.argsort(which, kind="stable")
    order = order[count[which[order]] > 1]
    start = 0
    for turn in np.flatnonzero(_begins(which[order])).tolist():
        if turn - start >= GROUP_PLACES:
            yield order[start:turn]
            start = turn
    if start < len(order):
        yield order[start:]


def _first_holders(rows):
    """For each chunk's surroundings, the first document that holds each string in them."""
    texts = [zstandard.decompress(t.as_py()) for t in rows["around"]]
    distinct, which = _distinct(np.frombuffer(b"".join(texts), np.uint8).reshape(-1, AROUND))
    text = np.frombuffer(b"".join(distinct), np.uint8).reshape(-1, AROUND)
    holder = np.full(len(text), LAST_ID)
    np.minimum.at(holder, which, np.concatenate([np.frombuffer(f.as_py(), np.int64) for f in rows["first"]]))
    outside = np.cumsum(np.pad(text == OUTSIDE, ((0, 0), (1, 0))), axis=1, dtype=np.uint8)
    whole = outside[:, SPAN:] == outside[:, :-SPAN]
    first = np.where(whole, holder[:, None], LAST_ID)
    for group in _by_anchor(text):
        string, fits = equal_strings(text[group])[:, :WIDTH], whole[group]
        least = np.full(int(string.max()) + 1, LAST_ID)
        np.minimum.at(least, string[fits], np.broadcast_to(holder[group, None], string.shape)[fits])
        first[group] = np.where(fits, least[string], LAST_ID)
    ends = np.cumsum([len(t) // AROUND for t in texts])
    packed = [zstandard.compress(first[part].tobytes(), 1) for part in np.split(which, ends[:-1])]
    return pa.table({"bucket": rows["bucket"], "chunk": rows["chunk"], "step": pa.nulls(len(packed), pa.int32()), "at": rows["at"], "holders": pa.array(packed, pa.binary())})


RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary())])


def _without_repeats(folder: str):
    """The documents of a chunk without the strings that an earlier document holds."""

    def run(key, listed, rows):
        chunk = Chunk.read(folder, key[0].as_py())
        change = np.zeros(len(chunk.data) + 1, np.int32)
        found, placed = defaultdict(list), []
        for row in rows.to_pylist():
            (placed if row["holders"] is None else found[row["bucket"]]).append(row)
        for row in placed:
            place, which = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("place", "which"))
            first = np.full((which.max() + 1, WIDTH), LAST_ID)
            for part in found[row["bucket"]]:
                at = slice(None) if part["at"] is None else np.frombuffer(part["at"], np.int32)
                holders = np.frombuffer(zstandard.decompress(part["holders"]), np.int64)
                if part["step"] is None:
                    first[at] = holders.reshape(-1, WIDTH)
                else:
                    first[at, part["step"]] = holders
            first = first[which]
            own = chunk.holders[np.searchsorted(chunk.ends, place, side="right")]
            at, step = np.nonzero(first < own[:, None])
            begin = place[at] + step + GRAM - SPAN
            np.add.at(change, begin, 1)
            np.add.at(change, begin + SPAN, -1)
        gone = np.cumsum(change)[:-1] > 0
        out = []
        for start, end, holder in zip(chunk.starts.tolist(), chunk.ends.tolist(), chunk.holders.tolist()):
            own = gone[start:end]
            turns = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8)))
            out.append((None if holder == LAST_ID else holder, end - start, int(own.sum()), turns.reshape(-1, 2).tolist(), chunk.data[start:end][~own].tobytes()))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), RESULT)], schema=RESULT)

    return run


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept) per row of ``docs`` (doc_id, text), in UTF-8 bytes.

    Every byte goes that lies in a string of ``SPAN`` bytes which also starts in
    a document with a smaller doc_id. ``spans`` lists the removed runs as [start,
    end), ``kept`` is the rest, which need not be whole characters.

    Null and empty texts have no bytes. Rows that share a doc_id never remove
    each other's bytes; rows without one come after all others. Other columns
    are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "text_chunks")
    texts = docs.select(order_id(F.col("doc_id")).alias("holder"), "text")
    chunks = saved(texts.mapInArrow(_into_chunks(folder), "chunk string, bytes long"), "chunks")
    count, size = chunks.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    names = chunks.select("chunk").repartition(max(1, count), "chunk")

    buckets = 1 + 2 * size // (WIDTH + 1) // BUCKET_ANCHORS
    marks = names.mapInArrow(_anchor_marks(folder, buckets), "bucket long, chunk string, marks binary, twice binary")
    hits = saved(marks.groupBy("bucket").applyInArrow(_repeated, "bucket long, chunk string, hits binary, size long, found long"), "repeated_anchors")
    places = 1 + (hits.agg(F.sum("found")).first()[0] or 0) // BUCKET_PLACES
    few = BUCKET_PLACES // FREQUENT_PART // max(1, count)  # what the chunks leave out is no more than makes an anchor frequent
    # The hits are small but stand for much work: as many tasks as chunks, whatever their size.
    dealt = hits.repartition(max(1, count), "chunk")
    around = saved(dealt.groupBy("chunk").applyInArrow(_surroundings(folder, places, few), PLACES), "surroundings")
    many = around.select(F.explode("many").alias("anchor", "places")).groupBy("anchor").agg(F.sum("places").alias("places"))
    frequent = many.filter(F.col("places") > BUCKET_PLACES // FREQUENT_PART).collect()

    texts = around.select("bucket", "chunk", "around", "first")
    anchors = np.array([r.anchor for r in frequent], np.int64)
    rare = texts.mapInArrow(_rare_surroundings(anchors), RARE) if frequent else texts.withColumn("at", F.lit(None).cast("binary"))
    first = rare.groupBy("bucket").applyInArrow(_first_holders, FOUND)
    if frequent:
        shares = 1 + 2 * sum(r.places for r in frequent) // SHARE_STRINGS
        first = first.union(texts.mapInArrow(_frequent_strings(anchors, shares), STRINGS).groupBy("share").applyInArrow(_first_of_strings, FOUND))
    known = around.select("bucket", "chunk", "place", "which").unionByName(first, allowMissingColumns=True)
    schema = "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary"
    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(_without_repeats(folder), schema)
