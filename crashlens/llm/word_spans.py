"""Remove long runs of words that an earlier document, or the same one, already holds.

Every window of ``WINDOW`` words has an anchor: the short run of words in it with
the smallest hash. Equal windows have equal anchors, so documents are cut into
stretches of windows with one anchor, and the stretches of an anchor form a shard
of the reference text. Its suffix automaton grows while they pass in document
order: the length of the longest match that ends at a word tells whether the
window there has been seen before.

Most anchors occur once. They are sorted out first by a bitmap of the repeated
ones, which goes to all tasks and has a fixed largest size; where it lets a
single anchor pass, its automaton finds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import once_per_worker, order_id, saved

WINDOW = 20
ANCHOR = 6
#: Bytes of text whose words are held at once.
PIECE = 1 << 20
#: Bits for the place of any word in such a piece and the overlap before it.
PLACE_BITS = 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bits of the bitmap of repeated anchors for each of them, and its largest size.
BITS_EACH = 16
MOST_BITS = 1 << 29
#: An anchor with more stretches than this has its windows dealt out one by one.
CROWDED = 1_000

FACTOR = 0x9E3779B97F4A7C15
STRETCH = "key long, holder long, version long, start long, windows long, words binary"
REPEAT = "holder long, version long, start long, windows long"


def word_runs(text: bytes, overlap: int = 0, size: int = PIECE) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text, about ``size`` bytes at a time, with the place of the
    first. Each run begins with the last ``overlap`` words of the one before."""
    words, first, start = [], 0, 0
    while start < len(text):
        space = SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        words += text[start:end].split()
        yield first, words
        kept = words[-overlap:] if overlap else []
        first += len(words) - len(kept)
        words, start = kept, end


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse."""
    steps = np.ones((2, size + 1), "uint64")
    steps[:, 1:] = np.array([[FACTOR], [pow(FACTOR, -1, 2**64)]], "uint64")
    return tuple(np.cumprod(steps, axis=1))


class Hashes:
    """Hashes of any run of words in a list."""

    def __init__(self, words: list[bytes]):
        size = len(words).bit_length()
        up, self.down = once_per_worker(("powers", size), lambda: _powers(1 << size))
        own = hash_array(np.array(words, dtype=object), categorize=False)
        self.sums = np.zeros(len(words) + 1, "uint64")
        np.cumsum(own * up[: len(words)], out=self.sums[1:])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` words."""
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])

    def runs(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + size] - self.sums[start]) * self.down[start])


def stretches(words: list[bytes], hashes: Hashes, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, hash of
    the anchor, hash of all words in the run."""
    if len(words) < window:
        return tuple(np.zeros(0, kind) for kind in ("int64", "int64", "uint64", "uint64"))
    anchor = min(ANCHOR, window)
    grams = hashes.grams(anchor)
    # The place takes the lowest bits, so that the first of equal hashes is the smallest.
    bits = np.uint64(PLACE_BITS)
    low = grams >> bits << bits | np.arange(len(grams), dtype="uint64")
    reach, whole = 1, window - anchor + 1
    while reach < whole:
        step = min(reach, whole - reach)
        low = np.minimum(low[step:], low[:-step])
        reach += step
    start = np.append(0, np.flatnonzero(low[1:] != low[:-1]) + 1)
    windows = np.diff(np.append(start, len(low)))
    place = low[start] & np.uint64((1 << PLACE_BITS) - 1)
    return start, windows, grams[place], hashes.runs(start, windows + window - 1)


def anchor_counts(texts: DataFrame, window: int) -> DataFrame:
    """Every anchor that occurs at least twice, with its number of stretches."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, "uint64")]
            for body in batch["body"]:
                found += [stretches(words, Hashes(words), window)[2] for _, words in word_runs(body.as_py(), window - 1)]
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view("int64")), pa.array(times)], ["key", "times"])

    keys = texts.select("body").mapInArrow(count, "key long, times long")
    return keys.groupBy("key").agg(F.sum("times").alias("times")).filter("times > 1")


def repeated_anchors(anchors: DataFrame) -> tuple[bytes, np.ndarray]:
    """A bitmap of the anchors by their lowest bits, and the crowded ones, at most a million."""
    number, total = anchors.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    bits = min(MOST_BITS, max(1 << 15, 1 << (BITS_EACH * number).bit_length()))
    place = F.col("key").bitwiseAND(bits - 1)
    parts = anchors.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND((1 << 15) - 1)).alias("bits"))
    bitmap = bytearray(bits // 8)
    for row in parts.toLocalIterator():
        bitmap[row.part << 12 : (row.part + 1) << 12] = row.bits
    crowded = anchors.filter(F.col("times") > max(CROWDED, total // 1_000_000)).select("key")
    return bytes(bitmap), np.sort(np.array([row.key for row in crowded.collect()], "int64"))


def _shared(words: list[bytes], window: int, bitmap: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches whose anchor may occur elsewhere; single windows where it is crowded."""
    hashes = Hashes(words)
    start, windows, key, digest = stretches(words, hashes, window)
    bit = key & np.uint64(8 * len(bitmap) - 1)
    known = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("uint8") & 1).astype(bool)
    start, windows, key, digest = (values[known] for values in (start, windows, key, digest))
    many = np.isin(key.view("int64"), crowded) if len(crowded) else np.zeros(len(key), bool)
    if many.any():
        single = np.concatenate([np.arange(s, s + n) for s, n in zip(start[many], windows[many])])
        own = hashes.runs(single, window)
        start, windows = np.append(start[~many], single), np.append(windows[~many], np.ones(len(single), "int64"))
        key, digest = np.append(key[~many], own), np.append(digest[~many], own)
    return start, windows, key, digest


def _runs(document: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Adjoining stretches of one document made one."""
    order = np.lexsort((start, document))
    document, start, windows = document[order], start[order], windows[order]
    ends = start + windows
    new = np.ones(len(start), bool)
    new[1:] = (document[1:] != document[:-1]) | (start[1:] > ends[:-1])
    first = np.flatnonzero(new)
    last = np.append(first, len(start))[1:] - 1
    return document[first], start[first], ends[last] - start[first]


def shared_stretches(texts: DataFrame, bitmap: bytes, crowded: np.ndarray, window: int) -> DataFrame:
    """Stretches that may occur elsewhere, with their words.

    Of equal stretches in one batch of documents only the first travels on with
    its words; the others are repeats already and leave without any.
    """
    sent = texts.sparkSession.sparkContext.broadcast((bitmap, crowded))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, many = np.frombuffer(sent.value[0], "uint8"), sent.value[1]
        for batch in batches:
            parts, held = [[np.zeros(0, "int64")] * 3 + [np.zeros(0, "uint64")] * 2], []
            for i, body in enumerate(batch["body"]):
                for first, words in word_runs(body.as_py(), window - 1):
                    start, windows, key, digest = _shared(words, window, bits, many)
                    parts.append([np.full(len(start), i), start + first, windows, key, digest])
                    held += [b" ".join(words[s : s + n + window - 1]) for s, n in zip(start.tolist(), windows.tolist())]
            document, start, windows, key, digest = map(np.concatenate, zip(*parts))
            holder, version = (batch[name].to_numpy()[document] for name in ("holder", "version"))
            order = np.lexsort((start, version, holder, digest, key))
            same = (key[order][1:] == key[order][:-1]) & (digest[order][1:] == digest[order][:-1])
            lead = np.flatnonzero(np.append(True, ~same)) if len(order) else order
            leader = np.empty(len(order), "int64")
            leader[order] = np.repeat(order[lead], np.diff(np.append(lead, len(order))))
            repeat = (holder != holder[leader]) | (version != version[leader]) | (start != start[leader])
            first = order[lead]
            words = pa.array([held[i] for i in first.tolist()], pa.binary())
            columns = [key[first].view("int64"), holder[first], version[first], start[first], windows[first]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), words], STRETCH.replace(",", "").split()[::2])
            document, start, windows = _runs(document[repeat], start[repeat], windows[repeat])
            holder, version = (batch[name].to_numpy()[document] for name in ("holder", "version"))
            columns = [_mixed((holder + start).view("uint64")).view("int64"), holder, version, start, windows]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(start), pa.binary())], STRETCH.replace(",", "").split()[::2])

    return texts.mapInArrow(cut, STRETCH)


class Automaton:
    """Suffix automaton of several word sequences."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the longest sequence of ``state`` and ``word``, made if it is part of a longer one."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For every word, the length of the longest known sequence that ends there."""
        state = size = 0
        out = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            out.append(size)
        return out


def repeats(found: DataFrame, window: int) -> DataFrame:
    """The windows that were seen before, in runs, from stretches sorted by anchor and document."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shard, alone = None, Automaton(), None
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                key, holder, version, start, windows, words = row
                if words is None:
                    out.append((holder, version, start, windows))
                elif last is None or key != last[0]:
                    last, shard, alone = row[:4], Automaton(), words
                elif row[:4] != last:
                    last, words = row[:4], words.split()
                    if alone is not None:
                        shard.add(alone.split())
                        alone = None
                    seen = [size >= window for size in shard.matches(words)[window - 1 :]]
                    if not all(seen):
                        shard.add(words)
                    out += [(holder, version, start + i, 1) for i, known in enumerate(seen) if known] if not all(seen) else [(holder, version, start, windows)]
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], REPEAT.replace(",", "").split()[::2])

    dealt = found.repartition("key").sortWithinPartitions("key", "holder", "version", "start")
    return dealt.mapInArrow(match, REPEAT)


def _kept(window: int) -> Column:
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def kept(bodies: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for body, runs in zip(bodies, gone):
            text, runs = body.as_py(), runs.as_py()
            if not runs:
                parts = [words for _, words in word_runs(text)]
                out.append((sum(map(len, parts)), 0, b" ".join(word for words in parts for word in words)))
                continue
            inside = np.zeros(max(run["start"] + run["windows"] for run in runs) + window, "int32")
            for run in runs:
                inside[run["start"]] += 1
                inside[run["start"] + run["windows"] + window - 1] -= 1
            removed = np.cumsum(inside) > 0
            left, number = [], 0
            for first, words in word_runs(text):
                number = first + len(words)
                part = removed[first:number].tolist()
                left += [word for word, cut in zip(words, part + [False] * (len(words) - len(part))) if not cut]
            out.append((number, number - len(left), b" ".join(left)))
        columns = zip(*out) if out else [[]] * 3
        types = (pa.int64(), pa.int64(), pa.binary())
        counts, cut, texts = (pa.array(c, t) for c, t in zip(columns, types))
        return pa.StructArray.from_arrays([counts, cut, texts.cast(pa.string())], ["n_words", "n_removed", "kept"])

    return kept("body", "gone")


def drop_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``row`` (its columns), ``n_words``, ``n_removed`` and ``kept``, the words left.

    A word goes if it lies in ``window`` consecutive words that also start
    earlier: in a document with a smaller doc_id, or before this place in the
    same one. That is judged on the texts as they came. Words are separated by
    ASCII white space; those left are joined by one space.

    A null text has no words, and texts shorter than a window stay whole. Rows
    that repeat a doc_id and its text are one document; different texts under one
    id are documents in a fixed order. Rows without a doc_id come last. Other
    columns, whatever their names, are only carried in ``row``.
    """
    rows = docs.select(
        F.struct("*").alias("row"), order_id(F.col("doc_id")).alias("holder"), F.coalesce("text", F.lit("")).cast("binary").alias("body")
    ).withColumn("version", F.xxhash64("body"))
    texts = rows.select("holder", "version", "body")
    bitmap, crowded = repeated_anchors(saved(anchor_counts(texts, window), "anchors"))
    found = repeats(shared_stretches(texts, bitmap, crowded, window), window)
    gone = found.groupBy("holder", "version").agg(F.collect_list(F.struct("start", "windows")).alias("gone"))
    judged = rows.join(gone, ["holder", "version"], "left")
    return judged.select("row", _kept(window).alias("found")).select("row", "found.*")
