"""Token ids as flat binary files, with the place of every document.

A data set is a folder of parts in ascending doc_id order. Each part has three
files: ``.ids``, the token ids as little-endian unsigned integers of the
narrowest width that holds the vocabulary; ``.offsets``, one more unsigned
64-bit place than it has documents; and ``.docs``, the doc_ids as an Arrow
stream. A manifest lists the parts with the id at which each begins in the
whole data set, the prefix sum of the parts before. Readers map the files into
memory.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import once_per_worker, open_folder
from crashlens.workspace import run_folder

MODEL = "word_bpe_49k.json"
END_ID = 2
#: Words whose ids a Python worker remembers, twice over.
REMEMBERED = 400_000
#: Bytes of text that are encoded at a time, about.
TEXT_BYTES = 1 << 24
#: Tokens are found in lower-cased text, and none holds a letter and a sign behind it.
RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
#: Words of Latin letters, which normalizing only lower-cases, with ASCII signs behind them or none.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
PART = pa.schema([("part", pa.int32()), ("name", pa.string()), ("docs", pa.int64()), ("ids", pa.int64()), ("bits", pa.int32())])


def model_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class WordIds:
    """Ids of whole texts, with a tokenizer that never joins text over white space.

    The library encodes each distinct word once; a text is the sum of its words.
    Where the tokenizer finds its tokens by ``RULES``, a plain word is also the sum
    of its letters in lower case and the signs behind them. Far fewer of these are
    distinct, and the letters need no normalizing by the library.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = None
        rules = json.loads(self.tokenizer.to_str())
        if all(rules[step] == rule for step, rule in RULES.items()):
            self.letters = Tokenizer.from_file(path)
            self.letters.normalizer = None
            self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.code = "H" if self.width == np.uint16 else "I"
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _learn(self, tokenizer, words: set[str]) -> None:
        """Make the ids of ``words`` known."""
        missing = words.difference(self.known)
        self.known.update((w, self.before[w]) for w in missing if w in self.before)
        fresh = [w for w in missing if w not in self.before]
        for at in range(0, len(fresh), 10_000):
            part = fresh[at : at + 10_000]
            for word, found in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = array(self.code, found.ids).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text in the width of the file; null has none."""
        if len(self.known) > REMEMBERED:  # words still in use are taken over, the others go
            self.before, self.known = self.known, {}
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        plain = [PLAIN.fullmatch(w) for w in distinct] if self.letters else [None] * len(distinct)
        letters = [m[1].lower() if m else "" for m in plain]
        others = [m[2] if m else w for m, w in zip(plain, distinct)]
        self._learn(self.letters or self.tokenizer, set(letters))
        self._learn(self.tokenizer, set(others))
        known = self.known
        ids = pa.array([known[a] + known[b] for a, b in zip(letters, others)], pa.large_binary()).take(words.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, np.int64)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        found = memoryview(data or b"")
        return [bytes(found[a:b]) for a, b in zip(ends, ends[1:])]


def _writer(folder: str, model: str, end_id: int):
    """Write the sorted documents of a partition as one part; give its line of the manifest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        files, path = open_folder(folder)
        words = once_per_worker(("word ids", model), lambda: WordIds(model))
        end = np.array([end_id], words.width).tobytes()
        name = uuid.uuid4().hex  # a repeated task writes files of its own; the manifest names those that count
        place, docs, first = np.zeros(1, np.uint64), 0, None
        schema = pa.schema([("doc_id", pa.int64())])
        files.create_dir(path, recursive=True)
        with (
            files.open_output_stream(f"{path}/{name}.ids") as ids,
            files.open_output_stream(f"{path}/{name}.offsets") as offsets,
            files.open_output_stream(f"{path}/{name}.docs") as sink,
            pa.ipc.new_stream(sink, schema) as keys,
        ):
            offsets.write(place.tobytes())
            for batch in batches:
                rows = max(1, len(batch) * TEXT_BYTES // max(TEXT_BYTES, batch.nbytes))
                for at in range(0, len(batch), rows):
                    part = batch.slice(at, rows)
                    encoded = words.encode(part.column("text"))
                    sizes = np.array([len(x) // words.width().itemsize + 1 for x in encoded], np.uint64)
                    ids.write(b"".join(x + end for x in encoded))
                    ends = place[-1:] + np.cumsum(sizes, dtype=np.uint64)
                    offsets.write(ends.tobytes())
                    keys.write_batch(pa.record_batch([part.column("doc_id")], schema=schema))
                    place, docs = ends, docs + len(part)
                first = batch.column("part")[0].as_py() if len(batch) and first is None else first
        if docs:
            line = {"part": first, "name": name, "docs": docs, "ids": int(place[-1]), "bits": words.width().itemsize * 8}
            yield pa.RecordBatch.from_pylist([line], schema=PART)

    return run


def write_token_files(docs: DataFrame, model: str, end_id: int = END_ID) -> str:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` and write the data set; its folder.

    Null and empty texts hold the end id alone. Rows without doc_id come last;
    rows that share one follow in the order of their texts' hashes. An empty
    table gives an empty manifest. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token_files")
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    parts = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(_writer(f"{folder}/data", model, end_id), "part int, name string, docs long, ids long, bits int")
    )
    parts.write.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lines = spark.read.parquet(f"{folder}/parts")
    lines.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return folder


def _reader(folder: str):
    """Per document of the parts, its place in the data set, its size and the checksum of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        local = files.type_name == "local"
        for part in (p for batch in batches for p in batch.to_pylist()):
            opened = [
                pa.memory_map(f"{path}/{part['name']}.{kind}") if local else files.open_input_file(f"{path}/{part['name']}.{kind}")
                for kind in ("ids", "offsets", "docs")
            ]
            ids = np.frombuffer(opened[0].read_buffer(), f"<u{part['bits'] // 8}")
            offsets = np.frombuffer(opened[1].read_buffer(), "<u8").astype(np.int64)
            if len(ids) != part["ids"] or len(offsets) != part["docs"] + 1 or offsets[-1] != len(ids):
                raise ValueError(f"part {part['name']} does not match the manifest")
            at = 0
            for keys in pa.ipc.open_stream(opened[2]):
                ends = offsets[at : at + len(keys) + 1]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends, ends[1:])]
                columns = [keys.column(0), pa.array(ends[:-1] + part["base"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
                at += len(keys)

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document of a data set, from its files."""
    parts = spark.read.parquet(f"{folder}/manifest")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return parts.repartition(max(1, parts.count()), "part").mapInArrow(_reader(f"{folder}/data"), schema)
