"""Helpers the operators share: text folding, row keys, saved steps, file access."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.workspace import run_folder

#: Rows without an id are treated as one document that comes after all others.
LAST_ID = 2**63 - 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(folded)


def order_id(doc_id: Column) -> Column:
    """The id by which documents are ordered; a missing one sorts last."""
    return F.coalesce(doc_id.cast("long"), F.lit(LAST_ID))


def hash_pair(*columns: Column) -> list[Column]:
    """128 bits that stand for the values in joins and groupings."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)]


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a
    lost executor costs no more than its running tasks.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def once_per_worker(key: tuple, make: Callable[[], Any]) -> Any:
    """A value that all tasks of one Python worker share, made by the first that asks for it.

    Functions reach the workers by value, so what they keep in their own module
    ends with the task; a module registered here lasts as long as the process.
    """
    held = sys.modules.setdefault("_crashlens_worker", ModuleType("_crashlens_worker")).__dict__
    if key not in held:
        held[key] = make()
    return held[key]


def open_folder(folder: str):
    """File system and path of a shared folder, for tasks that write or read
    files of their own: a plain path or a URI that Arrow knows (file, hdfs, s3, gs)."""
    from pyarrow import fs

    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder if "://" in folder else folder.replace("file:", "file://", 1))
