"""A Parquet table whose rows change all at once or not at all.

Every change writes its rows into folders of their own and then adds one line to
a log that says which folders make up the table. Readers take the folders of the
newest line, so they see the rows from before the change until that line is in
place, and a change that fails midway leaves no trace in them. Rows that a change
keeps stay in their folders and are not written again.

Folders that no longer belong to the table are left alone, because a running job
may still read them; the owner of the storage removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sinks.writers import write_parquet

MAIN = "rows"


class VersionedTable:
    """A table under ``path`` in one or several parts, each with its own columns."""

    _LOG = "part string, folder string, version long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Creates the log when it is missing and leaves it as it is otherwise.
        spark.createDataFrame([], self._LOG).write.mode("append").partitionBy("version").json(f"{path}/log")

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        log = self.spark.read.schema(self._LOG).json(f"{self.path}/log")
        version = log.agg(F.max("version")).first()[0]
        parts: dict[str, list[str]] = {}
        if version is not None:
            for line in log.where(F.col("version") == version).collect():
                parts.setdefault(line.part, []).append(line.folder)
        return -1 if version is None else version, parts

    def read(self, schema: T.StructType, part: str = MAIN) -> DataFrame:
        """The rows of a part as of now; none before the first change."""
        folders = self._newest()[1].get(part, [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def change(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None) -> None:
        """Replace the rows of some parts and add rows to others, in one step.

        The new rows may be computed from the table itself. If another job changes
        the table meanwhile, this change fails and nothing of it is seen.
        """
        version, parts = self._newest()
        parts = {part: folders for part, folders in parts.items() if part not in (replace or {})}
        for part, rows in [*(replace or {}).items(), *(append or {}).items()]:
            folder = f"{part}-{uuid.uuid4().hex}"
            write_parquet(rows, f"{self.path}/{folder}")
            parts[part] = [*parts.get(part, []), folder]
        lines = [(part, folder) for part, folders in parts.items() for folder in folders]
        # One file, which the writer moves into place as its last step.
        log = self.spark.createDataFrame(lines, "part string, folder string").coalesce(1)
        log.write.mode("error").json(f"{self.path}/log/version={version + 1}")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the rows of the table."""
        self.change(replace={MAIN: rows})
