"""Where jobs keep what they write between steps.

Jobs that stage batches, keep cursors or checkpoint streams write under the
folder the cluster names in ``spark.checkpoint.dir``: a shared location every
executor can reach, which survives the loss of any one of them. The library
never invents a machine-local folder; a session without that setting is an
error, and callers such as tests set it first.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a shared folder before running jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "crashlens", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan.

    Used by iterative jobs, whose plans would otherwise grow with every step.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
