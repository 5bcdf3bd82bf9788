"""Checkpoints and intermediate data on storage shared by all executors.

Any data that must survive executor loss is written under the directory configured in the
session's ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rainledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rainledger/{prefix}-{uuid.uuid4().hex}"


def get_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``output_dir/name``, or a unique shared path if no output directory is given."""
    return (
        f"{output_dir}/{name}" if output_dir else make_unique_shared_path(spark, name)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and return a DataFrame backed by a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
