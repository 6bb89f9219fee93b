"""Where jobs write their tables when the caller names no location.

Jobs that stage or publish tables default to a fresh folder under the
cluster's shared checkpoint directory (``spark.checkpoint.dir``), which every
executor can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory; raises when none is configured."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "No spark.checkpoint.dir is configured: pass an explicit output location "
            "or set the session's checkpoint directory to a shared folder."
        )
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared directory."""
    return os.path.join(shared_dir(spark), "churnscope", f"{name}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared directory."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for rows that several reports of one job read."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
