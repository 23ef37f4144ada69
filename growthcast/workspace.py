"""Shared scratch space for checkpoints and intermediate tables that survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`, falling back to the SparkContext's checkpoint directory.

    Only a local session may leave both unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="growthcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/growthcast/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    # Re-alias the columns to avoid ambiguous references when joining back to the source.
    return frame.checkpoint().toDF(*frame.columns)
