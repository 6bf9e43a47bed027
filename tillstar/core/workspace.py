"""Checkpoints and scratch paths on shared storage, so intermediate data survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import TillstarError

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise TillstarError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all nodes share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillstar-")
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, logging it for traceability."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    logger.info("Writing %s to %s", prefix, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
