"""Checkpointing, staging and caching of intermediate results, resilient to executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: the one named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if not shared_dir:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="quotemill-")
        shared_dir = shared_dir.rstrip("/")
        if (
            not checkpoint_dir
            or f"{urlparse(shared_dir).path}/" not in f"{checkpoint_dir}/"
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet staging directory and read them back.

    Unlike a checkpoint, the result has size statistics that Spark can use to choose a join
    strategy, and it supports column pruning in downstream steps.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
