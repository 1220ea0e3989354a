"""Scratch space and checkpoints on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from casemill.files import resolve_path

_SCRATCH_DIR_LOCK = threading.Lock()
_CHECKPOINT_PATHS: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, which goes when the process ends. On a cluster
    the setting is required, because no machine's own disk is visible to the others.
    """
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or _create_local_scratch_dir(sc.master)
            )
    return sc.getCheckpointDir()


def _create_local_scratch_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="casemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the scratch directory and return it with its lineage truncated."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def columnar_checkpoint(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint ``df`` as Parquet.

    This costs more to write than :func:`checkpoint`, but is cheaper when many readers each select a few columns.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    checkpointed_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _CHECKPOINT_PATHS[checkpointed_df] = path
    return checkpointed_df


def delete_checkpoints(*dfs: DataFrame) -> None:
    """Delete the directories that :func:`columnar_checkpoint` wrote for ``dfs``, which must not be read afterwards.

    Raises ``ValueError`` for any other DataFrame, including one derived from a checkpoint.
    """
    if not all(df in _CHECKPOINT_PATHS for df in dfs):
        raise ValueError(
            "only a columnar checkpoint that this process wrote can be discarded"
        )
    for df in dfs:
        fs, path = resolve_path(df.sparkSession, _CHECKPOINT_PATHS.pop(df))
        fs.delete(path, True)
