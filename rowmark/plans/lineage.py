"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(
            r"local(-cluster)?(\[.*\])?", sc.master
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return posixpath.join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it is computed only once."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files without waiting for garbage collection."""
    checkpointed_df = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write ``df`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics. That
    matters in iterative jobs, where size estimates would otherwise multiply with each step.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_temp_dir() -> str:
    """Create a local temporary directory that is removed when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="rowmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
