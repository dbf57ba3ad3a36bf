"""Scratch directories on the cluster's shared storage, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from viewtide.session import is_local
from viewtide.sources.files import ManagedDirectory

_job_scratch_dirs: ContextVar[list[ManagedDirectory]] = ContextVar("job_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewtide-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a new directory on shared storage that is removed no later than application exit."""
    scratch_dir = ManagedDirectory(
        spark, f"{get_shared_dir(spark).rstrip('/')}/viewtide-{uuid.uuid4().hex}"
    )
    scratch_dir.remove_at_exit()
    _job_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage and lets downstream steps reuse the result with column pruning.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_with_cleanup(job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job``, then remove the scratch directories it created, except those its result reads from."""
    scratch_dirs: list[ManagedDirectory] = []
    token = _job_scratch_dirs.set(scratch_dirs)
    try:
        result = job()
    finally:
        _job_scratch_dirs.reset(token)
    referenced_names = (
        {name for path in result.inputFiles() for name in path.split("/")}
        if scratch_dirs
        else set()
    )
    for scratch_dir in scratch_dirs:
        if scratch_dir.path.rpartition("/")[2] not in referenced_names:
            scratch_dir.remove()
    return result
