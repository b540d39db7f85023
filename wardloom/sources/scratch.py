"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there instead of being cached on executors, so losing an executor costs a
re-read and never changes a result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardloom.sources.files import TemporaryFolder

_cleanup_callbacks: ContextVar[list[Callable[[], object]]] = ContextVar("clean_ups")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardloom-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/wardloom/{prefix}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing ``temporary_scope`` (or, if none, the application) exits."""
    path = generate_scratch_path(spark, "temporary")
    register_cleanup(TemporaryFolder(spark, path).discard)
    return path


def register_cleanup(callback: Callable[[], object]) -> None:
    _cleanup_callbacks.get([]).append(callback)


@contextmanager
def temporary_scope() -> Iterator[None]:
    """Delete this scope's temporary folders on exit, so they do not accumulate in long-running jobs."""
    token = _cleanup_callbacks.set(callbacks := [])
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for callback in callbacks:
            callback()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table with the given writer ``options`` and read it back.

    Besides truncating the lineage, this enables column pruning and gives accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    folder = create_temporary_folder(spark)
    committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows.write.options(**committer_options, **options).parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate its lineage. Faster than ``materialize``, but gives no size statistics."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()
