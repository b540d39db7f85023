"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class RemotePath:
    """A file or folder accessed through a Spark session's Hadoop file systems and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _hadoop_path(self, path: str):
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def canonical(self) -> str:
        """Return the canonical path: fully qualified, with symbolic links resolved on the local file system."""
        uri = self._fs.makeQualified(self._path).toUri()
        if uri.getScheme() != "file":
            return self._fs.getFileStatus(self._path).getPath().toString().rstrip("/")
        return f"file:{self._jvm.java.io.File(uri.getPath()).getCanonicalPath()}"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def list_names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, destination: str) -> bool:
        return self._fs.rename(self._path, self._hadoop_path(destination))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_into(self, folder: str) -> None:
        self._fs.mkdirs(self._hadoop_path(folder))
        if not self.rename(f"{folder}/{self._path.getName()}"):
            raise OSError(f"could not move {self.qualified()} into {folder}")


class TemporaryFolder(RemotePath):
    """A folder that is created on initialization and deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


@contextmanager
def new_edition(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging folder whose entries replace those of the same name in ``target`` if the block succeeds.

    This gives external readers a stable path for each output, and they never see a mix of two versions. The previous
    version is archived under ``_superseded``. A job interrupted at any point is safe to rerun.
    """
    version_id = uuid.uuid4().hex
    staging_path = f"{target}/_drafts/{version_id}"
    yield staging_path
    names = RemotePath(spark, staging_path).list_names()
    for previous_output in (RemotePath(spark, f"{target}/{name}") for name in names):
        if previous_output.exists():
            previous_output.move_into(f"{target}/_superseded/{version_id}")
    for name in names:
        RemotePath(spark, f"{staging_path}/{name}").move_into(target)
