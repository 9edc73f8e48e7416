"""Hadoop FileSystem utilities, plus scratch and checkpoint directories on shared storage."""

from __future__ import annotations

import copy
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from coursepulse.session import is_local

SUCCESS_MARKER = "_SUCCESS"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """Hadoop path wrapper for listings, renames and small metadata files, not for table I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString().rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._at(""))

    def is_complete(self) -> bool:
        """Return whether this folder contains Spark's `_SUCCESS` marker."""
        return self.exists(SUCCESS_MARKER)

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._at("")).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self._fs.globStatus(self._hadoop_path(f"{self.literal}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths as one string to avoid several JVM round trips per match.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        text = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.removeprefix(f"{self.path}/") for path in text.split("\0"))

    @property
    def literal(self) -> str:
        """The path with glob characters escaped for Spark readers."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)

    def move(self, name: str, target: Folder) -> None:
        """Rename a file or subfolder to `target`, which must not exist yet."""
        destination = target._at("")
        if self._fs.exists(destination):
            raise FileExistsError(target.path)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")


class ManagedFolders:
    """Tracks the subfolders created by this run. The library never deletes anything else."""

    def __init__(self, parent: Folder):
        self._parent = parent
        self._created: set[str] = set()

    def claim(self, name: str) -> Folder:
        """Return an output subfolder, tracking it for cleanup only if it does not exist yet."""
        if not self._parent.exists(name):
            self._created.add(name)
        return self._parent / name

    def keep_only(self, names: set[str]) -> None:
        """Delete the subfolders created by this run, except those in `names`."""
        for stale_name in self._created - names:
            self._parent._fs.delete(self._parent._at(stale_name), True)
        self._created &= names


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="coursepulse-")
    spark.conf.set(CHECKPOINT_SETTING, checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique folder on shared storage for a job with no configured output path."""
    return (
        Folder(spark, shared_checkpoint_dir(spark))
        / f"coursepulse/{label}-{uuid.uuid4().hex}"
    )


def checkpoint_to_shared_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
