"""Shared storage utilities built on the Hadoop FileSystem API that Spark uses."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.session import is_local, settings

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Scratch paths in each thread's scope. Plain values only, since this may be serialized to tasks.
_SCOPES: dict[int, list[str]] = {}


class Folder:
    """A directory on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._added: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a shared scratch directory, deleted when its scope or the application exits."""
        folder = cls(spark, f"{shared_root(spark)}/tidewatch-{uuid.uuid4().hex}")
        folder.create()
        folder._files.deleteOnExit(folder._to_path(folder.path))
        _SCOPES.get(threading.get_ident(), []).append(folder.path)
        return folder

    @property
    def uri(self) -> str:
        """The fully qualified URI, for use outside Spark."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._to_path(self.path, name))

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names of entries matching a glob pattern, in descending order."""
        sorted_matches = self._files.globStatus(self._to_path(self.path, pattern)) or []
        return (status.getPath().getName() for status in reversed(sorted_matches))

    def add(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden staging path, then rename it to ``name`` if that is absent.

        The commit is atomic and idempotent. Like Spark's streaming checkpoints, it requires atomic
        renames. ``write_fn`` runs even on a retry, because a stream only saves its state when its
        rows are consumed.
        """
        with self._draft() as staging_name:
            write_fn(f"{self.path}/{staging_name}")
            self._publish(staging_name, name)

    def add_partitions(
        self, write_fn: Callable[[str], None], inside: str = ""
    ) -> list[str]:
        """Commit each partition as in ``add`` and return their names (none for an empty table).

        If ``inside`` is given, each partition is committed to ``<partition>/<inside>``.
        """
        with self._draft() as staging_name:
            write_fn(f"{self.path}/{staging_name}")
            partitions = list(self.names(f"{staging_name}/*=*"))
            for partition in partitions:
                if inside:
                    self._files.mkdirs(self._to_path(self.path, partition))
                self._publish(
                    f"{staging_name}/{partition}", f"{partition}/{inside}".rstrip("/")
                )
        return partitions

    def size(self, name: str) -> int:
        """Return the recursive size of an entry in bytes."""
        return self._files.getContentSummary(self._to_path(self.path, name)).getLength()

    def stamp(self, name: str, time_ms: int) -> None:
        """Set an entry's modification time."""
        self._files.setTimes(self._to_path(self.path, name), time_ms, -1)

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance added it."""
        if name in self._added:
            self._files.delete(self._to_path(self.path, name), True)
            self._added.remove(name)

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file unless it already exists."""

        def write_text(path: str) -> None:
            stream = self._files.create(self._to_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        if not self.has(name):
            self.add(name, write_text)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._to_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def settle(self, name: str, text: str) -> str:
        """Write ``text`` if the file does not exist, then return the stored contents."""
        self.add_text(name, text)
        return self.read_text(name)

    @contextmanager
    def _draft(self) -> Iterator[str]:
        staging_name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_name
        finally:
            self._files.delete(self._to_path(self.path, staging_name), True)

    def _publish(self, staging_name: str, name: str) -> None:
        if not self.has(name):
            if not self._files.rename(
                *(self._to_path(self.path, entry) for entry in (staging_name, name))
            ):
                raise OSError(
                    f"could not rename {staging_name} to {name} in {self.path}"
                )
            self._added.add(name)


class AppendOnlyTable:
    """A Parquet table where each commit appends a ``delivery=<number>_<commit_id>`` partition."""

    _DIGITS = 12

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    @classmethod
    def number(cls) -> Column:
        """Return each row's commit number, starting at 1."""
        return col("delivery").substr(1, cls._DIGITS).cast("bigint")

    def latest_first(self, pattern: str = "*") -> Iterator[str]:
        """Return the paths of commits whose ID matches a glob pattern, newest first."""
        partitions = self.folder.names(f"delivery={'?' * self._DIGITS}_{pattern}")
        return (f"{self.folder.path}/{partition}" for partition in partitions)

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        latest_path = next(self.latest_first(), None)
        return (
            int(latest_path.rpartition("/delivery=")[2][: self._DIGITS])
            if latest_path
            else 0
        )

    def add(self, rows: DataFrame, commit_id: str) -> str:
        """Append ``rows`` unless ``commit_id`` already exists, and return the commit's path."""
        new_path = f"{self.folder.path}/delivery={self.last_number() + 1:0{self._DIGITS}d}_{commit_id}"
        path = next(self.latest_first(commit_id), new_path)
        self.folder.add(path.rpartition("/")[2], rows.write.parquet)
        return path


def shared_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate results, accessible to all executors."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = _get_temp_folder()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    thread_id = threading.get_ident()
    outer_scope, _SCOPES[thread_id] = _SCOPES.get(thread_id), []
    try:
        yield
    finally:
        for folder in [Folder(spark, path) for path in _SCOPES.pop(thread_id)]:
            folder._files.delete(folder._to_path(folder.path), True)
            folder._files.cancelDeleteOnExit(folder._to_path(folder.path))
        if outer_scope is not None:
            _SCOPES[thread_id] = outer_scope


def scratch_path(spark: SparkSession) -> str:
    """Create a scratch directory and return its path."""
    return Folder.scratch(spark).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with an eager, reliable checkpoint that survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new Parquet table, by default to a scratch directory, and read it back."""
    spark = rows.sparkSession
    path = path or f"{scratch_path(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_split(rows: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` partitioned by ``flag_col`` and return the true and false partitions."""
    spark = rows.sparkSession
    path = f"{scratch_path(spark)}/rows"
    # Spark sorts by the partition column unless the writer limit exceeds the partition count.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": 3}):
        rows.write.partitionBy(flag_col).parquet(path)
    df = spark.read.schema(rows.schema).parquet(path)
    return df.filter(col(flag_col)).drop(flag_col), df.filter(~col(flag_col)).drop(
        flag_col
    )


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tidewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
