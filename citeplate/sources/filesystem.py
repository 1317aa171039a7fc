"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Iterator

from pyspark import SparkContext
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def fail_if_exists(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def iter_entry_pages(
    spark: SparkSession, folder: str, page_size: int
) -> Iterator[list[str]]:
    """Yield pages of full paths for the entries in ``folder`` (non-recursive), including hidden ones."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    for start in range(0, len(paths), page_size):
        # Keep the listing in the JVM and transfer each page as one string to avoid a Py4J call per file.
        page = spark.sparkContext._gateway.new_array(
            spark._jvm.Object, min(page_size, len(paths) - start)
        )
        spark._jvm.System.arraycopy(paths, start, page, 0, len(page))
        yield spark._jvm.org.apache.commons.lang3.StringUtils.join(page, "\0\0").split(
            "\0\0"
        )


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of entries in ``folder`` (non-recursive) that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a table's manifest."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer created {path}")


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a fully written file into ``folder``, failing if the destination already exists."""
    fs, source_path = _resolve_hadoop_path(spark.sparkContext, path)
    _, target_path = _resolve_hadoop_path(
        spark.sparkContext, f"{folder}/{source_path.getName()}"
    )
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{path} can't be moved into {folder}")


class ManagedFolder:
    """A uniquely named folder created by this object. The library only ever deletes managed folders."""

    def __init__(self, sc: SparkContext, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(sc, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A ``ManagedFolder`` that is deleted on application exit, unless removed earlier."""

    def __init__(self, sc: SparkContext, parent: str):
        super().__init__(sc, parent, "citeplate-")
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        super().remove()


def _resolve_hadoop_path(sc: SparkContext, path: str):
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
