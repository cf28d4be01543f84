"""File utilities and atomic directory commits for any Hadoop file system with atomic rename."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([][*?{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to an unused path, creating parent directories as needed."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the names, sizes and modification times of files under ``path``.

    Spark lists the files as it would for a read, but does not open them.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    return "{} {}".format(*files.selectExpr("count(*)", digest).first())


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and atomically rename it to ``path`` on success.

    If ``path`` exists, raise before any work is done and leave it untouched. If the block fails,
    its staging directory is deleted. A killed process leaves one behind, which readers ignore.
    """
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    parent = fs.makeQualified(target).getParent().toString()
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    _, staging_hadoop_path = _get_fs_and_path(spark, staging_dir)
    try:
        yield staging_dir
        if fs.exists(target):
            raise FileExistsError(f"{path} was written by another run in the meantime")
        rename(spark, staging_dir, path)
    except BaseException:
        fs.delete(staging_hadoop_path, True)
        raise
