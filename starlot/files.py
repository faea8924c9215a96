"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from operator import attrgetter

from pyspark import SparkContext
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way in any session."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match ``pattern``, fetched from the JVM in bulk."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{literal(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    context = spark.sparkContext
    paths = _get_jvm_class(context, "org.apache.hadoop.fs.FileUtil.stat2Paths")(
        statuses
    )
    return (
        _get_jvm_class(context, "scala.Predef.genericWrapArray")(paths)
        .mkString("\n")
        .split("\n")
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Fails if ``path`` exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Commit ``draft`` by renaming it to ``path``. Fails if ``path`` exists."""
    fs, target = _get_filesystem_and_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _get_filesystem_and_path(spark, draft)[1], target
    ):
        raise FileExistsError(f"cannot create {path}; is another job writing there?")


def create_app_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is removed when the application ends."""
    folder, fs, hadoop_path = _create_unique_dir(spark, parent, prefix)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is removed when the context exits."""
    folder, fs, hadoop_path = _create_unique_dir(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _create_unique_dir(spark: SparkSession, parent: str, prefix: str):
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    return folder, fs, hadoop_path


def _get_filesystem_and_path(spark: SparkSession, path: str):
    context = spark.sparkContext
    hadoop_path = _get_jvm_class(context, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(context)), hadoop_path


@lru_cache(maxsize=16)
def _get_jvm_class(context: SparkContext, name: str):
    return attrgetter(name)(context._jvm)


@lru_cache(maxsize=1)
def _get_hadoop_conf(context: SparkContext):
    return context._jsc.hadoopConfiguration()
