"""Staging of intermediate results in shared storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from starlot import files

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")
_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return files.create_app_temp_dir(spark, _shared_folder(spark), f"starlot-{purpose}")


def staged(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, enables column pruning on
    later reads, and gives the optimizer accurate size statistics. The files are kept until the
    enclosing ``temporary_stages`` block exits or, outside such a block, until application exit.
    """
    spark = df.sparkSession
    path = f"{_stage_folder.get() or create_scratch_folder(spark, 'stage')}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(files.literal(path))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so long-running streams do not accumulate files."""
    with files.temporary_folder(
        spark, _shared_folder(spark), "starlot-stages"
    ) as staging_dir:
        token = _stage_folder.set(staging_dir)
        try:
            yield
        finally:
            _stage_folder.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder(spark)


@lru_cache(maxsize=1)
def _local_folder(spark: SparkSession) -> str:
    """Return the local-mode fallback for ``spark.checkpoint.dir``, deleted on application exit."""
    return files.create_app_temp_dir(spark, f"file:{tempfile.gettempdir()}", "starlot")
