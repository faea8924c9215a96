"""DataFrame utilities for schemas, size estimation and partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty, typed DataFrame that the optimizer prunes from any join or union."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raise if any column is missing."""
    column_names = {name.lower() for name in rows.columns}
    if missing := [
        name for name in schema.fieldNames() if name.lower() not in column_names
    ]:
        raise ValueError(f"the rows lack the columns {', '.join(missing)}")
    return rows.to(schema)


def require_schema(rows: DataFrame, expected: StructType, hint: str = "") -> None:
    """Raise ``ValueError`` listing every expected column that is missing or has the wrong type."""
    actual = {
        field.name.lower(): field.dataType.simpleString() for field in rows.schema
    }
    mismatches = [
        f"{field.name} is {actual.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected
        if actual.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"the table does not fit its schema: {'; '.join(mismatches)}. {hint}"
        )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost cache blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_skew_slice_count(spark: SparkSession) -> int:
    """Return the number of equal slices to split skewed data into: a few per shuffle partition."""
    return 4 * get_shuffle_partitions(spark)


def repartition_by_size(rows: DataFrame, key: str) -> DataFrame:
    """Repartition stored ``rows`` based on their size, as caching does not coalesce partitions."""
    num_partitions = 1 + estimate_size_in_bytes(rows) // _MIN_BYTES_PER_TASK
    return rows.repartition(
        min(num_partitions, get_shuffle_partitions(rows.sparkSession)), key
    )


def coalesce_like(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Coalesce ``rows`` based on the size of ``stored``, the DataFrame they derive from."""
    num_partitions = 1 + estimate_size_in_bytes(stored) // _MIN_BYTES_PER_TASK
    return (
        rows.coalesce(num_partitions)
        if num_partitions < get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def ensure_min_parallelism(rows: DataFrame, unique_id: str) -> DataFrame:
    """Repartition an input that Spark would read in too few splits, ahead of expensive parsing.

    An input large enough to have one split per core is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_in_bytes(rows)
    tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(tasks, unique_id)
        if tasks > 1 + size // _MIN_SPLIT_BYTES
        else rows
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
