"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import inspect
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from dataclasses import dataclass
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlot.plans.star_joins import with_dimension_attributes
from starlot.plans.warehouse import Warehouse
from starlot.schema import BRONZE_SCHEMA
from starlot.sources import lake
from starlot.sources.table import Table

START = datetime(2024, 1, 1)
_CURRENT_SALES_SQL = """
    SELECT *, split_part(model_id, '-', 1) AS category, revenue / nullif(units_sold, 0) AS price
    FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id ORDER BY modified_at DESC, row_id DESC
    ) = 1
"""


@dataclass(frozen=True)
class Result:
    """The collected output of a query and the data folder it ran against."""

    folder: str
    columns: list[str]
    rows: list[Row]

    @classmethod
    def of(cls, query: Callable, spark: SparkSession, folder: str) -> Result:
        result_df = query(spark, folder)
        return cls(folder, result_df.columns, result_df.collect())

    def sql(self, sql: str) -> list[tuple]:
        """Run ``sql`` in DuckDB against the same input tables and return the rows."""
        return run_duckdb_sql(sql, self.folder)


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def make_sale(row_id: int, **overrides) -> dict:
    """Build a valid bronze row. By default, rows share a business key and higher IDs are newer."""
    return {
        "row_id": row_id,
        "branch_id": "BR1",
        "dealer_id": "DLR1",
        "model_id": "Van-M1",
        "revenue": 1000,
        "units_sold": 2,
        "date_id": "DT1",
        "sale_day": 1,
        "sale_month": 1,
        "sale_year": 2024,
        "branch_name": "North Yard",
        "dealer_name": "Ridge Cars",
        "product_name": "Vanto",
        "source_system": "north",
        "modified_at": START + timedelta(minutes=row_id),
        "landed_at": START + timedelta(minutes=row_id + 1),
        **overrides,
    }


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = BRONZE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_lake(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all lake tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in lake.SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), lake.path(str(folder), name)
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values: scalars for a single column, tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return [row[0] if len(row) == 1 else row for row in sorted(rows, key=_sort_key)]


def read_flat_sales(warehouse: Warehouse) -> DataFrame:
    """Read the fact table from the catalog and join its dimensions' natural keys and attributes."""
    return with_dimension_attributes(
        warehouse.fact.read_by_name(), warehouse.read_dimensions()
    )


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails with the message ``outage`` when the DataFrame is evaluated."""
    return df.where("assert_true(rand() < 0, 'outage') IS NULL")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def get_replaced_folders(job: Callable[[], object], *tables: Table) -> list[list[str]]:
    """Run ``job`` and return the basenames of the folders each table no longer references."""
    before = [set(table.current().folders) for table in tables]
    job()
    replaced = [
        folders.difference(table.current().folders)
        for folders, table in zip(before, tables)
    ]
    return [
        sorted(folder.rpartition("/")[2] for folder in folders) for folders in replaced
    ]


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash between processing a micro-batch and committing it to the checkpoint."""
    last_commit = max((checkpoint / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def run_duckdb_sql(
    sql: str, folder: str, expected_columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run SQL in DuckDB against a data folder, optionally checking the result's column names.

    The ``current_sales`` view holds the latest record for each sale, with its category and price.
    """
    with duckdb.connect() as connection:
        for name in lake.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{lake.path(folder, name)}'"
            )
        connection.execute(f"CREATE VIEW current_sales AS {_CURRENT_SALES_SQL}")
        result = connection.sql(sql)
        assert expected_columns is None or result.columns == list(expected_columns)
        return result.fetchall()


def get_sql_path(query: Callable) -> Path:
    """Return the path to a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def assert_matches_sql(result: Result, query: Callable) -> None:
    expected = run_duckdb_sql(
        get_sql_path(query).read_text("utf-8"), result.folder, result.columns
    )
    assert_same_rows(result.rows, expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows and duplicate counts match, ignoring order and float rounding errors."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    rows_match = len(extra) == len(missing) and all(map(_close, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} extra: {extra!s:.600}\n{len(missing)} missing: {missing!s:.600}"


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _sort_key(row: Sequence) -> list:
    """Build a nulls-first sort key that compares floats last so rounding cannot reorder rows."""
    exact_key = [
        (0,) if x is None else (1,) if isinstance(x, float) else (2, x) for x in row
    ]
    return [exact_key, [x for x in row if isinstance(x, float)]]


def _close(left: Sequence, right: Sequence) -> bool:
    return all(
        a == b
        or isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-9)
        for a, b in zip(left, right, strict=True)
    )
