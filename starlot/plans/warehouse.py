"""Storage locations and tables shared by the load jobs."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlot import files
from starlot.frames import conform_to_schema, create_empty_df, union_by_name
from starlot.plans.sale_state import sales_table
from starlot.schema import (
    BRANCH,
    BRONZE_SCHEMA,
    CANCELLED_SALES_SCHEMA,
    DATE,
    DIMENSIONS,
    FACT_SCHEMA,
    LINEAGE_SCHEMA,
    WATERMARK_SCHEMA,
    SOURCE_COLUMN_NAMES,
    SILVER_SCHEMA,
    Dimension,
    struct,
)
from starlot.scratch import create_scratch_folder
from starlot.sources import catalog, lake
from starlot.sources.partitions import (
    Partitioning,
    partition_by_hash,
    partition_by_value,
)
from starlot.sources.runs import RunFolder
from starlot.sources.table import Table

GOLD_TABLES = [*[f"dim_{dim.name}" for dim in DIMENSIONS], "fact_sales"]
_EXTERNAL_COLUMN_NAMES = {**SOURCE_COLUMN_NAMES, "rev_per_unit": "RevPerUnit"}


@dataclass(frozen=True)
class Locations:
    """Paths of the warehouse layers, which may be on different storage systems."""

    bronze: str
    silver: str
    gold: str
    records: str | None = None
    """Root for watermarks, cancellations, quarantine and audit data; under ``gold`` by default."""

    @classmethod
    def under(cls, root: str) -> Locations:
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", root)


class Warehouse:
    """A warehouse stored under a single root path or at custom ``Locations``.

    The gold tables are ``dim_branch``, ``dim_dealer``, ``dim_model``, ``dim_date`` and
    ``fact_sales`` in ``database``. ``names`` overrides any of these with a qualified or unqualified
    name. A name that conflicts with another catalog object is rejected.

    The fact table is partitioned by date key, then hash-bucketed by branch if ``fact_buckets`` is
    greater than one. Branches and dealers are hashed by id into ``member_buckets`` buckets. A load
    rewrites only the partitions it changes. Both bucket counts are fixed on first write.

    All state is persisted in files, so a new ``Warehouse`` at the same location resumes where the
    last job stopped, even if its tables are not registered in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: str | Locations,
        database: str = "gold",
        names: Mapping[str, str] | None = None,
        *,
        fact_buckets: int = 1,
        member_buckets: int = 16,
    ):
        self.spark = spark
        self.locations = locations = (
            Locations.under(place) if isinstance(place, str) else place
        )
        self.database = database
        self._records = locations.records or f"{locations.gold}/records"
        qualified_names = _qualify_table_names(database, names or {})
        for db_name in {name.rpartition(".")[0] for name in qualified_names.values()}:
            catalog.create_database(
                spark, db_name, files.qualify_path(spark, locations.gold)
            )

        def build_gold_table(
            table_name: str, schema: StructType, partition_by: list[Partitioning]
        ) -> Table:
            path = f"{locations.gold}/{table_name}"
            schema = struct(schema, LINEAGE_SCHEMA)
            return Table(
                spark,
                path,
                schema,
                qualified_names[table_name],
                partition_by=partition_by,
            )

        def build_dimension_table(dim: Dimension) -> Table:
            buckets = [partition_by_hash(dim.id, member_buckets)] if dim.grows else []
            return build_gold_table(f"dim_{dim.name}", dim.schema, buckets)

        self.bronze = RunFolder(spark, locations.bronze, BRONZE_SCHEMA)
        self.silver = RunFolder(spark, locations.silver, SILVER_SCHEMA)
        self.marks = Table(spark, f"{self._records}/marks", WATERMARK_SCHEMA)
        self.cancelled = sales_table(
            spark, f"{self._records}/cancelled", CANCELLED_SALES_SCHEMA
        )
        self.dimensions = {dim: build_dimension_table(dim) for dim in DIMENSIONS}
        branch_buckets = (
            [partition_by_hash(BRANCH.key, fact_buckets)] if fact_buckets > 1 else []
        )
        self.fact = build_gold_table(
            "fact_sales", FACT_SCHEMA, [partition_by_value(DATE.key), *branch_buckets]
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a scratch directory for dry runs."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"starlot_{uuid.uuid4().hex}",
        )

    def adopt_dimensions(
        self, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> Warehouse:
        """Initialize from the dimensions in ``data_dir``. The source files are never modified."""
        for dim in dimensions:
            self.dimensions[dim].adopt(lake.path(data_dir, f"stored_{dim.name}"))
        return self

    def adopt_star(self, data_dir: str) -> Warehouse:
        """Initialize from the dimension and fact tables in ``data_dir``."""
        self.require_names()
        self.fact.adopt(lake.path(data_dir, "stored_fact"))
        return self.adopt_dimensions(data_dir)

    def import_star(
        self, fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]
    ) -> Warehouse:
        """Initialize by copying a star schema from any format, preserving its surrogate keys.

        Accepts either internal or source-system column names.
        """
        sources = {self.dimensions[dim]: dimensions[dim] for dim in DIMENSIONS}
        conformed = {
            table: conform_to_schema(_to_internal_schema(df), table.schema)
            for table, df in {**sources, self.fact: fact}.items()
        }
        if self.fact.exists() or self.silver.runs():
            raise FileExistsError(f"{self.locations.gold} holds a warehouse already")
        self.require_names()
        # Write the fact table last so that an interrupted import can be retried.
        for table, df in conformed.items():
            table.replace(df)
        return self

    def quarantine(self, kind: str) -> RunFolder:
        """Return the quarantine folder for rejected rows of the given ``kind``."""
        return RunFolder(self.spark, f"{self._records}/quarantine/{kind}")

    def audit(self, kind: str, schema: StructType | None = None) -> RunFolder:
        """Return the audit folder in which a job records its changes."""
        return RunFolder(self.spark, f"{self._records}/audit/{kind}", schema)

    @property
    def gold_tables(self) -> list[Table]:
        return [*self.dimensions.values(), self.fact]

    def require_names(self) -> None:
        """Check gold table names before a load writes; raise ``NameConflictError`` on conflict."""
        for table in self.gold_tables:
            table.require_name()

    def register(self) -> None:
        """Register the gold tables for SQL access in a session without a persistent catalog."""
        for table in self.gold_tables:
            table.read_by_name()

    def create_sender_views(self, database: str) -> None:
        """Create views of the gold tables in another database, with source-system column names."""
        views_path = f"{self._records}/views"
        catalog.create_database(
            self.spark, database, files.qualify_path(self.spark, views_path)
        )
        for table in filter(Table.exists, self.gold_tables):
            view_columns = [
                name
                for name in table.read_by_name().columns
                if name not in LINEAGE_SCHEMA.names
            ]
            aliases = {
                name: _EXTERNAL_COLUMN_NAMES.get(name, name) for name in view_columns
            }
            view_name = f"{database}.{table.name.rpartition('.')[2]}"
            catalog.create_view(self.spark, view_name, table.name, aliases)

    def read_dimensions(self) -> dict[Dimension, DataFrame]:
        """Read the four dimensions by table name, excluding lineage columns."""
        return {
            dim: table.read_by_name().select(dim.schema.fieldNames())
            for dim, table in self.dimensions.items()
        }

    def reserved_keys(self) -> dict[str, int | None]:
        """Return the high-water mark that new surrogate keys must exceed, by dimension name.

        An adopted fact table can reference keys missing from its dimensions, and a new member
        assigned such a key would inherit those sales. Loads never add orphaned keys, so the fact
        table is scanned only once.
        """
        current = self.fact.current()
        if current.number == 0 or "reserved_keys" in current.notes:
            return current.notes.get("reserved_keys", {})
        max_keys = self.fact.read().agg(
            *[F.max(dim.key).alias(dim.name) for dim in DIMENSIONS]
        )
        reserved = max_keys.first().asDict()
        self.fact.note(reserved_keys=reserved)
        return reserved


def get_last_run_stamp(table: Table) -> int:
    """Return the run number written by the last job that modified a gold table."""
    return table.current().notes.get("stamp", 0)


def get_next_run_stamp(table: Table, silver_run: int = 0) -> int:
    """Return the next run number in the table's own sequence, to be recorded as ``stamp``.

    This equals the job's ``silver_run`` as long as only loads have written to the table.
    """
    return max(get_last_run_stamp(table) + 1, silver_run)


def with_run_stamp(df: DataFrame, run_no: int) -> DataFrame:
    """Set ``created_in_run`` and ``updated_in_run`` on rows being written to a gold table."""
    return df.withColumns(
        {"created_in_run": F.lit(run_no), "updated_in_run": F.lit(run_no)}
    )


def outcome_of_run(run_no: int) -> Column:
    """Classify each gold row as inserted, matched or kept by the latest run."""
    return (
        F.when(F.col("created_in_run") == run_no, "inserted")
        .when(F.col("updated_in_run") == run_no, "matched")
        .otherwise("kept")
        .alias("outcome")
    )


def _qualify_table_names(database: str, names: Mapping[str, str]) -> dict[str, str]:
    if unknown := names.keys() - GOLD_TABLES:
        raise ValueError(f"there are no gold tables {sorted(unknown)} to name")
    resolved = {table: names.get(table, table) for table in GOLD_TABLES}
    qualified = {
        table: name if "." in name else f"{database}.{name}"
        for table, name in resolved.items()
    }
    if len({name.lower() for name in qualified.values()}) < len(qualified):
        raise ValueError("each gold table needs a name of its own")
    return qualified


def _to_internal_schema(df: DataFrame) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {external: internal for internal, external in _EXTERNAL_COLUMN_NAMES.items()}
    )
    return union_by_name([renamed, create_empty_df(df.sparkSession, LINEAGE_SCHEMA)])
