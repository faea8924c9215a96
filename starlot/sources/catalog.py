"""Catalog registration for file-based tables. Each switch to new files is a single DDL statement."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_OWNER = "starlot.owner"
_CONTENT = "starlot.folders"


class NameConflictError(ValueError):
    """Raised when a catalog name is already used by a table or view with a different owner."""


@dataclass(frozen=True)
class CatalogName:
    """The catalog entry ``name`` for the table at ``path``. Created objects are owned by that path.

    An unpartitioned table is registered as an external table. A partitioned table is registered as
    a view, because updating partition locations one by one would expose a mix of old and new data.
    The view selects the current folders from ``<name>_history``, which has every partition written.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    file_format: str
    options: Mapping[str, str]

    def require_own(self) -> None:
        for suffix in ("", "_history", "_adopted"):
            self._content(self.name + suffix)

    def point_table(self, folder: str) -> None:
        """Create or update the external table so that its location is ``folder``."""
        table = _name(self.name)
        properties = _table_properties_sql(self.path, [folder])
        if (content_digest := self._content(self.name)) is None:
            self._create_table(
                self.name, f"LOCATION {_quote_literal(folder)} {properties}"
            )
        elif content_digest != _digest([folder]):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(folder)}")
            self.spark.sql(f"ALTER TABLE {table} SET {properties}")

    def point_view_at_adopted(self, folder: str) -> None:
        """Point the view at a folder of adopted files that are not yet partitioned."""
        if self._content(self.name) != _digest([folder]):
            if self._content(adopted_table := f"{self.name}_adopted") is None:
                self._create_table(
                    adopted_table,
                    f"LOCATION {_quote_literal(folder)} {_table_properties_sql(self.path)}",
                )
            self._replace_view(_name(adopted_table), [folder])

    def point_view(
        self,
        partition_columns: Sequence[str],
        folders: Sequence[str],
        previous_folders: Sequence[str],
    ) -> None:
        """Point the view at ``folders``, whose paths encode the ``partition_columns`` values."""
        if (content_digest := self._content(self.name)) == _digest(folders):
            return
        if self._content(history_table := f"{self.name}_history") is None:
            partition_keys = ", ".join([*partition_columns, "folder_id"])
            clauses = f"PARTITIONED BY ({partition_keys}) LOCATION {_quote_literal(f'{self.path}/data')}"
            self._create_table(
                history_table,
                f"{clauses} {_table_properties_sql(self.path)}",
                "folder_id string",
            )
        if new_folders := set(folders).difference(
            previous_folders if content_digest == _digest(previous_folders) else ()
        ):
            partition_specs = " ".join(
                _partition_sql(partition_columns, folder) for folder in new_folders
            )
            self.spark.sql(
                f"ALTER TABLE {_name(history_table)} ADD IF NOT EXISTS {partition_specs}"
            )
        folder_ids = (
            ", ".join(_quote_literal(_digest([folder])) for folder in folders) or "NULL"
        )
        self._replace_view(
            f"{_name(history_table)} WHERE folder_id IN ({folder_ids})", folders
        )
        if self._content(adopted_table := f"{self.name}_adopted"):
            self.spark.sql(f"DROP TABLE {_name(adopted_table)}")

    def _content(self, name: str) -> str | None:
        return _get_content_digest(self.spark, name, self.path)

    def _create_table(self, name: str, clauses: str, *extra_columns: str) -> None:
        schema_columns = [
            f"`{field.name}` {field.dataType.simpleString()}" for field in self.schema
        ]
        columns = ", ".join([*schema_columns, *extra_columns])
        options = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in self.options.items()
        )
        using = (
            f"{self.file_format} OPTIONS ({options})" if options else self.file_format
        )
        self.spark.sql(
            f"CREATE TABLE {_name(name)} ({columns}) USING {using} {clauses}"
        )

    def _replace_view(self, source: str, folders: Sequence[str]) -> None:
        query = f"SELECT {', '.join(map(_name, self.schema.names))} FROM {source}"
        view = f"{_name(self.name)} {_table_properties_sql(self.path, folders)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_name(name)} LOCATION {_quote_literal(location)}"
    )


def create_view(
    spark: SparkSession, name: str, table: str, aliases: Mapping[str, str]
) -> None:
    """Create or replace a view of the ``table`` columns in ``aliases``. Raise on a name conflict."""
    _get_content_digest(spark, name, owner=table)
    columns = ", ".join(
        f"{_name(column)} AS {_name(alias)}" for column, alias in aliases.items()
    )
    view = f"{_name(name)} {_table_properties_sql(table)}"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {_name(table)}")


def _table_properties_sql(owner: str, folders: Sequence[str] = ()) -> str:
    return f"TBLPROPERTIES ('{_OWNER}' = '{_digest([owner])}', '{_CONTENT}' = '{_digest(folders)}')"


def _get_content_digest(spark: SparkSession, name: str, owner: str) -> str | None:
    """Return the digest of the folders ``owner`` registered as ``name``, or None if it is unused."""
    if not spark.catalog.tableExists(_name(name)):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {_name(name)}").collect())
    if properties.get(_OWNER) != _digest([owner]):
        raise NameConflictError(
            f"the name {name} is in use for something other than {owner}"
        )
    return properties[_CONTENT]


def _partition_sql(columns: Sequence[str], folder: str) -> str:
    values = dict(
        segment.split("=", 1) for segment in folder.split("/") if "=" in segment
    )
    assignments = [
        f"{column} = {values[column].replace(NULL_PARTITION_VALUE, 'NULL')}, "
        for column in columns
    ]
    return f"PARTITION ({''.join(assignments)}folder_id = '{_digest([folder])}') LOCATION {_quote_literal(folder)}"


def _digest(paths: Sequence[str]) -> str:
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


def _name(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
