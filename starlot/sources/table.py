"""Versioned, file-based tables with atomic commits."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlot import files
from starlot.frames import conform_to_schema, create_empty_df, estimate_size_in_bytes
from starlot.operators import bloom
from starlot.operators.joins import fits_broadcast
from starlot.sources.catalog import NULL_PARTITION_VALUE, CatalogName
from starlot.sources.partitions import Partitioning

log = logging.getLogger(__name__)

# Files allowed per partition before compaction, in addition to one per _FULL_FILE_BYTES of data.
SPARE_FILES = 6
_FULL_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data folders and the progress metadata recorded by writers."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    divided_by: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A copy-on-write table, updated by writing new folders and committing a new version.

    Spark cannot overwrite files that it is reading, and a partial overwrite loses data. Each write
    therefore goes to a new folder under ``data/`` and is committed by a numbered manifest under
    ``versions/``. Until the commit, and after a failure, readers see the previous version.
    Metadata such as "loaded through run 7" is stored in the manifest, so it commits atomically with
    the data. Only one job may write at a time; a concurrent writer fails. Nothing is ever deleted.

    With ``partition_by``, ``update`` rewrites only the affected partitions. With a ``name``, the
    table is kept registered in the catalog, and commits fail if the name has a different owner.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
        *,
        partition_by: Sequence[Partitioning] = (),
        file_format: str = "parquet",
        read_options: Mapping[str, str] | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self.name = name
        self.file_format = file_format
        self.read_options = dict(read_options or {})
        self.write_options = dict(write_options or {})
        self.levels = {level.name: level.sql for level in partition_by}
        self._entry = name and CatalogName(
            spark, name, self.path, schema, file_format, self.read_options
        )
        self._latest = TableVersion()

    def current(self) -> TableVersion:
        """Return the latest version, or an empty version 0 if the table does not exist yet."""
        cached_version = self._latest
        if cached_version.number == 0 or files.exists(
            self.spark, self._version_file(cached_version.number + 1)
        ):
            if version_files := files.glob(self.spark, self.path, "versions/*.json"):
                self._latest = self._load(max(version_files))
        return self._latest

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. The DataFrame remains valid and unaffected by later writes.

        If ``touched`` is given, read only the partitions that its rows map to.
        """
        current = self.current()
        return self._scan(current, self._folders_holding(touched, current))

    def read_first_version(self) -> DataFrame:
        """Read the table as of version 1, when it was created or adopted."""
        first_version = self._load(self._version_file(1))
        return self._scan(first_version, first_version.folders)

    def read_by_name(self) -> DataFrame:
        """Bring the catalog entry up to date, then read the table through the catalog."""
        current = self.current()
        if current.number == 0:
            return create_empty_df(self.spark, self.schema)
        self._register(current, current)
        return self.spark.table(self.name)

    def require_name(self) -> None:
        """Raise ``NameConflictError`` if another catalog object uses this table's name."""
        if self._entry:
            self._entry.require_own()

    def adopt(self, folder: str) -> None:
        """Initialize the table from existing files, which are never modified.

        The files are unpartitioned, so the first update rewrites all their rows.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} holds a table already")
        self._commit(TableVersion(), [files.qualify_path(self.spark, folder)], [], {})

    def note(self, **metadata) -> None:
        """Commit ``metadata`` without changing the data."""
        base = self.current()
        self._commit(base, base.folders, base.divided_by, metadata)

    def replace(self, df: DataFrame, **metadata) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.update(None, lambda _: df, **metadata)

    def update(
        self,
        touched: DataFrame | None,
        transform: Callable[[DataFrame], DataFrame],
        *,
        clustered: bool = False,
        **metadata,
    ) -> None:
        """Rewrite the rows of ``read(touched)`` using ``transform``, creating the table if needed.

        Output rows that belong to any other partition are appended to that partition.
        Set ``clustered`` to skip the shuffle if the output is already clustered by ``levels``.
        """
        base = self.current()
        replaced_folders = self._folders_holding(touched, base)
        new_folders = self._write(
            transform(self._scan(base, replaced_folders)), clustered
        )
        folders = sorted(
            set(base.folders).difference(replaced_folders).union(new_folders)
        )
        self._commit(base, folders, list(self.levels.values()), metadata)

    def update_keys(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        *,
        touched: DataFrame | None = None,
        clustered: bool = False,
        **metadata,
    ) -> None:
        """Like ``update``, for a ``transform`` that only changes rows matching ``keys``.

        Other rows in the touched partitions (by default, those of ``keys``) are copied without a
        shuffle, and changed rows are written to separate files. If the partitions are small or
        have too many files, all their rows go through ``transform`` and are compacted.
        ``keys`` is read several times, so it should be materialized.
        """

        def apply_transform(df: DataFrame) -> DataFrame:
            df = conform_to_schema(transform(df), self.schema)
            return (
                df
                if clustered
                else self._with_levels(df, False).select(self.schema.names)
            )

        def rewrite(stored: DataFrame) -> DataFrame:
            if not self._is_worth_copying(stored):
                return apply_transform(stored)
            candidate_df, unmatched_df = bloom.split(stored, keys, keys.columns)
            return unmatched_df.unionByName(apply_transform(candidate_df))

        self.update(
            keys if touched is None else touched, rewrite, clustered=True, **metadata
        )

    def superseded_folders(self) -> list[str]:
        """Return folders not referenced by the current version, for a retention job to expire."""
        return sorted(set(self._written("*")) - set(self.current().folders))

    def _folders_holding(
        self, touched: DataFrame | None, version: TableVersion
    ) -> list[str]:
        if touched is None or not (version.divided_by and version.folders):
            return version.folders
        segment_exprs = [
            f"concat('{name}=', coalesce(string({sql}), '{NULL_PARTITION_VALUE}'))"
            for name, sql in self.levels.items()
        ]
        touched_partitions = set(
            map(tuple, touched.selectExpr(*segment_exprs).distinct().collect())
        )
        return [
            folder
            for folder in version.folders
            if tuple(folder.split("/")[-len(segment_exprs) :]) in touched_partitions
        ]

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(**self.read_options)
        if version.divided_by:
            reader = reader.option("basePath", f"{self.path}/data")
        df = reader.load(
            list(map(files.literal, folders)), self.file_format, self.schema
        )
        return df.select(self.schema.names)

    def _is_worth_copying(self, stored: DataFrame) -> bool:
        if not self.current().divided_by or fits_broadcast(stored):
            return False
        parent_folders = [path.rpartition("/")[0] for path in stored.inputFiles()]
        full_file_count = estimate_size_in_bytes(stored) // _FULL_FILE_BYTES
        return len(parent_folders) < full_file_count + SPARE_FILES * len(
            set(parent_folders)
        )

    def _with_levels(self, df: DataFrame, clustered: bool) -> DataFrame:
        df = df.withColumns({name: F.expr(sql) for name, sql in self.levels.items()})
        if self.levels and not clustered:
            # Rebalance to write a few large files per partition and split skewed ones across tasks.
            df = df.hint("rebalance", *self.levels)
        return df

    def _write(self, df: DataFrame, clustered: bool) -> list[str]:
        df = self._with_levels(conform_to_schema(df, self.schema), clustered)
        write_id = f"w{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*self.levels).options(**self.write_options)
        writer.save(f"{self.path}/data/write={write_id}", self.file_format)
        return self._written(write_id)

    def _written(self, write_id: str) -> list[str]:
        segments = [f"write={write_id}", *[f"{name}=*" for name in self.levels]]
        return files.glob(self.spark, f"{self.path}/data", "/".join(segments))

    def _commit(
        self,
        base: TableVersion,
        folders: list[str],
        partition_exprs: list[str],
        metadata: dict,
    ) -> None:
        self.require_name()
        version = TableVersion(
            base.number + 1, folders, partition_exprs, {**base.notes, **metadata}
        )
        manifest = json.dumps(asdict(version))
        files.create_text_file_atomically(
            self.spark, self._version_file(version.number), manifest
        )
        log.info("%s: committed version %d %s", self.path, version.number, metadata)
        self._latest = version
        if self._entry:
            self._register(version, base)

    def _load(self, version_file: str) -> TableVersion:
        version = TableVersion(**json.loads(files.read_text(self.spark, version_file)))
        if version.divided_by not in ([], list(self.levels.values())):
            raise ValueError(
                f"{self.path} was created with the partitions {version.divided_by}"
            )
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _register(self, version: TableVersion, previous: TableVersion) -> None:
        if not self.levels:
            self._entry.point_table(version.folders[0])
        elif not version.divided_by:
            self._entry.point_view_at_adopted(version.folders[0])
        else:
            partition_columns = [
                name for name in self.levels if name in self.schema.names
            ]
            self._entry.point_view(partition_columns, version.folders, previous.folders)
