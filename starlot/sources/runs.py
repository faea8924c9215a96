"""Append-only Parquet folders."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlot import files
from starlot.frames import conform_to_schema, create_empty_df
from starlot.schema import INT, struct

log = logging.getLogger(__name__)

_METADATA_FILE = "_notes.json"


class RunFolder:
    """A Parquet folder with one partition per append: ``run_no=1``, ``run_no=2``, and so on.

    It uses the standard partition layout, so any tool can read it by path. Each run is written to
    a hidden staging folder and renamed when complete, so readers never see a failed append. Only
    one job may append at a time. If ``schema`` is omitted, it is inferred from the files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self._read_schema = schema

    def runs(self) -> list[int]:
        folders = files.glob(self.spark, self.path, "run_no=*")
        return sorted(int(folder.rpartition("=")[2]) for folder in folders)

    def last_run(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return max(self.runs(), default=0)

    def notes(self, run_no: int) -> dict:
        """Return the metadata stored when the run was appended, including its ``label``."""
        path = f"{self._folder(run_no)}/{_METADATA_FILE}"
        if not files.exists(self.spark, path):
            return {}
        return json.loads(files.read_text(self.spark, path))

    def find(self, label: str) -> int | None:
        """Return the number of the run appended with ``label``, or None."""
        marker_paths = files.glob(self.spark, self._attempts(label), "[0-9]*")
        attempted_runs = [int(path.rpartition("/")[2]) for path in marker_paths]
        return next(
            (
                run_no
                for run_no in attempted_runs
                if self.notes(run_no).get("label") == label
            ),
            None,
        )

    def append(self, df: DataFrame, label: str | None = None, **metadata) -> int:
        """Write ``df`` and any ``metadata`` as the next run and return its number.

        ``label`` is an idempotency key: if a run already has that label, nothing is written and
        that run's number is returned.
        """
        if label is not None and (existing_run := self.find(label)) is not None:
            return existing_run
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        (
            df if self.schema is None else conform_to_schema(df, self.schema)
        ).write.parquet(staging_path)
        run_no = self.last_run() + 1
        if label is not None:
            metadata["label"] = label
            if not files.exists(
                self.spark, marker_path := f"{self._attempts(label)}/{run_no}"
            ):
                files.create_text_file_atomically(self.spark, marker_path, label)
        if metadata:
            files.create_text_file_atomically(
                self.spark, f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata)
            )
        files.publish(self.spark, staging_path, self._folder(run_no))
        log.info("%s: appended run %d %s", self.path, run_no, metadata)
        self._read_schema = self.schema or df.schema
        return run_no

    def correct(self, run_no: int, df: DataFrame) -> None:
        """Replace a run's data with ``df``, keeping the old files in a hidden backup folder.

        The swap takes two renames. If a job stops between them, ``finish_corrections`` completes it.
        """
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        (
            df if self.schema is None else conform_to_schema(df, self.schema)
        ).write.parquet(staging_path)
        files.create_text_file_atomically(
            self.spark,
            f"{staging_path}/{_METADATA_FILE}",
            json.dumps(self.notes(run_no)),
        )
        files.publish(self.spark, staging_path, f"{self.path}/_corrected-{run_no}")
        self.finish_corrections()

    def finish_corrections(self) -> None:
        for corrected_path in files.glob(self.spark, self.path, "_corrected-*"):
            run_no = int(corrected_path.rpartition("-")[2])
            if files.exists(self.spark, folder := self._folder(run_no)):
                backup_path = f"{self.path}/_replaced-{run_no}-{uuid.uuid4().hex}"
                files.publish(self.spark, folder, backup_path)
            files.publish(self.spark, corrected_path, folder)

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the runs where ``after < run_no <= through``, including the ``run_no`` column."""
        selected_runs = [
            run
            for run in self.runs()
            if after < run and (through is None or run <= through)
        ]
        schema = self._read_schema and struct(self._read_schema, run_no=INT)
        if schema and not selected_runs:
            return create_empty_df(self.spark, schema)
        folders = [files.literal(self._folder(run)) for run in selected_runs]
        return self.spark.read.load(folders, "parquet", schema, basePath=self.path)

    def read_run(self, run_no: int) -> DataFrame:
        """Read a single run as it was appended, without the ``run_no`` partition column."""
        folder = files.literal(self._folder(run_no))
        return self.spark.read.load(folder, "parquet", self._read_schema)

    def _folder(self, run_no: int) -> str:
        return f"{self.path}/run_no={run_no}"

    def _attempts(self, label: str) -> str:
        """Return the folder that indexes runs attempted with ``label``, so lookups skip the rest."""
        return f"{self.path}/_labels/{hashlib.sha256(label.encode()).hexdigest()}"
