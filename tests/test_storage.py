"""Tests for tables, run folders and scratch space."""

import uuid
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from starlot import files
from starlot.frames import conform_to_schema
from starlot.schema import LONG, struct
from starlot.scratch import create_scratch_folder, staged, temporary_stages
from starlot.session import run_concurrently
from starlot.sources.catalog import NameConflictError
from starlot.sources.partitions import (
    partition_by_hash,
    partition_by_range,
    partition_by_value,
)
from starlot.sources.runs import RunFolder
from starlot.sources.table import Table
from tests.support import (
    inject_failure,
    read_file_contents,
    get_replaced_folders,
    values,
)

ID_SCHEMA = struct(id=LONG)
DAY_SCHEMA = struct(day=LONG, id=LONG)


def make_days_df(spark, start, end):
    return spark.range(start, end).selectExpr("nullif(id % 10, 0) - 3 AS day", "id")


def make_table(spark, tmp_path, schema=ID_SCHEMA, **options) -> Table:
    return Table(
        spark, str(tmp_path / "a table"), schema, f"t_{uuid.uuid4().hex}", **options
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = make_table(spark, tmp_path)
    assert not table.exists()
    assert table.read().dtypes == table.read_by_name().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()


def test_self_overwrite_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = make_table(spark, tmp_path)
    table.replace(spark.range(2), progress=1)
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert values(spark.table(table.name)) == [10, 11]
    assert values(snapshot_df) == [0, 1]
    assert table.current().notes == {"progress": 1}
    assert len(table.superseded_folders()) == 1


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = make_table(spark, tmp_path)
    table.replace(spark.range(2), progress=1)
    with pytest.raises(Exception, match="outage"):
        table.replace(inject_failure(spark.range(5)), progress=2)
    assert values(table.read_by_name()) == [0, 1]
    assert table.current().notes == {"progress": 1}


@pytest.mark.parametrize(
    "levels",
    [
        [partition_by_value("day")],
        [partition_by_hash("day", 4)],
        [partition_by_range("day", 2), partition_by_hash("id", 2)],
    ],
)
def test_update_rewrites_only_affected_partitions(spark, tmp_path, levels):
    table = make_table(spark, tmp_path, DAY_SCHEMA, partition_by=levels)
    table.replace(make_days_df(spark, 0, 100))
    new_df = make_days_df(spark, 100, 101)
    (replaced_folders,) = get_replaced_folders(
        lambda: table.update(new_df, new_df.union), table
    )
    assert len(replaced_folders) == 1 and len(table.current().folders) >= 4
    assert table.read(touched=new_df).count() < 50

    append_only_update = partial(
        table.update, new_df.limit(0), lambda _: make_days_df(spark, 101, 110)
    )
    assert get_replaced_folders(append_only_update, table) == [[]]
    assert (
        values(spark.table(table.name))
        == values(table.read())
        == values(make_days_df(spark, 0, 110))
    )
    table.update(table.read(), lambda existing_df: existing_df.limit(0))
    assert spark.table(table.name).isEmpty() and table.read().isEmpty()


def test_partitioned_table_is_registered_as_view_at_any_size(spark, tmp_path):
    table = make_table(
        spark, tmp_path, DAY_SCHEMA, partition_by=[partition_by_value("day")]
    )
    make_days_df(spark, 0, 5).write.parquet(str(tmp_path / "theirs"))
    table.adopt(str(tmp_path / "theirs"))
    for row_count in (5, 0, 1, 200_000):
        if row_count != 5:
            table.replace(make_days_df(spark, 0, row_count))
        assert spark.catalog.getTable(table.name).tableType == "VIEW"
        assert spark.table(table.name).count() == row_count
    table_names = values(spark.sql(f"SHOW TABLES LIKE '{table.name}*'"), "tableName")
    assert table_names == [table.name, f"{table.name}_history"]
    with pytest.raises(ValueError, match="created with the partitions"):
        make_table(
            spark, tmp_path, DAY_SCHEMA, partition_by=[partition_by_hash("day", 2)]
        ).read()


def test_read_by_name_restores_missing_or_stale_catalog_entry(spark, tmp_path):
    table_options = {"schema": DAY_SCHEMA, "partition_by": [partition_by_value("day")]}
    writer = make_table(spark, tmp_path, **table_options)
    reader = make_table(spark, tmp_path, **table_options)
    for end in (10, 20):
        writer.update(
            make_days_df(spark, 0, 0), lambda _: make_days_df(spark, end - 10, end)
        )
        assert values(reader.read_by_name()) == values(make_days_df(spark, 0, end))


@pytest.mark.parametrize("levels", [[], [partition_by_hash("id", 2)]])
@pytest.mark.parametrize("kind", ["TABLE {} USING parquet", "VIEW {}"])
def test_rejects_name_conflict_with_unrelated_table_or_view(
    spark, tmp_path, kind, levels
):
    table = make_table(spark, tmp_path, partition_by=levels)
    spark.sql(f"CREATE {kind.format(table.name)} AS SELECT 7L AS id")
    with pytest.raises(NameConflictError):
        table.replace(spark.range(2))
    assert not table.exists() and values(spark.table(table.name)) == [7]


def test_second_concurrent_commit_fails(spark, tmp_path):
    table = make_table(spark, tmp_path)
    concurrent_writer = make_table(spark, tmp_path)
    table.replace(spark.range(1))

    def commit_conflicting_write(existing_df):
        concurrent_writer.replace(spark.range(2))
        return existing_df

    with pytest.raises(FileExistsError):
        table.update(spark.range(1), commit_conflicting_write)
    assert values(table.read_by_name()) == [0, 1]


def test_adopted_files_are_never_modified(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    original_contents = read_file_contents(tmp_path / "theirs")
    table = make_table(spark, tmp_path)
    table.adopt(str(tmp_path / "theirs"))
    table.replace(table.read().union(spark.range(2, 3)))
    assert values(table.read()) == [0, 1, 2]
    assert read_file_contents(tmp_path / "theirs") == original_contents
    assert table.superseded_folders() == []
    with pytest.raises(FileExistsError):
        table.adopt(str(tmp_path / "theirs"))


def test_append_preserves_existing_files_and_is_readable_by_path(spark, tmp_path):
    folder = RunFolder(spark, str(tmp_path), ID_SCHEMA)
    assert folder.read().isEmpty()
    assert folder.append(spark.range(1), "monday") == 1
    original_contents = read_file_contents(tmp_path)
    assert folder.append(spark.range(2)) == 2
    assert original_contents.items() <= read_file_contents(tmp_path).items()
    assert values(spark.sql(f"SELECT * FROM parquet.`{tmp_path}`")) == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]
    assert values(folder.read(after=1)) == [(0, 2), (1, 2)]
    assert values(folder.read(through=1)) == [(0, 1)]


def test_append_is_idempotent_per_label_after_failed_attempts(
    spark, tmp_path, monkeypatch
):
    folder = RunFolder(spark, str(tmp_path), ID_SCHEMA)
    label = "uploads/2024-01-*: " + "x" * 300
    with pytest.raises(Exception, match="outage"):
        folder.append(inject_failure(spark.range(9)), label)

    def fail_on_run_publish(
        session, staging_path, path, original_publish=files.publish
    ):
        if "run_no=" in path:
            raise OSError("outage")
        original_publish(session, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish", fail_on_run_publish)
        folder.append(spark.range(9), label)
    assert folder.append(spark.range(1), "another") == 1
    assert folder.find(label) is None
    assert (
        folder.append(spark.range(1), label)
        == folder.append(spark.range(9), label)
        == 2
    )
    assert values(spark.read.parquet(str(tmp_path))) == [(0, 1), (0, 2)]


def test_paths_may_contain_glob_characters(spark, tmp_path):
    folder = RunFolder(spark, f"{tmp_path}/sales [new] {{a,b}}/runs", ID_SCHEMA)
    folder.append(spark.range(1))
    assert values(folder.read_run(folder.append(spark.range(2)))) == [0, 1]
    assert folder.read().count() == 3
    path = f"{tmp_path}/sales [new] {{a,b}}/table"
    Table(spark, path, ID_SCHEMA).replace(spark.range(2))
    assert values(Table(spark, path, ID_SCHEMA).read()) == [0, 1]


def test_conform_to_schema_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="lack the columns other"):
        conform_to_schema(spark.range(1), struct(ID_SCHEMA, other=LONG))


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    with temporary_stages(spark):
        thread_df = run_concurrently(spark, [lambda: staged(spark.range(1))])[0]
        paths = [
            get_first_input_file(staged(spark.range(1))),
            get_first_input_file(thread_df),
        ]
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in paths
        )
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert get_first_input_file(staged(spark.range(1))).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")
