"""Tests for the command-line interface."""

import json
import uuid

import pytest

from starlot.cli import main
from starlot.queries import all_queries
from starlot.schema import FEED_COLUMNS, SOURCE_COLUMN_NAMES
from starlot.sources import lake
from tests.odd_rows import HEADER
from tests.support import day, frame, make_sale, values, write_lake


@pytest.fixture
def starlot(spark, tmp_path):
    """Return a function that runs CLI commands against a per-test warehouse."""
    database = f"cli_{uuid.uuid4().hex}"

    def run(command, *args):
        args = [str(arg).replace("gold.", f"{database}.") for arg in args]
        main([command, str(tmp_path / "warehouse"), *args, "--database", database])

    return run


def test_load_step_by_step_then_upload_and_export(spark, tmp_path, starlot, capsys):
    feed_path = lake.path(
        write_lake(tmp_path / "data", bronze_sales=[make_sale(1)]), "bronze_sales"
    )
    starlot("silver", feed_path)
    for name in ("branch", "dealer", "model", "date"):
        starlot("dimension", name, "--load-flag", "0")
    starlot("fact")

    (tmp_path / "new.csv").write_text(
        f"{HEADER}\nBR2,DLR1,NoDash,77,1,DT1,1,1,2024,a,b,c\n"
    )
    starlot("upload", tmp_path / "new.csv")
    from_clause = "gold.fact_sales JOIN gold.dim_model USING (dim_model_key)"
    starlot(
        "sql",
        f"SELECT model_id, revenue FROM {from_clause}",
        "--output",
        tmp_path / "report",
    )
    assert values(spark.read.parquet(f"{tmp_path}/report")) == [
        ("NoDash", 77),
        ("Van-M1", 1000),
    ]

    starlot("status")
    assert "|fact_sales|1|0|1|0|" in capsys.readouterr().out.replace(" ", "")
    starlot("export", tmp_path / "export")
    assert any(
        "NoDash" in path.read_text()
        for path in (tmp_path / "export").rglob("part*.csv")
    )
    starlot("compact", tmp_path / "compact")
    assert spark.read.parquet(f"{tmp_path}/compact").count() == 2


def test_adopted_warehouse_resumes_from_logged_watermarks(spark, tmp_path, starlot):
    extract_runs = [
        {"source_system": "north", "run_status": "succeeded", "high_mark": day(1)}
    ]
    rows = [
        make_sale(1, revenue=1),
        make_sale(2, revenue=2, dealer_id="DLR2", modified_at=day(2)),
    ]
    folder = write_lake(tmp_path / "data", bronze_sales=rows, extract_runs=extract_runs)

    def query_revenues(output_name):
        starlot(
            "sql",
            "SELECT revenue FROM gold.fact_sales",
            "--output",
            tmp_path / output_name,
        )
        return values(spark.read.parquet(str(tmp_path / output_name)))

    starlot("adopt", folder)
    starlot("increment", lake.path(folder, "bronze_sales"))
    assert query_revenues("loaded") == [2]
    starlot("backfill", lake.path(folder, "bronze_sales"), "DT1", "DT1")
    assert query_revenues("backfilled") == [1, 2]
    with pytest.raises(ValueError, match="does not fit its schema"):
        starlot("load", lake.path(folder, "extract_runs"))


def test_streamed_json_updates_sale_from_parquet_upload(spark, tmp_path, starlot):
    def make_source_df(revenue):
        feed_df = frame(spark, [make_sale(1, revenue=revenue)]).select(FEED_COLUMNS)
        return feed_df.withColumnsRenamed(SOURCE_COLUMN_NAMES)

    make_source_df(10).write.parquet(f"{tmp_path}/first")
    starlot("upload", tmp_path / "first", "--format", "parquet")
    make_source_df(20).write.json(f"{tmp_path}/landing")
    starlot("stream", tmp_path / "landing", tmp_path / "progress", "--format", "json")
    starlot("repair")
    starlot(
        "sql", "SELECT revenue FROM gold.fact_sales", "--output", tmp_path / "report"
    )
    assert values(spark.read.parquet(f"{tmp_path}/report")) == [20]


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "units_by_year_branch",
            write_lake(tmp_path, bronze_sales=[make_sale(1)]),
        ]
    )
    assert "|2024|NorthYard|2|" in capsys.readouterr().out.replace(" ", "")
