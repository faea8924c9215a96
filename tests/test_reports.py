"""Tests for report sort order and column pruning, which row-set comparisons do not cover."""

import re

from starlot.reports.queries import units_by_year_branch
from starlot.schema import GRAIN, VERSION_COLUMNS
from tests.support import data_dir, get_query_plan, make_sale, write_lake


def test_units_report_is_sorted_by_year_then_units_descending(spark, tmp_path):
    expected = [
        (None, "A", 1),
        (2023, "C", 9),
        (2023, "A", -2),
        (2023, "B", None),
        (2024, None, 5),
    ]
    rows = [
        make_sale(
            i, date_id=f"DT{i}", sale_year=year, branch_name=name, units_sold=units
        )
        for i, (year, name, units) in enumerate(reversed(expected))
    ]
    report_df = units_by_year_branch(spark, write_lake(tmp_path, bronze_sales=rows))
    assert report_df.collect() == expected


def test_report_reads_only_required_columns(spark):
    plan = get_query_plan(units_by_year_branch(spark, data_dir("sf0.001")))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    required_columns = {
        *GRAIN,
        *VERSION_COLUMNS,
        "sale_year",
        "branch_name",
        "units_sold",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns
