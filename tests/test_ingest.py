"""Tests for ingestion from real files and a database. The malformed records are synthetic."""

import gzip
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from starlot.quality.feed import validate
from starlot.schema import FEED_COLUMNS, SOURCE_COLUMN_NAMES
from starlot.sources import lake
from starlot.sources.csv_files import ingest_csv
from starlot.sources.json_files import ingest_json
from starlot.sources.landing import read_upload_lines
from starlot.sources.parquet_files import ingest_parquet
from starlot.sources.runs import RunFolder
from starlot.sources.service import ingest_responses
from tests.odd_rows import HEADER
from tests.support import day, frame, make_sale, values

CSV_RECORD_TEMPLATE = (
    'BR1,DLR1,Van-M1,{},2,DT1,1,1,2024,North Yard,"Ridge, Fen Cars",Vanto'
)


@pytest.fixture
def upload(tmp_path):
    (tmp_path / "upload").mkdir()
    return tmp_path / "upload"


@pytest.fixture
def bronze(spark, tmp_path):
    return RunFolder(spark, str(tmp_path / "bronze"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return RunFolder(spark, str(tmp_path / "quarantine"))


def test_csv_header_is_validated_per_file(upload, bronze, quarantine):
    lines = [
        HEADER,
        CSV_RECORD_TEMPLATE.format(1),
        "",
        CSV_RECORD_TEMPLATE.format("n/a"),
        CSV_RECORD_TEMPLATE.format(2),
    ]
    (upload / "with mark.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (upload / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{CSV_RECORD_TEMPLATE.format(3)}".encode())
    )
    (upload / "headless.csv").write_text(
        f"{CSV_RECORD_TEMPLATE.format(4)}\n{CSV_RECORD_TEMPLATE.format(5)}\n"
    )
    for _ in range(2):
        assert ingest_csv(str(upload), bronze, quarantine, "monday") == 1

    assert values(bronze.read(), "revenue") == [1, 2, 3]
    assert set(values(bronze.read(), "dealer_name")) == {"Ridge, Fen Cars"}
    rejected = values(quarantine.read(), "line_no", "verdict", "raw_text", "file_name")
    assert [(*row[:3], row[3].rpartition("/")[2]) for row in rejected] == [
        (2, "bad_header", CSV_RECORD_TEMPLATE.format(5), "headless.csv"),
        (3, "malformed", "", "with%20mark.csv"),
        (4, "malformed", CSV_RECORD_TEMPLATE.format("n/a"), "with%20mark.csv"),
    ]


def test_lines_are_numbered_across_splits_in_file_mtime_order(spark, upload, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    for mtime, name in enumerate(["older.txt", "newer.txt"]):
        (upload / name).write_text(
            "".join(f"{mtime} {line_no}\n" for line_no in range(1, 501))
        )
        os.utime(upload / name, (mtime, mtime))
    lines_df = read_upload_lines(
        str(upload), RunFolder(session, str(tmp_path / "bronze"))
    )
    numbered_lines = values(lines_df, "line_id", "line_no", "raw_line")
    expected = [
        (line_no, f"{mtime} {line_no}") for mtime in (0, 1) for line_no in range(1, 501)
    ]
    assert [line[1:] for line in numbered_lines] == expected
    assert len({line[0] for line in numbered_lines}) == 1000


def test_json_records_are_parsed_or_quarantined_with_raw_text(
    upload, bronze, quarantine
):
    (upload / "sales.json").write_text(
        '{"Revenue": 7}\n{"Revenue": "7"}\n{"Revenue": 7\n'
    )
    ingest_json(str(upload), bronze, quarantine)
    assert values(bronze.read(), "revenue", "source_system") == [(7, "json")]
    assert values(quarantine.read(), "verdict", "raw_text") == [
        ("corrupt", '{"Revenue": 7'),
        ("mistyped", '{"Revenue": "7"}'),
    ]


def test_failed_api_responses_and_invalid_records_are_quarantined(
    spark, bronze, quarantine
):
    responses = [(200, '{"records":[{"Day":1},{"Day":"one"}]}'), (503, "try later")]
    rows = [
        {"response_id": i, "landed_at": day(0), "http_status": status, "raw_body": body}
        for i, (status, body) in enumerate(responses)
    ]
    ingest_responses(
        frame(spark, rows, lake.SCHEMAS["api_responses"]), bronze, quarantine
    )
    assert values(bronze.read(), "record_no", "sale_day") == [(1, 1)]
    assert values(quarantine.read(), "verdict", "raw_text") == [
        ("mistyped", '{"Day":"one"}'),
        ("unusable_response", "try later"),
    ]


def test_parquet_ingest_widens_types_and_rejects_missing_columns(
    spark, tmp_path, bronze
):
    source_df = (
        frame(spark, [make_sale(1)])
        .select(FEED_COLUMNS)
        .withColumnsRenamed(SOURCE_COLUMN_NAMES)
    )
    source_df.withColumn("Revenue", source_df.Revenue.cast("int")).write.parquet(
        f"{tmp_path}/narrow"
    )
    source_df.drop("Year").write.parquet(f"{tmp_path}/short")
    ingest_parquet(f"{tmp_path}/narrow", bronze)
    with pytest.raises(ValueError, match="lacks the columns Year"):
        ingest_parquet(f"{tmp_path}/short", bronze)
    assert values(bronze.read(), *FEED_COLUMNS) == values(source_df)


def test_parquet_rows_are_numbered_in_file_order_across_splits(spark, upload, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    feed_df = frame(spark, [make_sale(1, revenue=i) for i in range(1, 501)]).select(
        FEED_COLUMNS
    )
    table = feed_df.withColumnsRenamed(SOURCE_COLUMN_NAMES).toArrow()
    pq.write_table(table, upload / "sales.parquet", row_group_size=50)
    bronze = RunFolder(session, str(tmp_path / "bronze"))
    ingest_parquet(str(upload), bronze)
    assert values(bronze.read(), "row_id", "revenue") == [(i, i) for i in range(1, 501)]


def test_validation_routes_each_row_to_either_bronze_or_quarantine(
    spark, bronze, quarantine
):
    rows = [
        make_sale(1, revenue=-5),
        make_sale(2, branch_id=" "),
        make_sale(3, sale_month=2, sale_day=30),
    ]
    rejected_df = validate(frame(spark, rows * 2), bronze, quarantine)
    assert values(bronze.read(), "row_id") == [1, 1]
    flags = values(rejected_df, "row_id", "missing_id", "bad_date", "dealer_name")
    assert flags == [(2, True, False, "Ridge Cars"), (3, False, True, "Ridge Cars")]


def test_validation_writes_nothing_on_schema_mismatch(spark, bronze, quarantine):
    feed_df = frame(spark, [make_sale(1)])
    with pytest.raises(ValueError, match="revenue is string.*sale_day is missing"):
        validate(
            feed_df.drop("sale_day").withColumn("revenue", feed_df.branch_id),
            bronze,
            quarantine,
        )
    assert bronze.runs() == quarantine.runs() == []


def test_row_ids_do_not_depend_on_the_number_of_runs(spark, upload, bronze, quarantine):
    frame(spark, [make_sale(9)]).write.parquet(f"{bronze.path}/run_no=2000000")
    (upload / "sales.json").write_text("{}\n")
    assert values(
        bronze.read_run(ingest_json(str(upload), bronze, quarantine)), "row_id"
    ) == [10]
