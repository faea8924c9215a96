"""Load, maintain and query a vehicle sales star schema."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from starlot.frames import require_schema
from starlot.plans import (
    dimensions,
    export,
    fact,
    repair,
    silver,
    star,
    status,
    watermarks,
)
from starlot.plans.cancellations import cancel_sales
from starlot.plans.placeholders import load_fact_with_placeholders
from starlot.plans.warehouse import Locations, Warehouse
from starlot.plans.withdrawal import withdraw_delivery
from starlot.quality.star import find_incoming_duplicates
from starlot.queries import all_queries
from starlot.schema import DIMENSIONS, CANCELLATION_NOTICE_SCHEMA
from starlot.session import build_session
from starlot.sources import lake
from starlot.streaming import loads, runner

_UPLOAD_LOADERS = {
    "csv": star.load_csv,
    "json": star.load_json,
    "parquet": star.load_parquet,
}
_DIMENSIONS_BY_NAME = {each.name: each for each in DIMENSIONS}
_LAYERS = ("bronze", "silver", "gold")
_LOCATION_ARGS = (
    "warehouse",
    "--database",
    "--rename",
    *[f"--{layer}" for layer in _LAYERS],
)
_ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "--database": {
        "default": "gold",
        "help": "database in which the gold tables are named",
    },
    "--rename": {
        "nargs": 2,
        "action": "append",
        "help": "a gold table and the name it is to have",
    },
    **{
        f"--{layer}": {"help": f"folder of {layer}, if not under the root"}
        for layer in _LAYERS
    },
    "connection": {
        "help": "JSON file with Spark's JDBC options, such as url, user and password"
    },
    "table": {"help": "name of the table in the database"},
    "--by-header": {
        "action": "store_true",
        "help": "find CSV columns by name, in any order",
    },
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "a name that 'queries' lists",
    },
    "data_dir": {"help": "folder with the input tables, each as <name>.parquet"},
    "feed": {"help": "Parquet data with bronze rows"},
    "folder": {"help": "folder in which the files arrive"},
    "target": {"help": "folder to write to"},
    "--label": {
        "help": "name of the delivery; repeating a load under it never loads twice"
    },
    "--require-ids": {
        "action": "store_true",
        "help": "quarantine the rows with a null id",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starlot").setLevel(logging.INFO)
    result = options.run(options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starlot", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: str, on_warehouse: bool = True
    ) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for name in (*_LOCATION_ARGS, *shared) if on_warehouse else shared:
            own.add_argument(name, **_ARGUMENTS[name])
        return own

    command(_adopt, "data_dir")
    command(_load, "feed", "--label", "--require-ids")
    increment = command(_increment, "feed", "--require-ids")
    increment.add_argument(
        "--overlap-hours", type=float, default=0, help="reach below the marks"
    )
    upload = command(_upload, "folder", "--label", "--by-header")
    upload.add_argument("--format", choices=_UPLOAD_LOADERS, default="csv")
    command(_responses, "folder", "--label")
    command(_fetch, "connection", "table")
    stream = command(_stream, "folder", "--by-header")
    stream.add_argument(
        "checkpoint", help="folder in which the stream records its progress"
    )
    stream.add_argument("--format", choices=["bronze", "csv", "json"], default="bronze")
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream.add_argument(
        "--notices", help="folder in which cancellations of bronze rows arrive"
    )

    command(_silver, "feed", "--label")
    dimension = command(_dimension)
    dimension.add_argument("name", choices=_DIMENSIONS_BY_NAME)
    dimension.add_argument(
        "--load-flag",
        default=dimensions.INITIAL,
        help="0 reads all silver, others its new runs",
    )
    command(_fact).add_argument(
        "--placeholders",
        action="store_true",
        help="key unknown members -1, and repair them later",
    )

    backfill = command(_backfill, "feed")
    backfill.add_argument("first_date_id")
    backfill.add_argument("last_date_id")
    command(_cancel, "folder", "--label").add_argument(
        "--feed", help="rows that book sales again"
    )
    withdraw = command(_withdraw)
    withdraw.add_argument("source_system")
    withdraw.add_argument("landed_from", type=datetime.fromisoformat)
    withdraw.add_argument("landed_before", type=datetime.fromisoformat)
    withdraw.add_argument(
        "--feed", help="all loaded rows, if they are not in the bronze folder"
    )
    command(_repair)
    command(_compact, "target")
    command(_export, "target")
    command(_publish, "connection", "table")
    command(_duplicates, "--output")
    command(_status, "--output")
    command(_sql, "--output").add_argument("statement")

    command(_queries, on_warehouse=False)
    command(_query, "query", "data_dir", "--output", on_warehouse=False)
    return parser


def _adopt(options: Namespace) -> None:
    """Start a warehouse from the stored star and extract log of a data folder."""
    for name in [
        "stored_fact",
        *[f"stored_{each}" for each in _DIMENSIONS_BY_NAME],
        "extract_runs",
    ]:
        _read(lake.path(options.data_dir, name), name)
    warehouse = _open(options).adopt_star(options.data_dir)
    log = lake.read(warehouse.spark, options.data_dir, "extract_runs")
    warehouse.marks.replace(watermarks.marks_from_log(log))


def _load(options: Namespace) -> None:
    """Load all of a feed into silver, the dimensions and the fact."""
    feed = _read_feed(options)
    star.load_star(_open(options), feed, options.label, require_ids=options.require_ids)


def _increment(options: Namespace) -> None:
    """Load the feed rows past each source's mark, then advance the marks."""
    feed = _read_feed(options)
    overlap = timedelta(hours=options.overlap_hours)
    star.load_increment(_open(options), feed, overlap, require_ids=options.require_ids)


def _upload(options: Namespace) -> None:
    """Load a folder of files in the senders' layout into the star."""
    _get_upload_loader(options)(_open(options), options.folder, options.label)


def _responses(options: Namespace) -> None:
    """Load saved answers of a sales service, stored as Parquet, into the star."""
    star.load_responses(
        _open(options), _read(options.folder, "api_responses"), options.label
    )


def _fetch(options: Namespace) -> None:
    """Load the rows of a database table past its mark, then advance the mark."""
    star.load_database(_open(options), _read_connection_options(options), options.table)


def _stream(options: Namespace) -> None:
    """Load the files that have arrived since the last time."""
    warehouse = _open(options)
    if options.format == "bronze":
        rows = runner.read_parquet_stream(warehouse.spark, options.folder)
        if options.notices:
            notices = runner.read_parquet_stream(
                warehouse.spark, options.notices, CANCELLATION_NOTICE_SCHEMA
            )
            job = loads.stream_star_with_cancellations(rows, notices, warehouse)
        else:
            job = loads.keep_star_current(rows, warehouse)
    elif options.notices:
        raise ValueError("--notices goes with the format bronze")
    else:
        text = runner.read_text_stream(warehouse.spark, options.folder)
        job = loads.stream_uploads_to_star(text, warehouse, _get_upload_loader(options))
    if options.every:
        runner.start_with_interval(
            job, options.checkpoint, options.every
        ).awaitTermination()
    else:
        runner.run_available_now(job, options.checkpoint)


def _silver(options: Namespace) -> None:
    """One step of a load: clean a feed and append it to silver."""
    sales = silver.clean_sales(_read_feed(options))
    _open(options).silver.append(sales, options.label)


def _dimension(options: Namespace) -> None:
    """One step of a load: bring a dimension up to date with silver."""
    dimensions.load_dimension(
        _open(options), _DIMENSIONS_BY_NAME[options.name], options.load_flag
    )


def _fact(options: Namespace) -> None:
    """One step of a load, after the dimensions: bring the fact up to date with silver."""
    (load_fact_with_placeholders if options.placeholders else fact.load_fact)(
        _open(options)
    )


def _backfill(options: Namespace) -> None:
    """Replace a period of the fact by the feed's sales for it."""
    feed = _read_feed(options)
    fact.rebuild_period(
        _open(options), feed, options.first_date_id, options.last_date_id
    )


def _cancel(options: Namespace) -> None:
    """Remove from the fact the sales that notices, stored as Parquet, have voided."""
    notices = _read(options.folder, "cancellations")
    feed = options.feed and _read_feed(options)
    cancel_sales(_open(options), notices, options.label, feed=feed)


def _withdraw(options: Namespace) -> None:
    """Take one source's rows of a landing period back out of silver and the star."""
    delivery = options.source_system, options.landed_from, options.landed_before
    withdraw_delivery(_open(options), *delivery, options.feed and _read_feed(options))


def _repair(options: Namespace) -> None:
    """Merge the members that are stored twice, and their fact rows."""
    repair.repair_duplicate_members(_open(options))


def _compact(options: Namespace) -> None:
    """Copy silver to a new folder with few files and one row per sale."""
    silver.compact_silver(_open(options).silver.read().drop("run_no"), options.target)


def _export(options: Namespace) -> None:
    """Write the star as one flat table, in ORC and in CSV."""
    warehouse = _open(options)
    export.export_star(
        warehouse.fact.read(),
        warehouse.read_dimensions(),
        options.target,
        warehouse.database,
    )


def _publish(options: Namespace) -> None:
    """Make a database table hold the star as one flat table."""
    warehouse = _open(options)
    stored = warehouse.fact.read(), warehouse.read_dimensions()
    export.export_to_database(*stored, _read_connection_options(options), options.table)


def _duplicates(options: Namespace) -> DataFrame:
    """List the silver rows that share all four keys, and whether the fact has those keys."""
    warehouse = _open(options)
    incoming = warehouse.silver.read()
    members = warehouse.read_dimensions()
    return find_incoming_duplicates(incoming, members, warehouse.fact.read())


def _status(options: Namespace) -> DataFrame:
    """Show what the last load did to each table, and whether one is unfinished."""
    return status.last_load_outcomes(_open(options))


def _sql(options: Namespace) -> DataFrame:
    """Run Spark SQL with the gold tables known by name."""
    warehouse = _open(options)
    warehouse.register()
    return warehouse.spark.sql(options.statement)


def _queries(_: Namespace) -> None:
    """List the reports, checks and trial loads that 'query' runs."""
    for name, query in all_queries().items():
        print(f"{name:31}{query.__doc__}")


def _query(options: Namespace) -> DataFrame:
    """Run a report, check or trial load over a data folder, which is left untouched."""
    # A trial load names its tables, and those names should not outlive it.
    spark = build_session(settings={"spark.sql.catalogImplementation": "in-memory"})
    return all_queries()[options.query](spark, options.data_dir)


def _open(options: Namespace) -> Warehouse:
    layers = [
        vars(options)[layer] or f"{options.warehouse}/{layer}" for layer in _LAYERS
    ]
    places = Locations(*layers, records=options.warehouse)
    return Warehouse(
        build_session(), places, options.database, dict(options.rename or ())
    )


def _get_upload_loader(options: Namespace) -> Callable[..., int]:
    by_header = options.by_header and options.format == "csv"
    return (
        partial(star.load_csv, by_header=True)
        if by_header
        else _UPLOAD_LOADERS[options.format]
    )


def _read_connection_options(options: Namespace) -> dict[str, str]:
    return json.loads(Path(options.connection).read_text("utf-8"))


def _read_feed(options: Namespace) -> DataFrame:
    return silver.read_bronze(build_session(), options.feed)


def _read(path: str, kind: str) -> DataFrame:
    rows = build_session().read.parquet(path)
    require_schema(rows, lake.SCHEMAS[kind])
    return rows
