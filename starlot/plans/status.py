"""Load status metrics for monitoring a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.frames import union_by_name
from starlot.plans.warehouse import Warehouse, get_last_run_stamp, outcome_of_run
from starlot.sources.table import Table

OUTCOMES = ["inserted", "matched", "kept"]


def last_load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count the rows inserted, matched and kept by the last load of each gold table.

    ``runs_behind`` counts unprocessed silver runs. A value above 0 means a load is incomplete.
    """
    latest_run = warehouse.silver.last_run()

    def count_outcomes(table: Table) -> DataFrame:
        last_loaded_run = table.current().notes.get("silver_run", 0)
        return (
            table.read()
            .select(outcome_of_run(get_last_run_stamp(table)))
            .agg(
                F.lit(table.name.rpartition(".")[2]).alias("table_name"),
                *[
                    F.count_if(F.col("outcome") == name).alias(name)
                    for name in OUTCOMES
                ],
                F.lit(latest_run - last_loaded_run).alias("runs_behind"),
            )
        )

    return union_by_name(map(count_outcomes, warehouse.gold_tables))
