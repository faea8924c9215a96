"""Every query of the library by name. Each takes a session and a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starlot.estimates import queries as estimates
from starlot.models import queries as models
from starlot.plans import queries as plans
from starlot.quality import queries as quality
from starlot.reports import queries as reports
from starlot.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """The public functions of the packages' ``queries`` modules that read a data folder."""
    return {
        name: function
        for module in (sources, plans, quality, reports, estimates, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
