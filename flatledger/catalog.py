"""Catalog of queries that can be run by name on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flatledger.audits import queries as audits
from flatledger.market import queries as market
from flatledger.models import queries as models
from flatledger.plans import queries as jobs
from flatledger.steps import queries as steps
from flatledger.streaming import queries as streams


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (jobs, streams, audits, market, models, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
