"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelytics.plans.alerts import queries as alerts
from quotelytics.plans.archive import queries as archive
from quotelytics.plans.audits import queries as audits
from quotelytics.plans.history import queries as history
from quotelytics.plans.learned import queries as learned
from quotelytics.plans.market import queries as market
from quotelytics.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (archive, history, market, alerts, audits, streams, learned)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
