"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slabhouse.queries import (
    daily,
    facts,
    fetches,
    intake,
    market_prices,
    master_data,
    news,
    price_analysis,
    price_forecast,
    production,
    sales,
    stock,
    streams,
)

_MODULES = (
    daily,
    master_data,
    facts,
    intake,
    stock,
    production,
    sales,
    market_prices,
    news,
    fetches,
    price_analysis,
    price_forecast,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
