"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placewords.queries import (
    files,
    grids,
    models,
    regions,
    runs,
    stores,
    streams,
    terms,
    web,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (files, grids, models, regions, runs, stores, streams, terms, web)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
