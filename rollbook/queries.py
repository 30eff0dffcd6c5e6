"""Registry of predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.analyses import queries as analyses
from rollbook.graph import queries as graph
from rollbook.models import queries as models
from rollbook.plans import queries as plans
from rollbook.sketches import queries as sketches
from rollbook.sources import queries as sources
from rollbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (analyses, sources, plans, streaming, graph, sketches, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
