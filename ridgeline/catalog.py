"""Registry of all queries that run on a data directory, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from ridgeline import jobs, ml, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query_function(name: str, function: Callable) -> bool:
    """Return whether the function is public and requires exactly `spark` and `data_dir`."""
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return not name.startswith("_") and required == ["spark", "data_dir"]


def _discover_queries() -> Iterator[tuple[str, Query]]:
    for package in (jobs, plans, streaming, ml):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query_function(
                    name, function
                ):
                    yield name, function


QUERIES: dict[str, Query] = dict(_discover_queries())
