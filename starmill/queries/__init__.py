"""Predefined queries over a data directory: functions that take ``(spark, data_dir)`` and return a DataFrame.

The directory holds the tables in ``schemas.TABLES`` as ``<name>.parquet`` and is never modified. Queries that run
a job write its output to scratch space and return it; the result stays readable until the application ends.

Each ``_SQL`` constant is the DuckDB equivalent of the query above it. The tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def catalog() -> dict[str, Callable]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
