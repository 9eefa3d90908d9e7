"""Predefined jobs over a folder of Parquet tables, each a function of ``(spark, folder)``.

Jobs that write create new tables in the cluster's shared folder and return the data read back from
them. Most jobs have an equivalent, straightforward DuckDB reference query over views named after
the tables; the tests check each job's output against its reference query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SUPPORT_MODULES = ("defaults", "terms")


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's job modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _SUPPORT_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
