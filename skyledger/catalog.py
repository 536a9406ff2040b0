"""Registry of the package's queries, discovered by function signature."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from skyledger import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


@cache
def all_queries() -> dict[str, Query]:
    """Return all batch and streaming functions with the signature ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return dict(sorted(queries.items()))
