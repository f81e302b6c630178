"""Catalog of predefined queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "reports",
    "sales",
    "factors",
    "forecasts",
    "audits",
    "steps",
    "adhoc",
    "accounts",
    "loads",
    "changes",
    "tables",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    """Return the query functions defined in the topic modules, keyed by name.

    A query requires exactly ``spark`` and ``data_dir`` and is annotated to return a DataFrame.
    """
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__package__}.{topic}")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and _is_query(member):
                queries[name] = member
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
