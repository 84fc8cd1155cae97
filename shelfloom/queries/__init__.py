"""Every job as a function of ``(spark, data_dir)`` that returns its result as a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet`` and is never modified. Any output goes
to a scratch folder under ``spark.checkpoint.dir``, so these functions suit exploration and dry
runs; use ``shelfloom.jobs`` and ``shelfloom.streaming`` to write to persistent targets.

``sql/<name>.sql`` defines a query's expected result in plain DuckDB SQL, for comparison in tests.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "common"
    ]
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_expected_sql(name: str) -> bool:
    return (files(__name__) / "sql" / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Read ``sql/<name>.sql``, recursively replacing each ``{{other}}`` with that file's SQL."""
    template = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: expected_sql(match[1]), template)
