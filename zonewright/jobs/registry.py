"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from zonewright import jobs

Job = Callable[[SparkSession, str], DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                jobs_by_name[name] = function
    return jobs_by_name
