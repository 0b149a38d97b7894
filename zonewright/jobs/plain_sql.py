"""SQL equivalents of the jobs, in DuckDB's dialect, over views named after the raw tables.

A statement may reference another job's result, or one of the shared ``relations``, by name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources


@cache
def _read_statements() -> dict[str, str]:
    folders = [
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    ]
    files = [
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _walk_dependencies(name: str) -> Iterator[str]:
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_statements()[name]):
        if dependency in _read_statements():
            yield from _walk_dependencies(dependency)
    yield name


def plain_sql(job: Callable) -> str | None:
    """Return a job's SQL with its dependencies as CTEs, or None if the job has no SQL equivalent."""
    if job.__name__ not in _read_statements():
        return None
    ctes = [
        f"{name} AS (\n{_read_statements()[name]})"
        for name in dict.fromkeys(_walk_dependencies(job.__name__))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {job.__name__}"
