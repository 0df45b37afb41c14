"""Job discovery, and lookup of the reference SQL that defines each job's expected output."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from cardcensus import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: the functions in ``plans`` and ``streaming`` that take ``(spark, location)`` first."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }


def read_reference_sql(job: Job) -> str | None:
    """Read the ``<job>.sql`` file next to a job's module, or return None if there is none.

    The file is a DuckDB query, not written for scale, that defines the job's output with default
    parameters. The tests check the job against it.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
