"""Catalog of the jobs that run on a directory of input tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "uploads",
    "profiling",
    "quality",
    "features",
    "credit",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions taking ``(spark, data_dir)`` in each area's ``jobs`` module."""
    modules = [import_module(f"lendlake.{area}.jobs") for area in AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
