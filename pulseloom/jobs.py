"""Discover the library's jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "agent",
    "ingest",
    "insights",
    "models",
    "plans",
    "profiles",
    "reports",
    "sources",
    "streaming",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs that run on the wellness tables, keyed by name."""
    packages = [importlib.import_module(f"pulseloom.{name}") for name in _JOB_PACKAGES]
    return {
        name: job
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, job in get_module_jobs(importlib.import_module(module.name)).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions requiring only ``(spark, data_dir)``, excluding ``read_`` helpers."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    required = [
        parameter.name
        for parameter in inspect.signature(function).parameters.values()
        if parameter.kind is not parameter.KEYWORD_ONLY
        and parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith(
        ("_", "read_")
    )
