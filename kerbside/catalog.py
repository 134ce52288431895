"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from kerbside import models, plans, streaming


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith(("_", "read_")):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions a module defines, except readers."""
    members = inspect.getmembers(module, _is_job)
    return {name: job for name, job in members if job.__module__ == module.__name__}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all emission inventory jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))
