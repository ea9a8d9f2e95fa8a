"""Discovery of jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmroll import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``plans`` and ``streaming`` functions that take ``spark`` and ``folder``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, _is_job):
                if job.__module__ == module_info.name:
                    jobs_by_name[name] = job
    return jobs_by_name


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "folder"]
