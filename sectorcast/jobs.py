"""Job discovery by naming convention.

A job is a function ``run_NAME(spark, data_dir, **options)`` that returns a DataFrame. Jobs that
write tables take a ``target`` directory, which defaults to a new scratch directory. Any other
``options``, such as thresholds, are forwarded to the underlying implementation.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

WEATHER_PACKAGES = tuple(
    f"sectorcast.{name}"
    for name in ("loads", "lookups", "models", "plans", "star", "streaming")
)


def discover_jobs(
    packages: Sequence[str] = WEATHER_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``packages``, keyed by name and ordered by module."""
    modules = [
        import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
        if not module_info.name.endswith("__main__")
    ]
    return {
        name.removeprefix("run_"): job
        for module in modules
        for name, job in vars(module).items()
        if name.startswith("run_") and job.__module__ == module.__name__
    }
