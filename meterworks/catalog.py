"""Discovery of built-in jobs: library functions with the signature ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "reports", "network", "models", "streaming")


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. Each job reads tables from a data directory and returns a DataFrame."""
    registry = {}
    for package in (
        importlib.import_module(f"meterworks.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            registry.update(
                (name, job)
                for name, job in functions
                if job.__module__ == module_info.name and _is_job(job)
            )
    return registry


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
