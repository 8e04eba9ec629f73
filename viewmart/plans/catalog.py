"""Job discovery by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewmart import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            has_job_params = list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_params
                and func.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = func
    return jobs
