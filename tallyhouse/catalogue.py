"""Job registry: discovers public functions in ``plans`` and ``streaming`` that take ``spark, data_dir, lake_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming

Job = Callable[..., DataFrame]

JOB_PARAMETERS = ("spark", "data_dir", "lake_dir")


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            registry |= {
                name: obj
                for name, obj in members.items()
                if not name.startswith("_") and _is_job(obj)
            }
    return registry


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job-specific parameters that follow the standard ones.

    Keyword-only parameters are excluded because calling jobs use them to pass in precomputed results.
    """
    extra_parameters = list(inspect.signature(job).parameters.values())[
        len(JOB_PARAMETERS) :
    ]
    return [
        parameter
        for parameter in extra_parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _is_job(obj: object) -> bool:
    return (
        inspect.isfunction(obj)
        and tuple(inspect.signature(obj).parameters)[:3] == JOB_PARAMETERS
    )
