"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakeconform.jobs import (
    attribution,
    estimates,
    lifecycle,
    loading,
    plays,
    quality,
    reruns,
    steps,
    streams,
    upkeep,
    users,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        reruns,
        lifecycle,
        upkeep,
        quality,
        plays,
        users,
        attribution,
        streams,
        estimates,
        steps,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
