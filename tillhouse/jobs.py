"""Job registry: job module functions whose signature starts with ``spark, data_dir, root``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import (
    daily,
    estimates,
    incremental,
    insights,
    landing,
    models,
    profiles,
    quality,
    reconciled,
    refresh,
    reports,
    tables,
)
from tillhouse.streaming import jobs as streams

_MODULES = (
    landing,
    refresh,
    tables,
    reports,
    reconciled,
    quality,
    profiles,
    daily,
    incremental,
    insights,
    estimates,
    models,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and list(inspect.signature(member).parameters)[:3] == ["spark", "data_dir", "root"]
}
