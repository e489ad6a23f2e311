"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickpath import streaming
from clickpath.plans import (
    commerce,
    graphs,
    journeys,
    learning,
    models,
    quality,
    sketches,
    traffic,
    upkeep,
)

JOB_MODULES = [
    models,
    upkeep,
    quality,
    journeys,
    traffic,
    commerce,
    graphs,
    sketches,
    learning,
    streaming,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
