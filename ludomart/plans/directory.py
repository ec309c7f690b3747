"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ludomart.plans import (
    analyses,
    audits,
    ingestion,
    learning,
    merges,
    streams,
    warehouse,
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name, in pipeline order."""
    return {
        name: function
        for module in (
            ingestion,
            merges,
            warehouse,
            audits,
            analyses,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
