"""Job registry for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logweir.plans import (
    dashboard,
    ingest,
    learning,
    live,
    maintenance,
    processing,
    quality,
    search,
    security,
    traffic,
)

MODULES = (
    ingest,
    processing,
    live,
    dashboard,
    search,
    quality,
    maintenance,
    security,
    traffic,
    learning,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name, in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
