"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from ledgerflow.queries import (
    exports,
    landing,
    matching,
    models,
    quality,
    reports,
    streams,
    tables,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        landing,
        exports,
        tables,
        reports,
        quality,
        matching,
        streams,
        models,
    )
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
