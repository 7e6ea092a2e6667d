"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.queries import (
    audits,
    cleaning,
    customers,
    estimates,
    files,
    incremental,
    jobs,
    products,
    quality,
    reconciliation,
    sales,
    steps,
    streams,
    summaries,
)

_MODULES = (
    summaries,
    cleaning,
    files,
    jobs,
    incremental,
    streams,
    reconciliation,
    quality,
    audits,
    sales,
    products,
    customers,
    estimates,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_for(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(all_queries()[name]), f"{name.upper()}_SQL", None)
