"""Discovery of job and query entry points by name."""

from __future__ import annotations

import importlib.util
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from paysift import plans, queries

EntryPoint = Callable[..., DataFrame]


def entry_points() -> dict[str, EntryPoint]:
    """Return the public functions in ``plans`` and ``queries`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _iter_entry_point_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(entry_point: EntryPoint) -> str | None:
    """Return the equivalent DuckDB SQL for an entry point, or None if it has no SQL equivalent."""
    module_name = f"{entry_point.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), entry_point.__name__.upper(), None
    )


def _iter_entry_point_modules() -> Iterator[ModuleType]:
    for package in (plans, queries):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if not module.name.endswith("_sql"):
                yield importlib.import_module(module.name)
