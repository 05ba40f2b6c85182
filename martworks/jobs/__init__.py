"""Ready-made jobs.

Each takes a session and the folder that holds the source files, and returns its result as a
DataFrame. A job that stores tables uses the ``warehouse`` that it is given, or else a new one
in the shared scratch folder. Beside each module, one ending in ``_sql`` states the same results
in plain DuckDB SQL, which the tests compare them with.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job: the public functions that the modules of this package define."""
    found = {}
    for listed in pkgutil.iter_modules(__path__, f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(listed.name), inspect.isfunction
        )
        found |= {name: job for name, job in functions if job.__module__ == listed.name}
    return {name: found[name] for name in sorted(found) if not name.startswith("_")}
