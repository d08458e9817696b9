"""Registry of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from atrium.queries import (
    baselines,
    features,
    ingestion,
    locating,
    model_inputs,
    streams,
    wifi,
)

_QUERY_MODULES = (locating, baselines, ingestion, features, model_inputs, wifi, streams)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
