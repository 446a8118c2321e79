"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dealflow.jobs import (
    analysis,
    archive,
    companies,
    deals,
    flows,
    handouts,
    masking,
    pivots,
    quality,
    reconciliation,
    reports,
    steps,
)
from dealflow.learning import jobs as learning
from dealflow.streaming import jobs as streaming

_BATCH = (
    analysis,
    archive,
    companies,
    deals,
    flows,
    handouts,
    masking,
    pivots,
    quality,
    reconciliation,
    reports,
    steps,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (*_BATCH, streaming, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
