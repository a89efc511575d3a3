"""Discover plans and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhall.plans import (
    audits,
    counting,
    dashboard,
    estimates,
    files,
    monitoring,
    results,
    serving,
    validation,
)

_PLAN_MODULES = (
    files,
    validation,
    counting,
    serving,
    dashboard,
    results,
    audits,
    monitoring,
    estimates,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name, in pipeline order."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
