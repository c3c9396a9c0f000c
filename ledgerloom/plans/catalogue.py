"""Plan discovery by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import plans

Plan = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = ("catalogue", "defaults")


def discover_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    plans_by_name = {}
    for _, module_name, _ in iter_modules(plans.__path__):
        if module_name in _SUPPORT_MODULES or module_name.endswith("_sql"):
            continue
        module = import_module(f"{plans.__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_plan_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_plan_signature
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                plans_by_name[name] = function
    return plans_by_name
