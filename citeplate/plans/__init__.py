"""Predefined plans that expose every job and analysis as a function of ``(spark, sf_dir)``.

``sf_dir`` is a data directory containing the tables in ``schemas.TABLE_SCHEMAS``. A plan that runs a job
writes the job's outputs to a scratch path and returns its main result.

If its result can be expressed in SQL, a plan ``name`` has a matching ``NAME_SQL``: a simple DuckDB
reference query, not designed to scale, that the tests compare the plan against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if _is_plan(name, plan)
    }


def _is_plan(name: str, value: object) -> bool:
    is_public_function = inspect.isfunction(value) and not name.startswith("_")
    return is_public_function and list(inspect.signature(value).parameters) == [
        "spark",
        "sf_dir",
    ]
