"""Automatic discovery of built-in queries and commands, so new ones need no registration."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallymill import plans

Query = Callable[[SparkSession, str], DataFrame]


def list_public_functions(module: ModuleType) -> list[Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    ]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each plan package's ``queries`` module, keyed by name."""
    package_names = (
        module_info.name
        for module_info in iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = (
        import_module(f"{package_name}.queries") for package_name in package_names
    )
    return {
        query.__name__: query
        for module in modules
        for query in list_public_functions(module)
    }
