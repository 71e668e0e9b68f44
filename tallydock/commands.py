"""Discovery of jobs and reports that can be run by name.

A command is a public function in the packages below that returns a DataFrame and requires only ``spark``
and one directory, ``data_dir`` or ``out_dir``. New commands are discovered without explicit registration.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from tallydock import jobs, models, plans, streaming

Command = Callable[..., DataFrame]


@cache
def commands() -> dict[str, Command]:
    """Return all commands, keyed by name."""
    registry = {}
    for package in (jobs, streaming, plans, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_commands(importlib.import_module(module_info.name))
    return registry


def discover_commands(module: ModuleType) -> dict[str, Command]:
    """Return the commands defined in ``module``, keyed by name."""
    functions = (
        member for member in vars(module).values() if inspect.isfunction(member)
    )
    return {
        func.__name__: func
        for func in functions
        if func.__module__ == module.__name__ and _is_command(func)
    }


def _is_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required in (["spark", "data_dir"], ["spark", "out_dir"])
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
