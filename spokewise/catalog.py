"""Discovery of jobs, queries and their parameters for the CLI."""

from __future__ import annotations

import dataclasses
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import timedelta
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from spokewise import plans, streaming
from spokewise.errors import InputError

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Find public ``plans`` and ``streaming`` functions requiring only ``spark`` and ``data_dir``."""
    modules = (
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if not name.startswith("_")
        and _is_plan(value)
        and value.__module__ == module.__name__
    }


def get_description(plan: Plan) -> str:
    return inspect.getdoc(plan).replace("``", "")


def get_default_settings(plan: Plan) -> dict[str, Any]:
    """Return the plan's parameter defaults, flattening policy dataclasses into dotted keys."""
    settings = {}
    for name, value in build_arguments(plan).items():
        if dataclasses.is_dataclass(value):
            settings |= {
                f"{name}.{field}": default for field, default in vars(value).items()
            }
        else:
            settings[name] = value
    return settings


def build_arguments(plan: Plan, overrides: Sequence[str] = ()) -> dict[str, Any]:
    """Return the plan's default arguments with 'NAME=VALUE' overrides applied."""
    parameters = inspect.signature(plan).parameters.values()
    values = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    for override in overrides:
        path, _, raw_value = override.partition("=")
        values = _apply_override(values, path.split("."), raw_value)
    return values


def _is_plan(value: object) -> bool:
    if not inspect.isfunction(value):
        return False
    parameters = inspect.signature(value).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def _apply_override(
    values: dict[str, Any], path: Sequence[str], raw_value: str
) -> dict[str, Any]:
    name, *subpath = path
    if name not in values:
        raise InputError(
            f"cannot set '{name}'; there are: {', '.join(values) or 'no parameters'}"
        )
    current = values[name]
    if dataclasses.is_dataclass(current):
        updated = dataclasses.replace(
            current, **_apply_override(vars(current), subpath or [""], raw_value)
        )
    elif subpath:
        raise InputError(f"'{name}' has no fields")
    else:
        updated = _parse_value(raw_value, like=current)
    return values | {name: updated}


def _parse_value(raw_value: str, like: Any) -> Any:
    """Parse an override as a string, a duration in seconds or JSON, based on the type of ``like``."""
    if like is None or isinstance(like, str):
        return raw_value
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        raise InputError(f"'{raw_value}' is no number or JSON list") from None
    return timedelta(seconds=value) if isinstance(like, timedelta) else value
