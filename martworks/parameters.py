"""Parsing of command-line job parameters based on the job's type hints."""

from __future__ import annotations

import json
import types
import typing
from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta
from typing import Any

from martworks.tables.warehouse import Warehouse

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def named_value(text: str) -> tuple[str, str]:
    """Split ``NAME=VALUE``."""
    name, value = text.split("=", 1)
    return name, value


def parse_arguments(
    job: Callable, raw_args: Mapping[str, str], warehouse: Warehouse
) -> dict:
    """Parse the job's keyword arguments, adding ``warehouse`` if the job accepts it.

    Dates and timestamps use ISO 8601, and durations look like ``36h``. Numbers, booleans, lists
    and mappings are parsed as JSON.
    """
    type_hints = typing.get_type_hints(job)
    choices = sorted(type_hints.keys() - {"spark", "data_dir", "warehouse", "return"})
    if unknown := raw_args.keys() - choices:
        raise ValueError(f"{job.__name__} has no {min(unknown)!r}; it takes {choices}")
    arguments = {
        name: _parse_value(text, type_hints[name]) for name, text in raw_args.items()
    }
    return arguments | ({"warehouse": warehouse} if "warehouse" in type_hints else {})


def _parse_value(text: str, type_hint: Any) -> Any:
    if isinstance(type_hint, types.UnionType):
        type_hint = typing.get_args(type_hint)[0]
    if type_hint is str:
        return text
    if type_hint in (date, datetime):
        return type_hint.fromisoformat(text)
    if type_hint is not timedelta:
        return json.loads(text)
    if text[-1:] not in DURATION_UNITS:
        raise ValueError(
            f"the duration {text!r} has to end in one of {', '.join(DURATION_UNITS)}"
        )
    return timedelta(**{DURATION_UNITS[text[-1]]: float(text[:-1])})
