"""Override a job's settings from plain data, such as a JSON file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import fields, is_dataclass, replace
from typing import Any, TypeVar

Settings = TypeVar("Settings")


def apply_overrides(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    """Return a copy of `settings` with the given fields overridden. Nested settings take a nested mapping."""
    field_names = [field.name for field in fields(settings)]
    if unknown_fields := sorted(set(overrides) - set(field_names)):
        raise ValueError(
            f"{type(settings).__name__} has no {', '.join(unknown_fields)}; it has {', '.join(field_names)}."
        )
    return replace(
        settings,
        **{
            name: _override_value(getattr(settings, name), value)
            for name, value in overrides.items()
        },
    )


def _override_value(current: Any, override: Any) -> Any:
    return (
        apply_overrides(current, override)
        if is_dataclass(current)
        else _lists_to_tuples(override)
    )


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
