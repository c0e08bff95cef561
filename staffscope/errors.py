"""Exceptions and checks for job failures caused by invalid input rather than bugs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class InputError(ValueError):
    """Raised when an input is missing, malformed or unusable. The message identifies the input and the cause."""


def missing_columns(columns: Sequence[str], required: Iterable[str]) -> list[str]:
    """Return the required columns missing from `columns`, preserving the order of `required`."""
    return [name for name in required if name not in columns]


def require_columns(
    columns: Sequence[str], required: Iterable[str], label: str
) -> None:
    """Raise an `InputError` listing the missing required columns, if there are any."""
    if missing := missing_columns(columns, required):
        raise InputError(f"{label} lacks the columns: {', '.join(missing)}")
