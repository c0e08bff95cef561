"""Helpers for column names that contain dots, spaces or quotes, as source file headers often do."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def to_snake_case(name: str) -> str:
    """Convert a header to snake_case by lowercasing it and joining its alphanumeric runs with underscores."""
    return "_".join(re.findall(r"[^\W_]+", name.lower()))
