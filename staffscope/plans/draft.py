"""Staged results of a pipeline stage that have not been published yet."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class StagedOutput:
    """`publish` writes the stage's outputs. `tables` holds the intermediate Parquet tables read by the next stage."""

    publish: Callable[[], object]
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
