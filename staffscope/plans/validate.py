"""Release validation: check that the outputs exist, then their required columns, then the row-level rules.

Each table is read once. The pass that counts rule violations also detects malformed CSV.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.errors import InputError, missing_columns
from staffscope.layout import FORECAST_REQUIRED_COLUMNS, PANEL_REQUIRED_COLUMNS
from staffscope.operators.tables import union_by_name
from staffscope.operators.validation import check_forecast, check_panel
from staffscope.session import in_parallel
from staffscope.sources import files
from staffscope.sources.csv_scan import refusing_malformed_csv
from staffscope.sources.outputs import read_any
from staffscope.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The problems that block a release, plus the per-rule results if the row-level rules were evaluated."""

    problems: Sequence[str]
    rules: DataFrame | None = None

    @property
    def passed(self) -> bool:
        return not self.problems

    def logged(self) -> ValidationResult:
        """Log this result and return it."""
        for problem in self.problems:
            log.warning("Validation: %s", problem)
        log.info("Validation %s", "passed" if self.passed else "failed")
        return self

    def require_passed(self) -> None:
        """Raise `InputError` listing the problems, if there are any."""
        if self.problems:
            raise InputError("; ".join(self.problems))


@dataclass(frozen=True)
class TableContract:
    """A table's data contract: its required columns and a function that counts the violations of each rule."""

    required: Sequence[str]
    violations: Callable[[DataFrame], DataFrame]


PANEL_CONTRACT = TableContract(PANEL_REQUIRED_COLUMNS, check_panel)
FORECAST_CONTRACT = TableContract(FORECAST_REQUIRED_COLUMNS, check_forecast)


def check_outputs(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return an error message for each path that is missing or empty."""
    problems = []
    for path in paths:
        if not files.exists(spark, path):
            problems.append(f"{path} is missing")
        elif not files.has_data(spark, path):
            problems.append(f"{path} is an empty file")
    return problems


def validate_release(
    spark: SparkSession,
    panel_path: str,
    forecast_path: str | None,
    also_required: Sequence[str] = (),
) -> ValidationResult:
    """Validate the stored panel and, if given, the forecast. `also_required` paths only need to exist and be non-empty."""
    paths = {PANEL_CONTRACT: panel_path} | (
        {FORECAST_CONTRACT: forecast_path} if forecast_path else {}
    )
    return assess_tables(spark, paths, also_required).logged()


def assess_tables(
    spark: SparkSession,
    paths: Mapping[TableContract, str],
    also_required: Sequence[str] = (),
) -> ValidationResult:
    """Validate each table against its contract. An unreadable table is reported as a problem instead of raising."""
    try:
        with refusing_malformed_csv():
            return _evaluate_rules(spark, paths, also_required)
    except InputError as error:
        return ValidationResult([str(error)])


def _evaluate_rules(
    spark: SparkSession,
    paths: Mapping[TableContract, str],
    also_required: Sequence[str],
) -> ValidationResult:
    if problems := check_outputs(spark, [*paths.values(), *also_required]):
        return ValidationResult(problems)

    read_jobs = [
        partial(read_any, spark, path, check_first=False) for path in paths.values()
    ]
    tables = dict(zip(paths, in_parallel(spark, *read_jobs)))
    for contract, path in paths.items():
        if missing := missing_columns(tables[contract].columns, contract.required):
            problems.append(f"{path} lacks the columns: {', '.join(missing)}")
    if problems:
        return ValidationResult(problems)

    rule_results, metrics = materialize_with_metrics(
        union_by_name(contract.violations(table) for contract, table in tables.items()),
        broken=F.expr(
            "array_join(sort_array(collect_list(IF(passed, NULL, concat(rule, ': ', violations)))), ';')"
        ),
    )
    return ValidationResult(
        [problem for problem in metrics["broken"].split(";") if problem], rule_results
    )
