"""Validate a run's output folder for release, either after the run or concurrently with it."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import replace
from functools import partial

from staffscope.plans import clean, integrate, model
from staffscope.plans.validate import (
    FORECAST_CONTRACT,
    PANEL_CONTRACT,
    TableContract,
    ValidationResult,
    assess_tables,
    check_outputs,
)
from staffscope.sources.outputs import OutputFolder


class FolderGate:
    """Validates a folder's panel and forecast and checks that its reports exist. `skip_model` skips model outputs."""

    def __init__(self, out: OutputFolder, skip_model: bool = False):
        self._out = out
        self._standards = {integrate.PANEL: PANEL_CONTRACT}
        self._reports = [out.path(clean.QUALITY_REPORT)]
        self._early: dict[TableContract, Future[ValidationResult]] = {}
        if not skip_model:
            self._standards[model.FORECAST] = FORECAST_CONTRACT
            self._reports.append(out.path(model.PREDICTIONS))

    def watching(
        self,
        submit: Callable[[Callable[[], ValidationResult]], Future[ValidationResult]],
    ) -> OutputFolder:
        """Return a copy of the folder that validates tables asynchronously via `submit` as they are published."""

        def submit_validation(name: str) -> None:
            if contract := self._standards.get(name):
                self._early[contract] = submit(
                    partial(
                        assess_tables, self._out.spark, {contract: self._out.path(name)}
                    )
                )

        return replace(self._out, on_published=submit_validation)

    def verdict(self) -> ValidationResult:
        """Validate unchecked outputs, such as tables from an earlier run, and merge in the asynchronous results."""
        spark, path = self._out.spark, self._out.path
        unchecked = {
            contract: path(name)
            for name, contract in self._standards.items()
            if contract not in self._early
        }
        sync_result = (
            assess_tables(spark, unchecked, self._reports)
            if unchecked
            else ValidationResult(check_outputs(spark, self._reports))
        )
        if not self._early:
            return sync_result.logged()
        results = [sync_result, *(future.result() for future in self._early.values())]
        return ValidationResult(
            [problem for result in results for problem in result.problems]
        ).logged()
