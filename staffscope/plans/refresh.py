"""Run the full refresh (prepare, clean, integrate, model and validate) as one Spark application.

Stages pass data through intermediate Parquet files, which are deleted when the run ends. Stages are pipelined: the next
stage is computed while the current one publishes, but only publishes once the current one has finished. Validation reads
each table as soon as it is published and reports its result last. A status file tracks progress. After a failure, a rerun
on the same inputs skips the completed stages, resumes from the last one's published outputs, and overwrites the rest.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import pairwise

from staffscope.errors import InputError
from staffscope.operators.forecasting.series import DEFAULT_HORIZON, validate_horizon
from staffscope.plans import clean, integrate, model, prepare
from staffscope.plans.draft import StagedOutput
from staffscope.plans.gate import FolderGate
from staffscope.session import in_background
from staffscope.sources import files
from staffscope.sources.outputs import OutputFolder
from staffscope.workspace import materialize, scratch

log = logging.getLogger(__name__)

STATUS_FILE = "refresh_status.json"
STAGE_NAMES = ("prepare", "clean", "integrate", "model", "validate")


class RefreshFailed(RuntimeError):
    """Raised when a refresh does not complete successfully. The failure is also recorded in the status file."""


class RefreshStopped(RefreshFailed):
    """Raised when a refresh is stopped early by `stop_after`."""


@dataclass
class RefreshStatus:
    """Progress of a refresh run. `inputs` is a fingerprint of its source files and settings."""

    inputs: str
    state: str = "running"
    finished: list[str] = field(default_factory=list)
    reused: list[str] = field(default_factory=list)
    error: str | None = None

    @classmethod
    def load(cls, out: OutputFolder) -> RefreshStatus | None:
        """Load the folder's status file, or return None if it is missing or only partially written."""
        if not files.exists(out.spark, out.path(STATUS_FILE)):
            return None
        try:
            return cls(**json.loads(files.read_text(out.spark, out.path(STATUS_FILE))))
        except json.JSONDecodeError:
            return None

    def save(self, out: OutputFolder) -> None:
        out.write_note(STATUS_FILE, json.dumps(asdict(self), indent=2))


@dataclass(frozen=True)
class _Stage:
    """A pipeline stage. `compute` takes the upstream stage's staged output, or None if no upstream stage ran in this run."""

    name: str
    compute: Callable[[StagedOutput | None], StagedOutput]
    outputs: Sequence[str] = ()


def refresh(
    sources: prepare.RawSources,
    out: OutputFolder,
    horizon: int = DEFAULT_HORIZON,
    skip_model: bool = False,
    stop_after: str | None = None,
    panel_sql: str | None = None,
) -> RefreshStatus:
    """Rebuild all outputs from the raw sources, raising `RefreshFailed` at the first stage that fails.

    Invalid arguments and missing sources fail before anything is written. With `skip_model`, existing model outputs
    are neither modified nor validated. `stop_after` stops the run after the named stage and marks it as failed, which is
    useful for inspecting outputs or testing a restart. `panel_sql` replaces the standard join, as in `stage_sql_panel`.
    """
    validate_horizon(horizon)
    if stop_after not in (None, *STAGE_NAMES):
        raise InputError(f"There is no stage {stop_after!r} to stop after")
    sources.require_present(out.spark)

    status = RefreshStatus(_fingerprint_inputs(sources, out, horizon, panel_sql))
    validator = FolderGate(out, skip_model)
    with scratch(out.spark), in_background(out.spark) as submit:
        output_folder = out if stop_after else validator.watching(submit)
        stages = _build_stages(
            sources,
            output_folder,
            validator,
            horizon,
            skip_model,
            stop_after,
            panel_sql,
        )
        status.reused = _find_reusable_stages(
            stages, RefreshStatus.load(out), status.inputs, out
        )
        status.finished = list(status.reused)
        pending_stages = stages[len(status.reused) :]
        future = submit(partial(pending_stages[0].compute, None))
        for stage, next_stage in pairwise([*pending_stages, None]):
            status.save(out)
            log.info("Stage %s: started", stage.name)
            try:
                staged_output = future.result()
                if next_stage and stage.name != stop_after:
                    future = submit(partial(next_stage.compute, staged_output))
                staged_output.publish()
            except Exception as error:
                raise _record_failure(
                    RefreshFailed(f"Stage {stage.name} failed: {error}"), status, out
                ) from error
            log.info("Stage %s: finished", stage.name)
            status.finished.append(stage.name)
            if stage.name == stop_after:
                raise _record_failure(
                    RefreshStopped(f"Stopped after stage {stage.name}"), status, out
                )
    status.state = "succeeded"
    status.save(out)
    return status


def _build_stages(
    sources: prepare.RawSources,
    out: OutputFolder,
    validator: FolderGate,
    horizon: int,
    skip_model: bool,
    stop_after: str | None,
    panel_sql: str | None,
) -> list[_Stage]:
    def compute_model_stage(upstream: StagedOutput | None) -> StagedOutput:
        panel = (
            upstream.tables[integrate.PANEL]
            if upstream
            else materialize(out.read(integrate.PANEL))
        )
        return model.stage_models(panel, out, horizon)

    prepare_outputs = (prepare.POPULATION, prepare.WORKFORCE, prepare.DEMAND)
    clean_outputs = (
        *map(clean.cleaned_table, ("population", "workforce", "demand")),
        clean.QUALITY_REPORT,
    )
    stages = [
        _Stage(
            "prepare", lambda _: prepare.draft_prepared(sources, out), prepare_outputs
        ),
        _Stage(
            "clean",
            partial(clean.draft_cleaned, out, hand_over=stop_after != "clean"),
            clean_outputs,
        ),
        _Stage(
            "integrate",
            partial(integrate.draft_panel, out, sql=panel_sql),
            [integrate.PANEL],
        ),
        _Stage("model", compute_model_stage, model.OUTPUT_TABLES),
        _Stage(
            "validate",
            lambda _: StagedOutput(lambda: validator.verdict().require_passed()),
        ),
    ]
    return [stage for stage in stages if not (skip_model and stage.name == "model")]


def _fingerprint_inputs(
    sources: prepare.RawSources, out: OutputFolder, horizon: int, panel_sql: str | None
) -> str:
    """Fingerprint the settings and the source files' paths, sizes and modification times, without opening any file."""
    listing = (
        out.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(sources.paths.values()))
    )
    digest = listing.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
    return f"{sources}, horizon {horizon}, panel SQL {panel_sql!r}, {out.file_format}, files {digest}"


def _find_reusable_stages(
    stages: Sequence[_Stage],
    last_run: RefreshStatus | None,
    fingerprint: str,
    out: OutputFolder,
) -> list[str]:
    """Return the leading stages that an incomplete run on the same inputs finished and whose outputs still exist."""
    if (
        last_run is None
        or last_run.state == "succeeded"
        or last_run.inputs != fingerprint
    ):
        return []
    reusable_names = []
    for stage in stages:
        if (
            stage.name not in last_run.finished
            or not stage.outputs
            or not all(map(out.has, stage.outputs))
        ):
            break
        log.info("Stage %s: kept from the earlier run", stage.name)
        reusable_names.append(stage.name)
    return reusable_names


def _record_failure(
    failure: RefreshFailed, status: RefreshStatus, out: OutputFolder
) -> RefreshFailed:
    status.state, status.error = "failed", str(failure)
    status.save(out)
    return failure
