"""Tests for output validation during and after a pipeline run. All data is synthetic."""

from pathlib import Path

import pytest

from staffscope.errors import InputError
from staffscope.layout import FORECAST_REQUIRED_COLUMNS
from staffscope.plans import clean, integrate, model
from staffscope.plans.gate import FolderGate
from staffscope.session import in_background
from staffscope.sources.outputs import OutputFolder
from tests.support import bytes_read

PANEL_SCHEMA = "year int, region string, profession string, workforce_supply double"
FORECAST_ROW = dict(
    zip(
        FORECAST_REQUIRED_COLUMNS,
        "North Nurses 2030 5 5 5 linear 0 0 holdout 0.95 0".split(),
    )
)


@pytest.fixture(params=["csv", "parquet"])
def out(spark, tmp_path, request):
    folder = OutputFolder(spark, str(tmp_path), request.param)
    folder.write_note(clean.QUALITY_REPORT, "{}")
    return folder


def publish_panel(out, supply):
    out.write(
        integrate.PANEL,
        out.spark.createDataFrame(
            [(2020, "North", "Nurses", supply)], PANEL_SCHEMA
        ).coalesce(1),
    )


def publish_models(out, **overrides):
    out.write(
        model.FORECAST,
        out.spark.createDataFrame([FORECAST_ROW | overrides]).coalesce(1),
    )
    out.write_note(model.PREDICTIONS, "year")


def test_tables_validated_on_write_are_not_reread(spark, out):
    validator = FolderGate(out)
    with in_background(spark) as submit:
        publish_panel(validator.watching(submit), -1.0)
        publish_models(validator.watching(submit), interval_target="95")
    with bytes_read(spark) as get_bytes_read:
        result = validator.verdict()
    assert get_bytes_read() == 0
    assert result.problems == FolderGate(out).verdict().problems
    with pytest.raises(
        InputError, match="^panel_negative_supply: 1; target_out_of_range: 1$"
    ):
        result.require_passed()


def test_validates_table_from_previous_run(spark, out):
    publish_panel(out, -1.0)
    validator = FolderGate(out)
    with in_background(spark) as submit:
        publish_models(validator.watching(submit))
        assert validator.verdict().problems == ["panel_negative_supply: 1"]


def test_reports_missing_model_outputs_unless_skipped(spark, out):
    for skip_model, missing_outputs in (
        (True, []),
        (False, [model.FORECAST, model.PREDICTIONS]),
    ):
        validator = FolderGate(out, skip_model)
        with in_background(spark) as submit:
            publish_panel(validator.watching(submit), 1.0)
            assert validator.verdict().problems == [
                f"{Path(out.root, name)} is missing" for name in missing_outputs
            ]
