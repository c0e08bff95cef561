"""Serve a dashboard from a published panel and forecast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staffscope.errors import InputError, require_columns
from staffscope.layout import KEY_COLUMNS, PANEL_REQUIRED_COLUMNS
from staffscope.operators import dashboard
from staffscope.operators.cleaning import number_column, parse_numbers
from staffscope.operators.dashboard import Selection
from staffscope.operators.forecasting.series import prepare_model_input
from staffscope.operators.submissions import get_latest_issue
from staffscope.operators.tables import drop_null_rows
from staffscope.plans.export import export_selection
from staffscope.session import in_parallel
from staffscope.sources import files
from staffscope.sources.outputs import OutputFolder, read_any
from staffscope.workspace import materialize

HEADLINES = "dashboard/headlines"
SECTIONS = "dashboard/sections"

_FORECAST_BAND_COLUMNS = ("predicted_supply", "lower", "upper")


@dataclass(frozen=True)
class Page:
    """Data for one view: `sections` from `build_page_sections`, one row of `headlines` KPIs, and the `export` rows."""

    sections: DataFrame
    headlines: DataFrame
    export: DataFrame


@dataclass(frozen=True)
class Dashboard:
    """A panel and the forecast `band` of each series, reusable across any number of pages."""

    panel: DataFrame
    band: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, panel_path: str, forecast_path: str
    ) -> Dashboard:
        """Read both tables from Parquet or CSV. Fails with an error naming any missing table or required column.

        The forecast is either model output or planner submissions with an `issue_year`, of which the latest are used.
        """
        inputs = {"panel": panel_path, "forecast": forecast_path}
        if missing := [
            f"the {name} ({path})"
            for name, path in inputs.items()
            if not files.exists(spark, path)
        ]:
            raise InputError(
                f"The dashboard can't open without {' and '.join(missing)}; run a refresh first"
            )
        panel = read_any(spark, panel_path)
        forecast = read_any(spark, forecast_path)
        require_columns(panel.columns, PANEL_REQUIRED_COLUMNS, "The panel")
        require_columns(
            forecast.columns, [*KEY_COLUMNS, *_FORECAST_BAND_COLUMNS], "The forecast"
        )
        if "issue_year" in forecast.columns:
            require_columns(forecast.columns, ["line_no"], "The submitted forecast")
            band = get_latest_issue(parse_numbers(forecast))
        else:
            numeric_cols = [
                number_column(forecast, name).alias(name)
                for name in _FORECAST_BAND_COLUMNS
            ]
            band = drop_null_rows(parse_numbers(forecast), KEY_COLUMNS).select(
                *KEY_COLUMNS, *numeric_cols
            )
        return cls(prepare_model_input(panel), materialize(band))

    def publish(
        self,
        out: OutputFolder,
        selection: Selection,
        region: str | None = None,
        profession: str | None = None,
    ) -> Page:
        """Overwrite and return the page for a filter selection and the series chosen by `resolve_series_selection`."""

        def write_sections() -> DataFrame:
            series = dashboard.resolve_series_selection(
                self.panel, self.band, region, profession
            )
            return out.write(
                SECTIONS,
                dashboard.build_page_sections(self.panel, self.band, selection, series),
            )

        def write_headlines() -> DataFrame:
            return out.write(
                HEADLINES,
                dashboard.compute_panel_kpis(
                    dashboard.filter_panel(self.panel, selection)
                ),
            )

        return Page(
            *in_parallel(
                out.spark,
                write_sections,
                write_headlines,
                lambda: export_selection(self.panel, selection, out),
            )
        )
