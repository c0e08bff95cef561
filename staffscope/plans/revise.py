"""Incremental updates between full refreshes: upsert revisions into the stored supply and refit only the affected series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.layout import KEY_COLUMNS, LABEL_COLUMNS
from staffscope.operators.forecasting.selection import auto_forecast
from staffscope.operators.forecasting.series import (
    DEFAULT_HORIZON,
    aggregate_series_points,
)
from staffscope.operators.joins import join_lookup
from staffscope.operators.revisions import (
    get_invalid_revisions,
    get_latest_revisions,
    filter_newer_revisions,
    get_valid_revisions,
)
from staffscope.session import in_parallel
from staffscope.sources.stored import KeyedTable
from staffscope.sources.tables import SCHEMAS
from staffscope.workspace import cached

_SUPPLY_SCHEMA = (
    "year int, region string, profession string, workforce_supply double, "
    "revision_id bigint, issued_at timestamp_ntz, withdrawn boolean, first_stored boolean"
)
_FORECAST_SCHEMA = (
    "region string, profession string, year int, predicted_supply double, lower double, upper double, "
    "selected_model string, holdout_rmse double, holdout_points int, model_warning_count int, "
    "calibration_addon double, calibration_source string, interval_target double, uncertainty_width double, "
    "refitted boolean"
)


class SupplyStore:
    """Stores supply by year, region and profession, along with the revision that set each value.

    Withdrawn keys are kept as tombstones, so a late-arriving, backdated revision cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, f"{folder}/supply", _SUPPLY_SCHEMA, KEY_COLUMNS)
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/invalid_revisions",
            f"{SCHEMAS['panel_revisions']}, reason string",
            ["revision_id"],
        )

    def load(self, panel: DataFrame) -> None:
        """Overwrite the store with the panel's total supply per key and clear the quarantine table."""
        revision_defaults = [
            "bigint(NULL) AS revision_id",
            "CAST(NULL AS timestamp_ntz) AS issued_at",
            "false AS withdrawn",
        ]
        self.table.overwrite(
            aggregate_series_points(panel).selectExpr(
                "*", *revision_defaults, "true AS first_stored"
            )
        )
        if self.quarantine.next_batch():
            self.quarantine.overwrite(self.quarantine.read().limit(0))

    def apply(self, revisions: DataFrame) -> None:
        """Upsert valid revisions and quarantine invalid ones. Idempotent, and unaffected by ordering or duplicates."""
        with cached(get_latest_revisions(revisions)) as latest_revisions:
            changes = filter_newer_revisions(
                latest_revisions, self.table.look_up(latest_revisions)
            ).selectExpr(
                "* EXCEPT (stored)", "stored.first_stored IS TRUE AS first_stored"
            )
            in_parallel(
                self.spark,
                lambda: self.table.upsert(changes),
                lambda: self.quarantine.upsert(
                    get_invalid_revisions(revisions).distinct()
                ),
            )

    def current(self) -> DataFrame:
        """Return the non-withdrawn rows, each marked as 'kept', 'updated' or 'inserted' relative to the last `load`."""
        change_kind = "CASE WHEN revision_id IS NULL THEN 'kept' WHEN first_stored THEN 'updated' ELSE 'inserted' END"
        active_rows = self.table.read().filter("NOT withdrawn")
        return active_rows.selectExpr(
            *KEY_COLUMNS,
            "workforce_supply",
            "revision_id",
            f"{change_kind} AS change_kind",
        )


class ForecastStore:
    """Stores the published forecast, keyed by series so that one can be replaced without rewriting the others."""

    def __init__(
        self, spark: SparkSession, folder: str, horizon: int = DEFAULT_HORIZON
    ) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/forecast", _FORECAST_SCHEMA, LABEL_COLUMNS
        )
        self.horizon = horizon

    def publish(self, supply: DataFrame) -> None:
        """Forecast every series and overwrite the stored forecast."""
        self.table.overwrite(
            auto_forecast(supply, horizon=self.horizon).selectExpr(
                "*", "false AS refitted"
            )
        )

    def update(self, supply: DataFrame, revisions: DataFrame) -> None:
        """Refit each series with a valid revision on the merged `supply`, deleting any that are now too short to forecast."""
        revised_series = (
            get_valid_revisions(revisions).select(*LABEL_COLUMNS).distinct()
        )
        forecast = auto_forecast(
            join_lookup(supply, revised_series, LABEL_COLUMNS), horizon=self.horizon
        )
        self.table.upsert(
            forecast.selectExpr("*", "true AS refitted"), clear=revised_series
        )

    def current(self) -> DataFrame:
        """Return the stored forecast, with `refitted` flagging the series updated since the last `publish`."""
        return self.table.read()
