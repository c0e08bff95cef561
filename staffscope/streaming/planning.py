"""Streaming jobs for panel revisions, submitted forecast validation and trend forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.layout import KEY_COLUMNS, LABEL_COLUMNS
from staffscope.operators.forecasting.model import forecast_with_model
from staffscope.operators.forecasting.series import DEFAULT_HORIZON, validate_horizon
from staffscope.operators.forecasting.trend import LINEAR
from staffscope.operators.revisions import get_invalid_revisions, get_latest_revisions
from staffscope.operators.tables import union_by_name
from staffscope.operators.validation import flag_rule_violations
from staffscope.session import in_parallel
from staffscope.sources.stored import Ledger, PresizedTable, UpsertTable
from staffscope.sources.tables import SCHEMAS
from staffscope.streaming.job import NO_CHANGELOG_SETTINGS, FileStreamJob, StatefulJob
from staffscope.streaming.state import CORRECTNESS_CHECK_SETTING, build_streaming_series
from staffscope.workspace import cached


class LatestRevisions(StatefulJob):
    """Maintains the latest valid revision for each panel key.

    Withdrawals are kept as tombstones, so an older revision can't restore a withdrawn key.
    """

    feed_table = "panel_revisions"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.latest = UpsertTable(
            spark, f"{output_dir}/latest", SCHEMAS[self.feed_table], KEY_COLUMNS
        )
        self.quarantine = Ledger(
            spark,
            f"{output_dir}/quarantine",
            f"{SCHEMAS[self.feed_table]}, reason string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return union_by_name(
            [get_latest_revisions(stream_df), get_invalid_revisions(stream_df)]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        in_parallel(
            self.spark,
            lambda: self.latest.upsert(
                batch_df.filter("reason IS NULL").drop("reason"), batch_id
            ),
            lambda: self.quarantine.append(
                batch_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.latest.read().select(
            *KEY_COLUMNS, "revision_id", "withdrawn", "workforce_supply"
        )


class ForecastChecks(FileStreamJob):
    """Publishes submitted forecast rows that pass validation and quarantines the rest with the rules they violate."""

    feed_table = "submitted_forecasts"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.published = Ledger(
            spark, f"{output_dir}/published", SCHEMAS[self.feed_table]
        )
        self.quarantine = Ledger(
            spark,
            f"{output_dir}/quarantine",
            f"{SCHEMAS[self.feed_table]}, broken_rules array<string>",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return flag_rule_violations(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as flagged_df:
            self.published.append(
                flagged_df.filter("size(broken_rules) = 0").drop("broken_rules"),
                batch_id,
            )
            self.quarantine.append(
                flagged_df.filter("size(broken_rules) > 0"), batch_id
            )

    def result(self) -> DataFrame:
        """Count published rows, quarantined rows and rule violations per issue year."""
        return (
            union_by_name([self.published.read(), self.quarantine.read()])
            .groupBy("issue_year")
            .agg(
                F.expr("count_if(broken_rules IS NULL) AS accepted_lines"),
                F.expr("count(broken_rules) AS rejected_lines"),
                F.expr("coalesce(sum(array_size(broken_rules)), 0) AS violations"),
            )
        )


class TrendForecast(StatefulJob):
    """Maintains a linear trend forecast per series. Each batch updates the yearly sums and refits affected series."""

    feed_table = "staffing_panel"
    unused_columns = ("line_no", "population", "demand_indicator")
    state_settings = {**NO_CHANGELOG_SETTINGS, CORRECTNESS_CHECK_SETTING: "false"}

    def __init__(
        self, spark: SparkSession, output_dir: str, horizon: int = DEFAULT_HORIZON
    ) -> None:
        super().__init__(spark, output_dir)
        validate_horizon(horizon)
        self.horizon = horizon
        schema = "region string, profession string, year int, predicted_supply double, lower double, upper double"
        self.forecast = PresizedTable(
            spark, f"{output_dir}/forecast", schema, LABEL_COLUMNS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return build_streaming_series(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.forecast.upsert(
            forecast_with_model(batch_df, LINEAR, horizon=self.horizon), batch_id
        )

    def result(self) -> DataFrame:
        return self.forecast.read()
