"""Streaming ingestion of health authority returns and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.layout import KEY_COLUMNS, STANDARD_RENAMES
from staffscope.operators.cleaning import parse_cells
from staffscope.operators.deliveries import parse_deliveries, get_rejected_lines
from staffscope.operators.headers import canonicalize_headers
from staffscope.operators.joins import join_lookup
from staffscope.operators.tables import union_by_name
from staffscope.session import in_parallel
from staffscope.sources.stored import Ledger, UpsertTable
from staffscope.streaming.job import StatefulJob
from staffscope.workspace import cached


class FirstReturns(StatefulJob):
    """Deduplicates workforce returns by year, region and profession.

    Keeps the row with the lowest line number, regardless of arrival order.
    """

    feed_table = "workforce_returns"
    unused_columns = ("remark",)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        line_schema = "line_no bigint, year int, region string, profession string, workforce_supply double"
        self.first_lines = UpsertTable(
            spark,
            f"{output_dir}/first_lines",
            f"{line_schema}, submission_count bigint",
            KEY_COLUMNS,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_cells(
            canonicalize_headers(stream_df, STANDARD_RENAMES)
        ).filter("year IS NOT NULL")
        return parsed_df.groupBy(*KEY_COLUMNS).agg(
            F.min("line_no").alias("line_no"),
            F.min_by("workforce_supply", "line_no").alias("workforce_supply"),
            F.count("*").alias("submission_count"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.first_lines.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.first_lines.read()


class FileIntake(StatefulJob):
    """Parses CSV files as they land and tracks each path's latest version, whose records replace earlier ones."""

    feed_table = "landed_files"
    _VERSION = ["file_path", "file_id"]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        version_schema = "file_path string, file_id bigint"
        line_schema = f"{version_schema}, line_no bigint"
        counts_schema = (
            f"{version_schema}, accepted_records bigint, rejected_records bigint"
        )
        self.accepted = UpsertTable(
            spark,
            f"{output_dir}/accepted",
            f"{line_schema}, cells array<string>",
            ["file_path"],
        )
        self.quarantine = Ledger(
            spark,
            f"{output_dir}/quarantine",
            f"{line_schema}, raw_text string, reason string",
        )
        self.line_counts = UpsertTable(
            spark, f"{output_dir}/line_counts", counts_schema, ["file_path"]
        )
        self.paths = UpsertTable(
            spark,
            f"{output_dir}/paths",
            f"{version_schema}, version_count bigint",
            ["file_path"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Union the incoming files with one row per path containing its latest version and `version_count`."""
        latest_versions_df = stream_df.groupBy("file_path").agg(
            F.max("file_id").alias("file_id"), F.count("*").alias("version_count")
        )
        return union_by_name(
            [stream_df.select("file_path", "file_id", "body"), latest_versions_df]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.filter("version_count IS NULL").drop("version_count")
        paths_df = batch_df.filter("version_count IS NOT NULL").drop("body")
        new_versions_df = paths_df.join(
            files_df.select(*self._VERSION), self._VERSION, "left_semi"
        ).select(*self._VERSION)
        with cached(parse_deliveries(files_df)) as lines_df:
            latest_lines_df = join_lookup(
                lines_df, new_versions_df, self._VERSION, "left_semi"
            )
            accepted_df = latest_lines_df.filter("accepted").drop(
                "accepted", "raw_text"
            )
            self.quarantine.append(get_rejected_lines(lines_df), batch_id)
            in_parallel(
                self.spark,
                lambda: self.accepted.upsert(
                    accepted_df, batch_id, clear=new_versions_df
                ),
                lambda: self.line_counts.upsert(
                    self._counted(latest_lines_df), batch_id
                ),
            )
        self.paths.upsert(paths_df, batch_id)

    def _counted(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.groupBy(*self._VERSION).agg(
            F.expr("count_if(accepted) AS accepted_records"),
            F.expr("count_if(NOT accepted) AS rejected_records"),
        )

    def records(self) -> DataFrame:
        """Return the accepted records from the latest version of each path."""
        return self.accepted.read()

    def result(self) -> DataFrame:
        summary_df = self.paths.read().join(
            self.line_counts.read(), self._VERSION, "left"
        )
        return summary_df.fillna(0, ["accepted_records", "rejected_records"])
