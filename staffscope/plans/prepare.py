"""Preparation job that builds long-format population, workforce and demand tables from three raw public sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffscope.errors import InputError, require_columns
from staffscope.operators import preparation
from staffscope.operators.cleaning import number_column, period_column
from staffscope.operators.headers import apply_column_map, normalize_headers
from staffscope.operators.tables import sort_rows
from staffscope.plans.draft import StagedOutput
from staffscope.session import in_parallel
from staffscope.sources import files
from staffscope.sources.csv_scan import refusing_malformed_csv
from staffscope.sources.outputs import OutputFolder, read_any
from staffscope.sources.tables import table_path
from staffscope.workspace import materialize, scratch

POPULATION = "prepared/population"
WORKFORCE = "prepared/workforce"
DEMAND = "prepared/demand"

# Required columns and their types for each source.
SOURCE_SCHEMAS = {
    "demographics": {
        "year": "int",
        "region_type": "string",
        "region_name": "string",
        "gender": "string",
        "total": "double",
    },
    "practitioner_snapshot": dict.fromkeys(("ha", *preparation.PROFESSIONS), "string"),
    "case_reports": {"ha": "string", "reported_date": "string"},
    "authorities": {"authority_name": "string"},
}


@dataclass(frozen=True)
class RawSources:
    """Paths and read options for the Parquet or CSV sources in `SOURCE_SCHEMAS`.

    Headers are normalized to snake case; `column_maps` holds additional renames by source name. `multiline` allows
    quoted CSV fields to span lines.
    """

    paths: Mapping[str, str]
    column_maps: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    base_year: int = preparation.BASE_YEAR
    date_format: str | None = None
    multiline: bool = False

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, **options) -> RawSources:
        """Locate the sources in a data folder, each stored as `<name>.parquet` or `<name>.csv`."""

        def resolve_path(name: str) -> str:
            csv_path = f"{folder}/{name}.csv"
            return (
                csv_path if files.exists(spark, csv_path) else table_path(folder, name)
            )

        return cls({name: resolve_path(name) for name in SOURCE_SCHEMAS}, **options)

    def require_present(self, spark: SparkSession) -> None:
        """Raise an `InputError` listing the missing sources, if there are any."""
        if missing := [
            f"{name} ({path})"
            for name, path in self.paths.items()
            if not files.exists(spark, path)
        ]:
            raise InputError(f"Missing sources: {', '.join(missing)}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read one source and cast it to its schema. Fails if a required column is missing."""
        raw = read_any(spark, self.paths[name], self.multiline, check_first=False)
        renamed = apply_column_map(
            normalize_headers(raw), self.column_maps.get(name, {})
        )
        require_columns(renamed.columns, SOURCE_SCHEMAS[name], f"The source {name}")
        parsers = {
            "int": period_column,
            "double": number_column,
            "string": lambda df, col_name: df[col_name].cast("string"),
        }
        return renamed.select(
            *[
                parsers[dtype](renamed, column).alias(column)
                for column, dtype in SOURCE_SCHEMAS[name].items()
            ]
        )


def _sort_for_publishing(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by key, so rows with the same key are written to the same file.

    Ties are ordered by raw spelling, which determines the row that cleaning keeps when it deduplicates.
    """
    return (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, "spelling")
        .drop("spelling")
    )


def publish_population(out: OutputFolder, population: DataFrame) -> DataFrame:
    """Write the population table."""
    return out.write(
        POPULATION, _sort_for_publishing(population, "year", "health_authority")
    )


def publish_workforce(out: OutputFolder, workforce: DataFrame) -> DataFrame:
    """Write the workforce table."""
    return out.write(
        WORKFORCE,
        _sort_for_publishing(workforce, "year", "health_authority", "profession_name"),
    )


def publish_demand(out: OutputFolder, demand: DataFrame) -> DataFrame:
    """Write the demand table."""
    return out.write(DEMAND, sort_rows(demand, ["year", "health_authority"]))


def prepare_sources(sources: RawSources, out: OutputFolder) -> None:
    """Write all three prepared tables. Nothing is written if a source is missing or no base population is usable."""
    with scratch(out.spark):
        draft_prepared(sources, out).publish()


@refusing_malformed_csv()
def draft_prepared(sources: RawSources, out: OutputFolder) -> StagedOutput:
    """Stage the prepared tables. In the staged tables, `spelling` gives the published row order within each key."""
    spark = out.spark
    sources.require_present(spark)
    demographics, snapshot, case_reports, authorities = in_parallel(
        spark, *[partial(sources.read, spark, name) for name in SOURCE_SCHEMAS]
    )

    def prepare_population_and_workforce() -> tuple[DataFrame, DataFrame]:
        population_df = materialize(
            preparation.prepare_population(demographics, authorities)
        )
        workforce_df = preparation.prepare_workforce(
            snapshot, population_df, authorities, sources.base_year
        )
        return population_df, materialize(workforce_df)

    (population, workforce), demand = in_parallel(
        spark,
        prepare_population_and_workforce,
        lambda: materialize(
            preparation.prepare_demand(case_reports, authorities, sources.date_format)
        ),
    )
    write_tasks = [
        partial(publish_population, out, population),
        partial(publish_workforce, out, workforce),
        partial(publish_demand, out, demand),
    ]
    tables = {
        POPULATION: population,
        WORKFORCE: workforce,
        DEMAND: demand.selectExpr("*", "0 AS spelling"),
    }
    return StagedOutput(partial(in_parallel, spark, *write_tasks), tables)
