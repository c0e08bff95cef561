"""Integration job that builds the analytical panel from cleaned tables, using the standard join or custom SQL."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NullType, StructType

from staffscope.errors import InputError
from staffscope.functions.names import column
from staffscope.layout import KEY_COLUMNS
from staffscope.operators.integration import integrate_panel
from staffscope.operators.tables import sort_rows
from staffscope.plans.clean import cleaned_table
from staffscope.plans.draft import StagedOutput
from staffscope.sources import files
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.sql import read_sql_file, run_sql
from staffscope.workspace import materialize_with_metrics, scratch

log = logging.getLogger(__name__)

PANEL = "panel"
STANDARD_DATASETS = ("workforce", "population", "demand")

_RESULT_ORDER_COLUMN = "_place_in_result"


def integrate_cleaned(out: OutputFolder, sql: str | None = None) -> DataFrame:
    """Build, publish and return the panel from the folder's cleaned datasets. See `draft_panel`."""
    with scratch(out.spark):
        draft_panel(out, sql=sql).publish()
    return out.read(PANEL)


def integrate_by_sql_file(
    cleaned: Mapping[str, DataFrame], sql_path: str, out: OutputFolder
) -> tuple[int, int]:
    """Publish the panel built by a SQL file and return its row and column counts. See `stage_sql_panel`."""
    sql = read_sql_file(out.spark, sql_path)
    with scratch(out.spark):
        return stage_sql_panel(out, cleaned, sql).publish()


def draft_panel(
    out: OutputFolder, cleaned: StagedOutput | None = None, sql: str | None = None
) -> StagedOutput:
    """Stage the panel from the `cleaned` tables, or from the published ones if none are given.

    The standard join requires the `STANDARD_DATASETS`, while `sql` can query all available datasets.
    """

    def load_table(name: str) -> DataFrame:
        return (
            cleaned.tables[cleaned_table(name)]
            if cleaned
            else out.read(cleaned_table(name))
        )

    if sql is None:
        return stage_joined_panel(out, *map(load_table, STANDARD_DATASETS))
    paths = (
        cleaned.tables
        if cleaned
        else files.glob_paths(out.spark, out.path(cleaned_table("*")))
    )
    names = [path.rsplit("/", 1)[-1].removesuffix("_clean") for path in paths]
    return stage_sql_panel(
        out, {name: load_table(name) for name in names if name.isidentifier()}, sql
    )


def stage_joined_panel(
    out: OutputFolder, workforce: DataFrame, population: DataFrame, demand: DataFrame
) -> StagedOutput:
    """Stage the standard panel by joining the three tables. Publishing overwrites the panel, sorted by key."""
    return _stage_panel_output(
        out,
        integrate_panel(workforce, population, demand),
        lambda panel: sort_rows(panel, KEY_COLUMNS),
    )


def stage_sql_panel(
    out: OutputFolder, cleaned: Mapping[str, DataFrame], sql: str
) -> StagedOutput:
    """Stage the panel built by a SQL query, with each dataset exposed as `<name>_clean`.

    The query determines the columns, rows and row order; release checks are left to validation. The result is fully
    materialized before publishing, so a failed query leaves the previous panel intact.
    """
    result = run_sql(
        out.spark, sql, {f"{name}_clean": table for name, table in cleaned.items()}
    )
    if not result.columns or len({name.lower() for name in result.columns}) < len(
        result.columns
    ):
        raise InputError(
            f"The SQL must give columns with distinct names, not {result.columns}"
        )
    indexed = _cast_unsupported_types(result, out.file_format).withColumn(
        _RESULT_ORDER_COLUMN, F.monotonically_increasing_id()
    )
    return _stage_panel_output(
        out, indexed, lambda panel: panel.orderBy(_RESULT_ORDER_COLUMN)
    )


def _stage_panel_output(
    out: OutputFolder, rows: DataFrame, sort_fn: Callable[[DataFrame], DataFrame]
) -> StagedOutput:
    materialized, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    panel = materialized.drop(_RESULT_ORDER_COLUMN)

    def publish() -> tuple[int, int]:
        out.write(PANEL, sort_fn(materialized).drop(_RESULT_ORDER_COLUMN))
        log.info(
            "The panel has %d rows and %d columns", metrics["rows"], len(panel.columns)
        )
        return metrics["rows"], len(panel.columns)

    return StagedOutput(publish, {PANEL: panel})


def _cast_unsupported_types(df: DataFrame, file_format: str) -> DataFrame:
    """Cast NullType columns, which can't be written, to string. For CSV, also serialize nested columns as JSON."""
    nested_types = (ArrayType, MapType, StructType) if file_format == "csv" else ()
    dtypes = {field.name: field.dataType for field in df.schema}
    string_casts = {
        name: column(name).cast("string")
        for name, dtype in dtypes.items()
        if isinstance(dtype, NullType)
    }
    json_casts = {
        name: F.to_json(column(name))
        for name, dtype in dtypes.items()
        if isinstance(dtype, nested_types)
    }
    return df.withColumns(string_casts | json_casts)
