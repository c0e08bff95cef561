"""Queries over the raw public sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators import preparation, source_audit
from staffscope.operators.tables import union_by_name
from staffscope.plans import prepare
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.tables import read_allow_list, read_table
from staffscope.workspace import materialize, scratch


def _load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.prepare_population(
        read_table(spark, data_dir, "demographics"), read_allow_list(spark, data_dir)
    )


def _read_raw_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("demographics", "practitioner_snapshot", "case_reports")
    ]


def prepare_population(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly population per allow-listed authority, filtered from a table that mixes region levels and genders."""
    return prepare.publish_population(
        OutputFolder.at(spark, output), _load_population(spark, data_dir)
    )


def prepare_workforce(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly practitioner estimates, scaling the base-year headcount by each authority's population."""
    with scratch(spark):
        workforce = preparation.prepare_workforce(
            read_table(spark, data_dir, "practitioner_snapshot"),
            materialize(_load_population(spark, data_dir)),
            read_allow_list(spark, data_dir),
        )
        return prepare.publish_workforce(OutputFolder.at(spark, output), workforce)


def prepare_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the demand index, defined as the number of case reports per year and authority."""
    demand = preparation.prepare_demand(
        read_table(spark, data_dir, "case_reports"), read_allow_list(spark, data_dir)
    )
    return prepare.publish_demand(OutputFolder.at(spark, output), demand)


def prepare_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all three prepared tables, and return the row count, authority count and total per table and year."""
    output_folder = OutputFolder.at(spark, output)
    prepare.prepare_sources(
        prepare.RawSources.in_folder(spark, data_dir), output_folder
    )
    prepared_df = union_by_name(
        output_folder.read(table).selectExpr(
            f"'{dataset}' AS dataset",
            "year",
            "health_authority",
            f"double({measure}) AS value",
        )
        for dataset, table, measure in [
            ("population", prepare.POPULATION, "population_total"),
            ("workforce", prepare.WORKFORCE, "count"),
            ("demand", prepare.DEMAND, "demand_index"),
        ]
    )
    return prepared_df.groupBy("dataset", "year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("health_authority").alias("authority_count"),
        F.sum("value").alias("total"),
    )


def base_year_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base-year practitioner-to-population ratios used for the workforce estimates."""
    snapshot = read_table(spark, data_dir, "practitioner_snapshot")
    headcounts = preparation.aggregate_practitioner_headcounts(
        snapshot, read_allow_list(spark, data_dir)
    )
    return preparation.compute_base_year_ratios(
        headcounts, _load_population(spark, data_dir)
    )


def practitioner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up practitioners, population, services and payments by service area, by authority and overall."""
    snapshot = read_table(spark, data_dir, "practitioner_snapshot")
    return preparation.rollup_practitioners(snapshot, read_allow_list(spark, data_dir))


def region_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw authority label is normalized, to find labels that the allow-list wrongly filters out."""
    return source_audit.audit_authority_labels(
        *_read_raw_sources(spark, data_dir), read_allow_list(spark, data_dir)
    )


def source_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by outcome: kept, or dropped due to aggregation level, unlisted authority or invalid date."""
    return source_audit.reconcile_row_counts(
        *_read_raw_sources(spark, data_dir), read_allow_list(spark, data_dir)
    )
