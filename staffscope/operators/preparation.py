"""Transform the three raw public sources into long-format population, workforce and demand tables.

Each source is pre-aggregated by its raw authority name. Label normalization and the allow-list join then run
once per spelling instead of once per row, and an authority that dominates a source can't skew the join.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.functions.dates import event_date, event_year
from staffscope.functions.numbers import to_number_or_zero, ratio, round_estimate
from staffscope.functions.text import normalize_label
from staffscope.operators.joins import filter_by_allow_list, join_lookup
from staffscope.operators.tables import (
    count_events,
    evaluate_once,
    filter_equals,
    sum_measures,
    unpivot_long,
)
from staffscope.workspace import materialize_with_metrics

AllowList = DataFrame | Collection[str]

# Population year used as the denominator for the practitioner snapshot's per-capita ratios.
BASE_YEAR = 2011

# Filters that select the total-population rows of the demographics table at each geographic level.
AUTHORITY_TOTALS_FILTER = {"region_type": "Health Authority", "gender": "Total"}
SERVICE_AREA_TOTALS_FILTER = {"region_type": "Service Area", "gender": "Total"}

# Maps the snapshot's headcount columns to their published profession names.
PROFESSIONS = {
    "gp_doctors": "General Practitioners",
    "spec_doctors": "Medical Specialists",
    "supp_doctors": "Other Practitioners",
}

UNKNOWN_AREA = "Unknown"


def filter_allowed_authorities(
    df: DataFrame, label_col: str, authorities: AllowList
) -> DataFrame:
    """Normalize `label_col` into `health_authority` and keep the rows where it is on the allow-list."""
    normalized_df = evaluate_once(
        df, {"health_authority": normalize_label(F.col(label_col))}
    )
    return filter_by_allow_list(normalized_df, "health_authority", authorities)


def prepare_population(demographics: DataFrame, authorities: AllowList) -> DataFrame:
    """Sum population per year and authority. Name variants remain separate rows, identified by `spelling`."""
    totals_df = sum_measures(
        filter_equals(demographics, AUTHORITY_TOTALS_FILTER),
        ["year", "region_name"],
        {"population_total": F.col("total")},
    )
    return filter_allowed_authorities(totals_df, "region_name", authorities).selectExpr(
        "year", "health_authority", "population_total", "region_name AS spelling"
    )


def prepare_service_area_population(demographics: DataFrame) -> DataFrame:
    """Return service area `population` per `region` and `year`, using the max finite total to avoid double counting."""
    areas_df = filter_equals(demographics, SERVICE_AREA_TOTALS_FILTER).filter(
        "year IS NOT NULL AND region_name IS NOT NULL AND abs(total) < double('inf')"
    )
    return areas_df.groupBy(F.col("region_name").alias("region"), "year").agg(
        F.max("total").alias("population")
    )


def aggregate_practitioner_headcounts(
    snapshot: DataFrame,
    authorities: AllowList,
    professions: Mapping[str, str] = PROFESSIONS,
) -> DataFrame:
    """Sum `headcount` over local areas per authority and profession. Non-numeric values count as 0."""
    by_spelling_df = sum_measures(
        snapshot, ["ha"], {name: to_number_or_zero(F.col(name)) for name in professions}
    )
    by_authority_df = sum_measures(
        filter_allowed_authorities(by_spelling_df, "ha", authorities),
        ["health_authority"],
        {name: F.col(name) for name in professions},
    )
    return unpivot_long(
        by_authority_df,
        ["health_authority"],
        professions,
        "profession_name",
        "headcount",
    )


def compute_base_year_ratios(
    headcounts: DataFrame, population: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute practitioners per capita in the base year. Raises `InputError` if no ratio can be computed.

    Authorities with a missing or zero base population are excluded. If an authority has several spellings, the
    one that sorts last is used.
    """
    base_population_df = (
        filter_equals(population, {"year": base_year})
        .groupBy("health_authority")
        .agg(F.max_by("population_total", "spelling").alias("base_population"))
        .filter("base_population != 0")
    )
    ratios, metrics = materialize_with_metrics(
        join_lookup(headcounts, base_population_df, ["health_authority"]).selectExpr(
            "*", "headcount / base_population AS ratio"
        ),
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        raise InputError(
            f"No authority has both a practitioner count and a usable {base_year} population"
        )
    return ratios


def scale_by_ratios(population: DataFrame, ratios: DataFrame) -> DataFrame:
    """Estimate each profession's yearly `count`, assuming a constant number of practitioners per capita."""
    estimate = round_estimate(F.expr("population_total * headcount / base_population"))
    return join_lookup(population, ratios, ["health_authority"]).select(
        "health_authority",
        "profession_name",
        "year",
        estimate.alias("count"),
        "spelling",
    )


def prepare_workforce(
    snapshot: DataFrame,
    population: DataFrame,
    authorities: AllowList,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Extrapolate a single-year headcount to every year in `population`, the output of `prepare_population`."""
    ratios = compute_base_year_ratios(
        aggregate_practitioner_headcounts(snapshot, authorities), population, base_year
    )
    return scale_by_ratios(population, ratios)


def parse_case_reports(case_reports: DataFrame) -> DataFrame:
    """Add `reported_on` and a normalized `health_authority`, dropping reports with no valid date or no authority."""
    parse_exprs = {
        "reported_on": event_date(F.col("reported_date")),
        "health_authority": normalize_label(F.col("ha")),
    }
    return evaluate_once(case_reports, parse_exprs).filter(
        "ha IS NOT NULL AND reported_on IS NOT NULL"
    )


def count_reports(
    case_reports: DataFrame, authorities: AllowList, period_col: str, count_col: str
) -> DataFrame:
    """Count reports per `period_col` and allow-listed authority. Redelivered reports are not deduplicated."""
    by_spelling_df = count_events(case_reports, [period_col, "ha"], count_col)
    return (
        filter_allowed_authorities(by_spelling_df, "ha", authorities)
        .groupBy(period_col, "health_authority")
        .agg(F.sum(count_col).alias(count_col))
    )


def prepare_demand(
    case_reports: DataFrame, authorities: AllowList, date_format: str | None = None
) -> DataFrame:
    """Count case reports per year and authority as `demand_index`. Reports without a valid date are excluded."""
    with_year_df = evaluate_once(
        case_reports, {"year": event_year(F.col("reported_date"), date_format)}
    )
    return count_reports(with_year_df, authorities, "year", "demand_index")


def rollup_practitioners(snapshot: DataFrame, authorities: AllowList) -> DataFrame:
    """Roll up the snapshot to service area, authority and grand totals, with practitioners per 100,000 residents."""
    measure_exprs = {
        name: to_number_or_zero(F.col(name))
        for name in (*PROFESSIONS, "population", "services", "payments")
    }
    by_spelling_df = snapshot.groupBy("ha", "hdsa").agg(
        *[F.sum(expr).alias(name) for name, expr in measure_exprs.items()]
    )
    areas_df = filter_allowed_authorities(by_spelling_df, "ha", authorities).withColumn(
        "service_area", F.coalesce(normalize_label(F.col("hdsa")), F.lit(UNKNOWN_AREA))
    )
    totals_df = areas_df.rollup("health_authority", "service_area").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'service_area' WHEN 1 THEN 'authority' ELSE 'all' END AS area_level"
        ),
        F.expr(f"sum({' + '.join(PROFESSIONS)}) AS practitioners"),
        *[F.sum(name).alias(name) for name in ("population", "services", "payments")],
    )
    return totals_df.select(
        "area_level",
        *[name for name in totals_df.columns if name != "area_level"],
        ratio(F.col("practitioners") * 100_000, F.col("population")).alias("per_100k"),
    )
