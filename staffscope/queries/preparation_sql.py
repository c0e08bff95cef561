"""DuckDB reference SQL for the preparation queries."""

from staffscope.queries.cells_sql import (
    day,
    finite_or_null,
    number,
    normalize_authority_name,
)

_ALLOW_LIST_SUBQUERY = "(SELECT authority_name FROM authorities)"

POPULATION_BY_RAW_LABEL = f"""
    SELECT year, {normalize_authority_name("region_name")} AS health_authority,
           coalesce(sum({finite_or_null("total")}), 0) AS population_total, region_name AS spelling
    FROM demographics
    WHERE region_type = 'Health Authority' AND gender = 'Total' AND year IS NOT NULL
      AND {normalize_authority_name("region_name")} IN {_ALLOW_LIST_SUBQUERY}
    GROUP BY year, region_name
"""

AUTHORITY_POPULATION = (
    f"SELECT year, health_authority, population_total FROM ({POPULATION_BY_RAW_LABEL})"
)

BASE_YEAR_RATIOS = f"""
    WITH cells AS (
        SELECT ha, 'General Practitioners' AS profession_name, gp_doctors AS cell FROM practitioner_snapshot
        UNION ALL SELECT ha, 'Medical Specialists', spec_doctors FROM practitioner_snapshot
        UNION ALL SELECT ha, 'Other Practitioners', supp_doctors FROM practitioner_snapshot
    ), headcounts AS (
        SELECT {normalize_authority_name("ha")} AS health_authority, profession_name, coalesce(sum({number("cell")}), 0) AS headcount
        FROM cells GROUP BY ALL
    ), bases AS (
        SELECT health_authority, population_total AS base_population
        FROM ({POPULATION_BY_RAW_LABEL}) WHERE year = 2011
        QUALIFY row_number() OVER (PARTITION BY health_authority ORDER BY spelling DESC) = 1
    )
    SELECT health_authority, profession_name, headcount, base_population, headcount / base_population AS ratio
    FROM headcounts JOIN bases USING (health_authority)
    WHERE base_population <> 0
"""

WORKFORCE_BY_RAW_LABEL = f"""
    SELECT health_authority, profession_name, year,
           round_even(population_total * headcount * 100 / base_population, 0) / 100 AS "count", spelling
    FROM ({POPULATION_BY_RAW_LABEL}) JOIN ({BASE_YEAR_RATIOS}) USING (health_authority)
"""

WORKFORCE_ESTIMATES = f"SELECT * EXCLUDE (spelling) FROM ({WORKFORCE_BY_RAW_LABEL})"

VALID_CASE_REPORTS = f"""
    SELECT * FROM (
        SELECT case_id, received_at, {day("reported_date")} AS reported_on, {normalize_authority_name("ha")} AS health_authority
        FROM case_reports
    ) WHERE reported_on IS NOT NULL AND health_authority IN {_ALLOW_LIST_SUBQUERY}
"""

DEMAND_INDEX = f"""
    SELECT year(reported_on)::INTEGER AS year, health_authority, count(*) AS demand_index
    FROM ({VALID_CASE_REPORTS}) GROUP BY ALL
"""

PREPARED_TOTALS = f"""
    SELECT dataset, year, count(*) AS row_count, count(DISTINCT health_authority) AS authority_count,
           sum(value) AS total
    FROM (
        SELECT 'population' AS dataset, year, health_authority, population_total AS value FROM ({AUTHORITY_POPULATION})
        UNION ALL SELECT 'workforce', year, health_authority, "count" FROM ({WORKFORCE_ESTIMATES})
        UNION ALL SELECT 'demand', year, health_authority, demand_index FROM ({DEMAND_INDEX})
    ) GROUP BY ALL
"""

PRACTITIONER_ROLLUP = f"""
    WITH areas AS (
        SELECT {normalize_authority_name("ha")} AS health_authority, coalesce({normalize_authority_name("hdsa")}, 'Unknown') AS service_area,
               coalesce({number("gp_doctors")}, 0) + coalesce({number("spec_doctors")}, 0)
                   + coalesce({number("supp_doctors")}, 0) AS staff,
               coalesce({number("population")}, 0) AS residents,
               coalesce({number("services")}, 0) AS billed,
               coalesce({number("payments")}, 0) AS paid
        FROM practitioner_snapshot WHERE {normalize_authority_name("ha")} IN {_ALLOW_LIST_SUBQUERY}
    ), levels AS (
        SELECT 'service_area' AS area_level, * FROM areas
        UNION ALL SELECT 'authority', * REPLACE (NULL AS service_area) FROM areas
        UNION ALL SELECT 'all', * REPLACE (NULL AS health_authority, NULL AS service_area) FROM areas
    )
    SELECT area_level, health_authority, service_area, sum(staff) AS practitioners, sum(residents) AS population,
           sum(billed) AS services, sum(paid) AS payments,
           CASE WHEN sum(residents) > 0 THEN 100000 * sum(staff) / sum(residents) END AS per_100k
    FROM levels GROUP BY area_level, health_authority, service_area
"""

REGION_LABEL_AUDIT = f"""
    SELECT source_table, raw_label, {normalize_authority_name("raw_label")} AS normalized,
           {normalize_authority_name("raw_label")} IN {_ALLOW_LIST_SUBQUERY} AS listed, count(*) AS row_count
    FROM (
        SELECT 'case_reports' AS source_table, ha AS raw_label FROM case_reports
        UNION ALL SELECT 'practitioner_snapshot', ha FROM practitioner_snapshot
        UNION ALL SELECT 'demographics', region_name FROM demographics WHERE region_type = 'Health Authority'
    ) WHERE raw_label IS NOT NULL GROUP BY source_table, raw_label
"""

SOURCE_ROW_RECONCILIATION = f"""
    WITH judged AS (
        SELECT source_table,
               CASE WHEN NOT coalesce(wanted, false) THEN 'other_level'
                    WHEN raw_label IS NULL OR {normalize_authority_name("raw_label")} NOT IN {_ALLOW_LIST_SUBQUERY} THEN 'unlisted_region'
                    WHEN undated THEN 'bad_time' ELSE 'kept' END AS outcome
        FROM (
            SELECT 'demographics' AS source_table, region_name AS raw_label,
                   region_type = 'Health Authority' AND gender = 'Total' AS wanted, year IS NULL AS undated
            FROM demographics
            UNION ALL SELECT 'practitioner_snapshot', ha, true, false FROM practitioner_snapshot
            UNION ALL SELECT 'case_reports', ha, true, {day("reported_date")} IS NULL FROM case_reports
        )
    )
    SELECT source_table, outcome, count(*) AS row_count FROM judged GROUP BY ALL
"""
