"""DuckDB reference SQL for the cleaning and integration queries."""

from staffscope.queries.cells_sql import label, number, parse_period, to_title_case

_ALL_RETURNS = """
    SELECT 'workforce' AS dataset, line_no, year, health_authority, profession_name, "count" AS cell
    FROM workforce_returns
    UNION ALL SELECT 'population', line_no, year, health_authority, 'any', population_total FROM population_returns
    UNION ALL SELECT 'demand', line_no, year, health_authority, 'any', demand_index FROM demand_returns
"""

_PARSED_RETURNS = f"""
    SELECT dataset, line_no, {parse_period("year")} AS year, {label("health_authority")} AS region,
           {label("profession_name")} AS profession, {number("cell")} AS parsed
    FROM ({_ALL_RETURNS})
"""

_TITLE_CASE_PROJECTION = f"* REPLACE ({to_title_case('region')} AS region, {to_title_case('profession')} AS profession)"


def _build_imputation_sql(parsed_sql: str) -> str:
    return f"""
        WITH kept AS (
            SELECT * FROM ({parsed_sql}) WHERE year IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY dataset, year, region, profession ORDER BY line_no) = 1
        ), series AS (
            SELECT dataset, region, profession, median(parsed) AS series_median, count(parsed) AS series_donors
            FROM kept GROUP BY ALL
        ), by_series AS (
            SELECT *, coalesce(parsed, series_median) AS partly_filled
            FROM kept LEFT JOIN series USING (dataset, region, profession)
        )
        SELECT *, coalesce(partly_filled, median(partly_filled) OVER whole) AS value,
               count(partly_filled) OVER whole AS column_donors
        FROM by_series WINDOW whole AS (PARTITION BY dataset)
    """


_CLEANED_CTE = f"cleaned AS MATERIALIZED (SELECT {_TITLE_CASE_PROJECTION} FROM ({_build_imputation_sql(_PARSED_RETURNS)}))"

PARSED_WORKFORCE = f"""
    SELECT line_no, year, region, profession, parsed AS workforce_supply
    FROM ({_PARSED_RETURNS}) WHERE dataset = 'workforce'
"""

CLEANED_WORKFORCE = f"""
    WITH {_CLEANED_CTE}
    SELECT line_no, cleaned.year, region, profession, value AS workforce_supply, remark
    FROM cleaned JOIN workforce_returns USING (line_no) WHERE dataset = 'workforce'
"""

CLEANED_COVARIATES = f"""
    WITH {_CLEANED_CTE} SELECT dataset, line_no, year, region, value FROM cleaned WHERE dataset <> 'workforce'
"""

CASE_FOLDED_WORKFORCE = f"""
    SELECT line_no, year, region, profession, value AS workforce_supply
    FROM ({_build_imputation_sql(f"SELECT {_TITLE_CASE_PROJECTION} FROM ({_PARSED_RETURNS})")}) WHERE dataset = 'workforce'
"""

CLEANED_WORKFORCE_PREVIEW = (
    f"SELECT * EXCLUDE (remark) FROM ({CLEANED_WORKFORCE}) ORDER BY line_no LIMIT 5"
)

MISSING_VALUE_PROFILE = f"""
    WITH {_CLEANED_CTE}, lines AS (
        SELECT dataset, c.line_no IS NOT NULL AS kept,
               unnest(['year', 'region', 'profession', CASE dataset
                   WHEN 'workforce' THEN 'workforce_supply' WHEN 'demand' THEN 'demand_indicator' ELSE dataset
               END]) AS column_name,
               unnest([r.year IS NULL, health_authority IS NULL, profession_name IS NULL, cell IS NULL]) AS raw_null,
               unnest([p.year IS NULL, p.region IS NULL, p.profession IS NULL, p.parsed IS NULL]) AS parsed_null,
               unnest([c.year IS NULL, c.region IS NULL, c.profession IS NULL, c.value IS NULL]) AS clean_null
        FROM ({_ALL_RETURNS}) r
        JOIN ({_PARSED_RETURNS}) p USING (dataset, line_no)
        LEFT JOIN cleaned c USING (dataset, line_no)
    )
    SELECT dataset, column_name, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
           count(*) FILTER (NOT kept) AS dropped_rows, count(*) FILTER (raw_null) AS missing_before,
           count(*) FILTER (parsed_null AND NOT raw_null) AS unparsed,
           count(*) FILTER (kept AND clean_null) AS missing_after
    FROM lines WHERE dataset = 'workforce' OR column_name <> 'profession' GROUP BY dataset, column_name
"""

DUPLICATE_AUDIT = f"""
    SELECT line_no, first_value(line_no) OVER same_key AS kept_line_no, workforce_supply AS dropped_supply,
           first_value(workforce_supply) OVER same_key AS kept_supply,
           dropped_supply IS DISTINCT FROM kept_supply AS conflicting
    FROM ({PARSED_WORKFORCE}) WHERE year IS NOT NULL
    WINDOW same_key AS (PARTITION BY year, region, profession ORDER BY line_no)
    QUALIFY line_no <> kept_line_no
"""

IMPUTATION_AUDIT = f"""
    WITH {_CLEANED_CTE}
    SELECT line_no,
           CASE WHEN series_donors > 0 THEN 'group_median' WHEN column_donors > 0 THEN 'global_median'
                ELSE 'none' END AS fill_method,
           value AS filled_value,
           CASE WHEN series_donors > 0 THEN series_donors ELSE column_donors END AS donor_count
    FROM cleaned WHERE dataset = 'workforce' AND parsed IS NULL
"""

_PANEL_WITH_LINE_NUMBERS = f"""
    WITH {_CLEANED_CTE}
    SELECT w.year, w.region, w.profession, w.value AS workforce_supply, p.value AS population,
           d.value AS demand_indicator, w.line_no AS workforce_line, p.line_no AS population_line,
           d.line_no AS demand_line
    FROM cleaned w
    LEFT JOIN cleaned p ON p.dataset = 'population' AND p.year = w.year AND p.region = w.region
    LEFT JOIN cleaned d ON d.dataset = 'demand' AND d.year = w.year AND d.region = w.region
    WHERE w.dataset = 'workforce' AND w.region IS NOT NULL AND w.profession IS NOT NULL
"""

INTEGRATED_PANEL = f"SELECT * EXCLUDE (workforce_line, population_line, demand_line) FROM ({_PANEL_WITH_LINE_NUMBERS})"

COVERAGE_BY_YEAR = f"""
    SELECT year, count(*) AS records, count(*) FILTER (population IS NULL) AS missing_population,
           count(*) FILTER (demand_indicator IS NULL) AS missing_demand
    FROM ({INTEGRATED_PANEL}) GROUP BY year
"""

JOIN_FANOUT_KEYS = f"""
    SELECT year, region, profession, count(DISTINCT workforce_line) AS workforce_rows,
           count(DISTINCT population_line) AS population_rows, count(DISTINCT demand_line) AS demand_rows,
           count(*) AS panel_rows
    FROM ({_PANEL_WITH_LINE_NUMBERS}) GROUP BY ALL HAVING count(*) > 1
"""

SUPPLY_PIVOT = f"""
    SELECT year,
           sum(workforce_supply) FILTER (region = 'Aldermere') AS aldermere,
           sum(workforce_supply) FILTER (region = 'Brennock Coast') AS brennock_coast,
           sum(workforce_supply) FILTER (region = 'Corvane/Dunlow') AS corvane_dunlow,
           sum(workforce_supply) FILTER (region = 'Elswyth') AS elswyth,
           sum(workforce_supply) FILTER (region = 'O''Tarrin Uplands') AS o_tarrin_uplands,
           sum(workforce_supply) FILTER (
               region NOT IN ('Aldermere', 'Brennock Coast', 'Corvane/Dunlow', 'Elswyth', 'O''Tarrin Uplands')
           ) AS other_regions
    FROM ({CLEANED_WORKFORCE}) WHERE region IS NOT NULL GROUP BY year
"""

MAX_PER_KEY_PANEL = f"""
    SELECT year, region, profession, max(workforce_supply) AS workforce_supply, max(population) AS population,
           max(demand_indicator) AS demand_indicator
    FROM ({INTEGRATED_PANEL}) GROUP BY ALL
"""
