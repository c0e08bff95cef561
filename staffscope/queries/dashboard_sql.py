"""DuckDB reference SQL for the dashboard queries."""

from staffscope.queries.cells_sql import finite_or_null
from staffscope.queries.planning_sql import DEDUPLICATED_SUBMISSIONS

_FINITE_PANEL = f"""(
    SELECT line_no, year, region, profession, {finite_or_null("workforce_supply")} AS workforce_supply,
           {finite_or_null("population")} AS population, {finite_or_null("demand_indicator")} AS demand_indicator
    FROM staffing_panel
)"""

_SELECTION_PREDICATE = "profession IN ('Physiotherapists', 'Pharmacists', 'Dietitians') AND year BETWEEN 2010 AND 2024"

_KPI_AGGREGATES = """count(*) AS row_count, count(DISTINCT region) AS region_count,
    count(DISTINCT profession) AS profession_count, min(year) AS first_year, max(year) AS last_year"""

FILTER_OPTIONS = """
    SELECT dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY member) AS sort_no
    FROM (
        SELECT 'region' AS dimension, region AS member FROM staffing_panel
        UNION SELECT 'profession', profession FROM staffing_panel
        UNION SELECT 'first_year', min(year)::VARCHAR FROM staffing_panel
        UNION SELECT 'last_year', max(year)::VARCHAR FROM staffing_panel
    ) WHERE member IS NOT NULL
"""

DASHBOARD_KPIS = f"""
    SELECT 'default' AS view_name, {_KPI_AGGREGATES} FROM staffing_panel
    WHERE year IS NOT NULL AND region IS NOT NULL AND profession IS NOT NULL
    UNION ALL SELECT 'selection', {_KPI_AGGREGATES} FROM staffing_panel WHERE {_SELECTION_PREDICATE}
"""

PER_CAPITA_SUPPLY = f"""
    SELECT *, CASE WHEN population > 0 THEN 100000 * supply / population END AS supply_per_100k,
           CASE WHEN supply > 0 THEN demand_indicator / supply END AS demand_per_worker
    FROM (
        SELECT year, region, coalesce(sum(workforce_supply), 0) AS supply, max(population) AS population,
               max(demand_indicator) AS demand_indicator
        FROM {_FINITE_PANEL} WHERE year IS NOT NULL AND region IS NOT NULL GROUP BY year, region
    )
"""

REGIONAL_SUPPLY = (
    f"SELECT year, region, supply AS workforce_supply FROM ({PER_CAPITA_SUPPLY})"
)

SUPPLY_AND_DEMAND = f"""
    SELECT year, coalesce(sum(workforce_supply), 0) AS supply, coalesce(sum(demand_indicator), 0) AS demand
    FROM {_FINITE_PANEL} WHERE year IS NOT NULL GROUP BY year
"""

SUPPLY_AND_REGIONAL_DEMAND = f"""
    SELECT year, sum(supply) AS supply, coalesce(sum(demand_indicator), 0) AS demand
    FROM ({PER_CAPITA_SUPPLY}) GROUP BY year
"""

SUPPLY_AND_POPULATION = f"""
    WITH charted AS (
        SELECT * FROM {_FINITE_PANEL} WHERE year IS NOT NULL AND region IS NOT NULL AND workforce_supply IS NOT NULL
    )
    SELECT year, unnest(['supply', 'demand_proxy']) AS series,
           unnest([sum(workforce_supply), coalesce(sum(population), 0)]) AS value
    FROM charted WHERE EXISTS (SELECT 1 FROM charted WHERE population IS NOT NULL) GROUP BY year
"""

HISTORY_WITH_FORECAST_INTERVAL = f"""
    WITH latest AS (
        SELECT * FROM ({DEDUPLICATED_SUBMISSIONS})
        QUALIFY issue_year = max(issue_year) OVER (PARTITION BY region, profession)
    )
    SELECT region, profession, 'forecast' AS kind, year, guess AS supply, low AS lower, high AS upper FROM latest
    UNION ALL
    SELECT region, profession, 'history', year, coalesce(sum(workforce_supply), 0), NULL, NULL
    FROM {_FINITE_PANEL} SEMI JOIN latest USING (region, profession)
    WHERE year IS NOT NULL GROUP BY region, profession, year
"""

SELECTED_ROWS = f"SELECT * FROM {_FINITE_PANEL} WHERE {_SELECTION_PREDICATE}"

PAGE_SECTIONS = f"""
    WITH selected AS ({SELECTED_ROWS}), charted AS ({HISTORY_WITH_FORECAST_INTERVAL}), chosen AS (
        SELECT min(region) AS region, profession
        FROM charted WHERE kind = 'history' AND profession = 'Physiotherapists' GROUP BY profession
    )
    SELECT kind AS section, region, profession, year, supply, demand, lower, upper FROM (
        SELECT 'trend' AS kind, region, year, coalesce(sum(workforce_supply), 0) AS supply
        FROM selected WHERE region IS NOT NULL GROUP BY region, year
        UNION ALL BY NAME
        SELECT 'comparison' AS kind, year, coalesce(sum(workforce_supply), 0) AS supply,
               coalesce(sum(demand_indicator), 0) AS demand
        FROM selected GROUP BY year
        UNION ALL BY NAME SELECT DISTINCT 'region_choice' AS kind, region FROM charted
        UNION ALL BY NAME SELECT DISTINCT 'profession_choice' AS kind, profession FROM charted
        UNION ALL BY NAME SELECT * FROM charted SEMI JOIN chosen USING (region, profession)
    )
"""
