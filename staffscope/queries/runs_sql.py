"""DuckDB reference SQL for the end-to-end job outputs that don't depend on the smoothing parameter search."""

from staffscope.queries.cells_sql import to_title_case
from staffscope.queries.forecasting_sql import SUPPLY_POINTS
from staffscope.queries.preparation_sql import (
    DEMAND_INDEX,
    POPULATION_BY_RAW_LABEL,
    WORKFORCE_BY_RAW_LABEL,
)
from staffscope.queries.streams_sql import LATEST_REVISIONS

_CLEANED_SOURCE_CTES = f"""
    workforce_clean AS (
        SELECT year, {to_title_case("health_authority")} AS region, profession_name AS profession,
               arg_min("count", spelling) AS workforce_supply
        FROM ({WORKFORCE_BY_RAW_LABEL}) GROUP BY year, health_authority, profession_name
    ), population_clean AS (
        SELECT year, {to_title_case("health_authority")} AS region, arg_min(population_total, spelling) AS population
        FROM ({POPULATION_BY_RAW_LABEL}) GROUP BY year, health_authority
    ), demand_clean AS (
        SELECT year, {to_title_case("health_authority")} AS region, demand_index::DOUBLE AS demand_indicator
        FROM ({DEMAND_INDEX})
    ), panel AS (
        SELECT * FROM workforce_clean
        LEFT JOIN population_clean USING (year, region)
        LEFT JOIN demand_clean USING (year, region)
    )
"""

SOURCES_PANEL = f"WITH {_CLEANED_SOURCE_CTES} SELECT * FROM panel"

REFRESH_ROW_COUNTS = f"""
    WITH {_CLEANED_SOURCE_CTES}
    SELECT 'population' AS output_name, count(*) AS row_count FROM ({POPULATION_BY_RAW_LABEL})
    UNION ALL SELECT 'workforce', count(*) FROM ({WORKFORCE_BY_RAW_LABEL})
    UNION ALL SELECT 'demand', count(*) FROM ({DEMAND_INDEX})
    UNION ALL SELECT 'population_clean', count(*) FROM population_clean
    UNION ALL SELECT 'workforce_clean', count(*) FROM workforce_clean
    UNION ALL SELECT 'demand_clean', count(*) FROM demand_clean
    UNION ALL SELECT 'panel', count(*) FROM panel
    UNION ALL SELECT 'regression_predictions', CASE WHEN complete >= 10 THEN complete ELSE 0 END
        FROM (SELECT coalesce(nullif(count(demand_indicator), 0), count(*)) AS complete FROM panel)
    UNION ALL SELECT 'forecast', 5 * count(*)
        FROM (SELECT 1 FROM panel GROUP BY region, profession HAVING count(DISTINCT year) >= 4)
"""

MERGED_SUPPLY = f"""
    SELECT year, region, profession, coalesce(workforce_supply, y) AS workforce_supply, revision_id,
           CASE WHEN revision_id IS NULL THEN 'kept' WHEN y IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
    FROM ({SUPPLY_POINTS}) FULL JOIN ({LATEST_REVISIONS}) USING (year, region, profession)
    WHERE withdrawn IS NOT TRUE
"""
