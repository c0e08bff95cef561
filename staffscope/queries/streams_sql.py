"""DuckDB reference SQL for the final state of each streaming job after it has processed its entire input table."""

from staffscope.queries.cleaning_sql import PARSED_WORKFORCE
from staffscope.queries.intake_sql import DELIVERED_RECORDS
from staffscope.queries.preparation_sql import VALID_CASE_REPORTS
from staffscope.queries.validation_sql import ROW_VIOLATIONS

WEEKLY_CASES = f"""
    SELECT health_authority, date_trunc('week', reported_on)::DATE AS week_start, count(*) AS report_count,
           count(DISTINCT case_id) AS case_count, count(*) FILTER (received_at::DATE - reported_on > 14) AS late_count
    FROM ({VALID_CASE_REPORTS}) GROUP BY ALL
"""

LATEST_REVISIONS = """
    SELECT year, region, profession, revision_id, coalesce(r.withdrawn, false) AS withdrawn,
           CASE WHEN r.withdrawn THEN NULL ELSE workforce_supply END AS workforce_supply
    FROM panel_revisions r
    WHERE year IS NOT NULL AND region IS NOT NULL AND profession IS NOT NULL
      AND (r.withdrawn OR isfinite(r.workforce_supply))
    QUALIFY row_number() OVER (PARTITION BY year, region, profession ORDER BY issued_at DESC, revision_id DESC) = 1
"""

LATEST_FILE_VERSIONS = f"""
    SELECT file_path, file_id, version_count, count(*) FILTER (accepted) AS accepted_records,
           count(*) FILTER (NOT accepted) AS rejected_records
    FROM (SELECT file_path, max(file_id) AS file_id, count(*) AS version_count FROM landed_files GROUP BY file_path)
    LEFT JOIN ({DELIVERED_RECORDS}) USING (file_id) GROUP BY file_path, file_id, version_count
"""

DEDUPLICATED_RETURNS = f"""
    SELECT *, count(*) OVER same_key AS submission_count FROM ({PARSED_WORKFORCE}) WHERE year IS NOT NULL
    WINDOW same_key AS (PARTITION BY year, region, profession) QUALIFY line_no = min(line_no) OVER same_key
"""

FORECAST_CHECK_COUNTS = f"""
    SELECT issue_year, count(*) FILTER (rule IS NULL) AS accepted_lines,
           count(DISTINCT line_no) FILTER (rule IS NOT NULL) AS rejected_lines, count(rule) AS violations
    FROM submitted_forecasts LEFT JOIN ({ROW_VIOLATIONS}) USING (line_no) GROUP BY issue_year
"""
