"""DuckDB reference SQL for the intake queries."""

from staffscope.layout import ALIASES, MEASURE_COLUMNS
from staffscope.queries.cells_sql import (
    MISSING_TOKENS,
    label,
    number,
    parse_period,
    to_snake_case,
    strip_whitespace,
    to_title_case,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'

_FILE_CTES = f"""
    file_lines AS (
        SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
        FROM (
            SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\\x{{feff}}', ''), '\\r?\\n') AS pieces
            FROM landed_files
        )
    ), split_lines AS (
        SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
               CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN})+') THEN list_transform(
                   regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1),
                   lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               ) END AS fields
        FROM file_lines WHERE line <> ''
    ), headers AS (
        SELECT file_id, fields AS header FROM split_lines WHERE is_header AND fields IS NOT NULL
    ), records AS (
        SELECT file_id, line_no, coalesce(len(fields) <= len(header), false) AS accepted,
               CASE WHEN len(fields) <= len(header) THEN list_transform(
                   list_resize(fields, len(header)),
                   lambda field: CASE WHEN field NOT IN {MISSING_TOKENS} THEN field END
               ) END AS cells
        FROM split_lines JOIN headers USING (file_id) WHERE NOT is_header
    ), header_fields AS (
        SELECT file_id, generate_subscripts(header, 1)::INTEGER AS field_no, unnest(header) AS header FROM headers
    )
"""

_ENTRY_CTES = f"""{_FILE_CTES}, entries AS (
        SELECT entry_id, coalesce(dataset_name, 'dataset') AS dataset, lower(coalesce(source_kind, 'csv')) AS kind,
               CASE WHEN kind = 'csv' AND newest.file_id IS NULL THEN 'missing_file'
                    WHEN kind = 'csv' AND header IS NULL THEN 'empty_file'
                    WHEN kind = 'sqlite' AND coalesce(database_path, '') = '' THEN 'missing_database'
                    WHEN kind = 'sqlite' AND coalesce(sql_text, '') = '' THEN 'missing_query'
                    WHEN kind IN ('csv', 'sqlite') THEN kind ELSE 'unsupported_source' END AS status,
               CASE WHEN kind = 'csv' THEN newest.file_id END AS file_id, column_map
        FROM manifest_entries
        LEFT JOIN (SELECT file_path, max(file_id) AS file_id FROM landed_files GROUP BY file_path) newest
            USING (file_path)
        LEFT JOIN headers ON headers.file_id = newest.file_id
    )
"""

_ALIAS_VALUES = ", ".join(
    f"('{canonical}', '{name}', {priority})"
    for canonical, aliases in ALIASES.items()
    for priority, name in enumerate((canonical, *aliases))
)

_COLUMN_NAME_CTES = f"""{_ENTRY_CTES}, renames AS (
        SELECT entry_id, {to_snake_case("pair.header")} AS snake_name, arg_max({to_snake_case("pair.target")}, place) AS target
        FROM (SELECT entry_id, unnest(column_map) AS pair, generate_subscripts(column_map, 1) AS place FROM entries)
        WHERE pair.target IS NOT NULL GROUP BY ALL
    ), renamed AS (
        SELECT entry_id, file_id, field_no, header, snake_name, coalesce(target, snake_name) AS name
        FROM (SELECT *, {to_snake_case("header")} AS snake_name FROM entries JOIN header_fields USING (file_id))
        LEFT JOIN renames USING (entry_id, snake_name)
    ), aliased AS (
        SELECT entry_id, file_id, field_no, header, snake_name,
               CASE WHEN preference = min(preference) OVER (PARTITION BY entry_id, canonical) THEN canonical
                    ELSE name END AS final_name
        FROM renamed LEFT JOIN (VALUES {_ALIAS_VALUES}) spellings(canonical, name, preference) USING (name)
    ), names AS (
        SELECT *, count(*) OVER (PARTITION BY entry_id, final_name) > 1 AS clash FROM aliased
    )
"""


def _cell_expr(column_name: str) -> str:
    return f"cells[list_position(names, '{column_name}')]"


def _build_measure_exprs(expr_template: str) -> str:
    return ", ".join(
        f"{expr_template.format(name)} AS {name}" for name in MEASURE_COLUMNS
    )


_CLEANED_CTES = f"""{_COLUMN_NAME_CTES}, layouts AS (
        SELECT entry_id, file_id, list(final_name ORDER BY field_no) AS names
        FROM names GROUP BY entry_id, file_id HAVING NOT bool_or(clash)
    ), parsed AS (
        SELECT entry_id, line_no, names, cells, {parse_period(_cell_expr("year"))} AS year, {label(_cell_expr("region"))} AS region,
               {label(_cell_expr("profession"))} AS profession, {number(_cell_expr("workforce_supply"))} AS workforce_supply,
               {number(_cell_expr("population"))} AS population, {number(_cell_expr("demand_indicator"))} AS demand_indicator
        FROM layouts JOIN records USING (file_id) WHERE accepted
    ), kept AS (
        SELECT *, list_has_any(names, ['region', 'profession'])
                  AND list_contains(names, 'region') = (region IS NOT NULL)
                  AND list_contains(names, 'profession') = (profession IS NOT NULL) AS labelled
        FROM parsed WHERE list_contains(names, 'year') = (year IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY entry_id, year, region, profession ORDER BY line_no) = 1
            OR NOT list_has_any(names, ['year', 'region', 'profession'])
    ), by_series AS (
        SELECT * REPLACE ({_build_measure_exprs("coalesce({0}, CASE WHEN labelled THEN median({0}) OVER series END)")})
        FROM kept WINDOW series AS (PARTITION BY entry_id, region, profession)
    ), cleaned AS (
        SELECT entry_id, line_no, year, {to_title_case("region")} AS region, {to_title_case("profession")} AS profession,
               {_build_measure_exprs("coalesce({0}, median({0}) OVER (PARTITION BY entry_id))")}
        FROM by_series
    )
"""

DELIVERED_RECORDS = f"WITH {_FILE_CTES} SELECT * FROM records"

COLUMN_TYPES = f"""
    WITH {_FILE_CTES}, cells AS (
        SELECT file_id, field_no, header, line_no, cells[field_no] AS cell
        FROM header_fields LEFT JOIN (SELECT * FROM records WHERE accepted) USING (file_id)
    )
    SELECT file_id, field_no, header, count(line_no) - count(cell) AS missing_count,
           CASE count(cell)
               WHEN 0 THEN 'empty'
               WHEN count(*) FILTER (regexp_full_match({strip_whitespace("cell")}, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
               WHEN count({number("cell")}) THEN 'double'
               ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_id, field_no, header
"""

ENTRY_STATUS = (
    f"WITH {_ENTRY_CTES} SELECT entry_id, dataset, status, file_id FROM entries"
)

HEADER_NAMES = f"WITH {_COLUMN_NAME_CTES} SELECT * EXCLUDE (file_id) FROM names"

MISSING_COLUMNS = f"""
    WITH {_COLUMN_NAME_CTES}, required AS (
        SELECT entry_id, names, unnest(['model_input', 'panel']) AS requirement,
               unnest([['year', 'region', 'workforce_supply'],
                       ['year', 'region', 'profession', 'workforce_supply']]) AS needs
        FROM (SELECT entry_id, list(final_name) AS names FROM names GROUP BY entry_id)
    )
    SELECT entry_id, requirement, missing_columns, len(missing_columns) = 0 AS passed
    FROM (SELECT *, list_filter(needs, lambda name: NOT list_contains(names, name)) AS missing_columns FROM required)
"""

CLEANED_DATASETS = f"WITH {_CLEANED_CTES} SELECT * FROM cleaned"

DATASET_QUALITY = f"""
    WITH {_CLEANED_CTES}, by_column AS (
        SELECT entry_id, field_no, final_name, count(p.line_no) AS rows_before, count(c.line_no) AS rows_after,
               count(p.cells[field_no]) AS filled_before,
               count(CASE final_name
                   WHEN 'year' THEN c.year::VARCHAR WHEN 'region' THEN c.region WHEN 'profession' THEN c.profession
                   WHEN 'workforce_supply' THEN c.workforce_supply::VARCHAR WHEN 'population' THEN c.population::VARCHAR
                   WHEN 'demand_indicator' THEN c.demand_indicator::VARCHAR ELSE p.cells[field_no]
               END) FILTER (c.line_no IS NOT NULL) AS filled_after
        FROM names JOIN layouts USING (entry_id)
        LEFT JOIN parsed p USING (entry_id)
        LEFT JOIN cleaned c USING (entry_id, line_no)
        GROUP BY entry_id, field_no, final_name
    )
    SELECT entry_id, dataset, rows_before, rows_after, rows_before - rows_after AS dropped_rows,
           list(final_name ORDER BY field_no) AS columns_after,
           list(rows_before - filled_before ORDER BY field_no) AS missing_before,
           list(rows_after - filled_after ORDER BY field_no) AS missing_after
    FROM by_column JOIN entries USING (entry_id) GROUP BY entry_id, dataset, rows_before, rows_after
"""

_REPORTS_CTE = """reports AS (
        SELECT measure, year, region, CASE WHEN measure = 'workforce_supply' THEN profession END AS profession,
               value, entry_id, line_no, file_id
        FROM cleaned UNPIVOT (value FOR measure IN (workforce_supply, population, demand_indicator))
        JOIN layouts USING (entry_id)
        WHERE year IS NOT NULL AND region IS NOT NULL AND (measure <> 'workforce_supply' OR profession IS NOT NULL)
    )"""

CONSOLIDATED_MEASURES = f"""
    WITH {_CLEANED_CTES}, {_REPORTS_CTE}
    SELECT * EXCLUDE (file_id), count(DISTINCT entry_id) OVER figure AS dataset_count
    FROM reports WINDOW figure AS (PARTITION BY measure, year, region, profession)
    QUALIFY row_number() OVER (figure ORDER BY file_id DESC, entry_id, line_no) = 1
"""

# Clean every version of each file in the manifest, then fully recompute each weekly release.
_ALL_VERSIONS_CLEANED_CTES = _CLEANED_CTES.replace("landed_files", "each_file").replace(
    "manifest_entries", "each_entry"
)

WEEKLY_CHANGES = f"""
    WITH each_file AS (
        SELECT * REPLACE (file_id::VARCHAR AS file_path) FROM landed_files
    ), each_entry AS (
        SELECT listed.* REPLACE ([entry_id, file_id] AS entry_id, file_id::VARCHAR AS file_path)
        FROM manifest_entries listed JOIN landed_files ON landed_files.file_path = listed.file_path
    ), {_ALL_VERSIONS_CLEANED_CTES}, {_REPORTS_CTE}, weeks AS (
        SELECT week_start, lead(week_start) OVER (ORDER BY week_start) AS next_week
        FROM (SELECT DISTINCT date_trunc('week', landed_at)::DATE AS week_start FROM landed_files)
    ), current_files AS (
        SELECT week_start, next_week, max(file_id) AS file_id
        FROM weeks JOIN landed_files ON landed_at < week_start + 7 GROUP BY week_start, next_week, file_path
    ), releases AS (
        SELECT week_start, next_week, measure, year, region, coalesce(profession, '') AS profession,
               first(value ORDER BY file_id DESC, entry_id, line_no) AS value
        FROM current_files JOIN reports USING (file_id) GROUP BY ALL
    )
    SELECT week_start, measure, year, region, nullif(profession, '') AS profession,
           CASE WHEN old.value IS NULL THEN 'added' WHEN new.value IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind, old.value AS old_value, new.value AS new_value
    FROM releases new
    FULL JOIN (SELECT * REPLACE (next_week AS week_start) FROM releases) old
        USING (week_start, measure, year, region, profession)
    WHERE week_start IS NOT NULL AND coalesce(abs(new_value - old_value) > 1e-6, true)
"""
