"""Clean all datasets in a manifest table with a single query plan.

A manifest table can list millions of delivered files, too many to load individually. Instead, `entry_id` is added to
every key, and each dataset's column names are stored as row data rather than in the DataFrame schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.functions.csv_lines import extract_header_line, split_fields
from staffscope.layout import (
    DEFAULT_DATASET_NAME,
    DEFAULT_SOURCE,
    KEY_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    MODEL_INPUT_REQUIRED_COLUMNS,
    PANEL_COLUMNS,
    PANEL_REQUIRED_COLUMNS,
)
from staffscope.operators.cleaning import parse_cells, title_case_labels
from staffscope.operators.deliveries import (
    count_chunks,
    split_into_chunks,
    parse_chunks,
)
from staffscope.operators.headers import resolve_header_arrays
from staffscope.operators.imputation import impute_global_median, impute_group_median
from staffscope.operators.joins import join_lookup
from staffscope.operators.ranking import dedupe_first

REQUIREMENTS = {
    "model_input": MODEL_INPUT_REQUIRED_COLUMNS,
    "panel": PANEL_REQUIRED_COLUMNS,
}

_ENTRY_STATUS_SQL = """CASE kind
    WHEN 'csv' THEN CASE
        WHEN newest IS NULL THEN 'missing_file'
        WHEN newest.header IS NULL THEN 'empty_file'
        ELSE 'csv' END
    WHEN 'sqlite' THEN CASE
        WHEN coalesce(database_path, '') = '' THEN 'missing_database'
        WHEN coalesce(sql_text, '') = '' THEN 'missing_query'
        ELSE 'sqlite' END
    ELSE 'unsupported_source' END"""


def require_non_empty_manifest(entries: DataFrame) -> None:
    """Raise on an empty manifest, which would otherwise overwrite valid outputs with empty ones."""
    if entries.isEmpty():
        raise InputError("The manifest lists no datasets")


def resolve_entries(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each entry's `dataset` name and `status`, and the `file_id`, `header` and `chunks` of its latest file.

    Only headers are shuffled, never file bodies.
    """
    body = F.col("body")
    version = F.struct(
        "file_id",
        split_fields(extract_header_line(body)).alias("header"),
        count_chunks(body).alias("chunks"),
    )
    by_path = files.select("file_path", "file_id", version.alias("version")).groupBy(
        "file_path"
    )
    with_kind = entries.selectExpr(
        "*", f"lower(coalesce(source_kind, '{DEFAULT_SOURCE}')) AS kind"
    )
    joined = join_lookup(
        with_kind,
        by_path.agg(F.expr("max_by(version, file_id) AS newest")),
        ["file_path"],
        "left",
    )
    return joined.selectExpr(
        "entry_id",
        f"coalesce(dataset_name, '{DEFAULT_DATASET_NAME}') AS dataset",
        f"{_ENTRY_STATUS_SQL} AS status",
        "IF(kind = 'csv', newest.file_id, NULL) AS file_id",
        "IF(kind = 'csv', newest.header, NULL) AS header",
        "newest.chunks",
        "column_map",
    )


def resolve_dataset_layouts(resolved_entries: DataFrame) -> DataFrame:
    """Add `snake_names` and `final_names` to each entry, plus a `skip_reason` if it can't be cleaned here."""
    skip_reason = """CASE
        WHEN status = 'sqlite' THEN 'database_source'
        WHEN status != 'csv' THEN status
        WHEN size(array_distinct(final_names)) < size(final_names) THEN 'name_clash' END"""
    return resolve_header_arrays(resolved_entries).selectExpr(
        "* EXCEPT (column_map)", f"{skip_reason} AS skip_reason"
    )


def explode_header_fields(layouts: DataFrame) -> DataFrame:
    """Return one row per entry and header field, with its raw, snake-case and final names and a name collision flag."""
    collisions = "transform(final_names, name -> size(array_remove(final_names, name)) < size(final_names) - 1)"
    fields = f"posexplode(arrays_zip(header, snake_names, final_names, {collisions})) AS (place, field)"
    return layouts.selectExpr("entry_id", fields).selectExpr(
        "entry_id",
        "place + 1 AS field_no",
        "field.header",
        "field.snake_names AS snake_name",
        "field.final_names AS final_name",
        "field.`3` AS clash",
    )


def check_required_columns(
    layouts: DataFrame, requirements: Mapping[str, Sequence[str]] = REQUIREMENTS
) -> DataFrame:
    """Return one row per CSV entry and requirement, listing the `missing_columns`."""
    checks = ", ".join(
        f"{label!r}, array_except(array({', '.join(map(repr, names))}), final_names)"
        for label, names in requirements.items()
    )
    return (
        layouts.filter("status = 'csv'")
        .selectExpr(
            "entry_id",
            f"stack({len(requirements)}, {checks}) AS (requirement, missing_columns)",
        )
        .selectExpr("*", "size(missing_columns) = 0 AS passed")
    )


def parse_dataset_lines(layouts: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the lines of each non-skipped entry. Rejected lines keep `raw_text`; `accepted` ones become string cells.

    Cells map to the canonical columns, and any others go into the `extras` map. A column missing from the dataset is
    null; `has_<key>` distinguishes a missing key column from a null key value.

    File text is shuffled once, and parsed once for all of a file's entries in the same partition of `layouts`.
    Grouping by partition bounds the size of the entry list attached to each chunk.
    """
    chunk_entries = (
        layouts.filter("skip_reason IS NULL")
        .withColumn("pack", F.spark_partition_id())
        .groupBy("file_id", "chunks", "pack")
        .agg(F.expr("collect_list(struct(entry_id, final_names)) AS entries"))
        .selectExpr(
            "file_id", "entries", "explode(sequence(0, chunks - 1)) AS chunk_no"
        )
    )
    lines = parse_chunks(
        split_into_chunks(files.select("file_id", "body")).join(
            chunk_entries, ["file_id", "chunk_no"]
        )
    )
    return lines.selectExpr("* EXCEPT (entries)", "inline(entries)").selectExpr(
        "entry_id",
        "file_id",
        "line_no",
        "accepted",
        "IF(accepted, NULL, raw_text) AS raw_text",
        *[
            f"get(cells, int(array_position(final_names, '{name}')) - 1) AS {name}"
            for name in PANEL_COLUMNS
        ],
        f"map_filter(map_from_arrays(final_names, cells), (name, cell) -> name NOT IN {PANEL_COLUMNS!r}) AS extras",
        *[
            f"array_contains(final_names, '{name}') AS has_{name}"
            for name in KEY_COLUMNS
        ],
    )


def filter_accepted_records(lines: DataFrame) -> DataFrame:
    """Return the accepted rows from the output of `parse_dataset_lines`."""
    return lines.filter("accepted").drop("file_id", "accepted", "raw_text")


def clean_datasets(records: DataFrame) -> DataFrame:
    """Apply the `clean_table` rules independently to each dataset in the output of `filter_accepted_records`.

    Datasets with no key columns use the line number as a surrogate key, so deduplication keeps all their rows.
    """
    key_flags = [f"has_{name}" for name in KEY_COLUMNS]
    keyed = parse_cells(records).selectExpr(
        "*", f"IF({' OR '.join(key_flags)}, NULL, line_no) AS own_key"
    )
    valid_records = keyed.filter("year IS NOT NULL OR NOT has_year")
    deduplicated = dedupe_first(
        valid_records, ["entry_id", "own_key", *KEY_COLUMNS], "line_no"
    )

    has_any_label = " OR ".join(f"has_{name}" for name in LABEL_COLUMNS)
    labels_not_null = " AND ".join(
        f"({name} IS NOT NULL OR NOT has_{name})" for name in LABEL_COLUMNS
    )
    group_imputed = impute_group_median(
        deduplicated,
        ["entry_id", "own_key", *LABEL_COLUMNS],
        MEASURE_COLUMNS,
        F.expr(f"({has_any_label}) AND {labels_not_null}"),
    )
    return title_case_labels(
        impute_global_median(
            group_imputed.drop("own_key", *key_flags), MEASURE_COLUMNS, ["entry_id"]
        )
    )


def _count_nulls_per_entry(records: DataFrame, suffix: str) -> DataFrame:
    """Return each entry's row count and a map of column name to null count, omitting columns without nulls."""
    canonical_nulls = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in PANEL_COLUMNS
    )
    extra_nulls = "map_keys(map_filter(extras, (name, cell) -> cell IS NULL))"
    null_columns = f"concat(array_compact(array({canonical_nulls})), {extra_nulls})"
    # Emit one row per null cell, plus one sentinel row per record with a null name, used for the row count.
    exploded = records.selectExpr(
        "entry_id", f"explode(array_append({null_columns}, NULL)) AS name"
    )
    return (
        exploded.groupBy("entry_id", "name")
        .count()
        .groupBy("entry_id")
        .agg(
            F.expr(f"sum(IF(name IS NULL, count, 0)) AS rows_{suffix}"),
            F.expr(
                f"map_from_entries(collect_list(IF(name IS NULL, NULL, struct(name, count)))) AS nulls_{suffix}"
            ),
        )
    )


def profile_datasets(
    layouts: DataFrame, records: DataFrame, cleaned: DataFrame
) -> DataFrame:
    """Compute data quality metrics for every non-skipped entry, including those with no records."""
    counts = (
        layouts.filter("skip_reason IS NULL")
        .join(_count_nulls_per_entry(records, "before"), "entry_id", "left")
        .join(_count_nulls_per_entry(cleaned, "after"), "entry_id", "left")
        .fillna(0, ["rows_before", "rows_after"])
    )
    null_count_exprs = [
        f"map_from_arrays(final_names, transform(final_names, name -> coalesce(try_element_at(nulls_{suffix}, name), 0)))"
        f" AS missing_values_{suffix}"
        for suffix in ("before", "after")
    ]
    return counts.selectExpr(
        "entry_id",
        "dataset",
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS dropped_rows",
        "final_names AS columns_after",
        *null_count_exprs,
    )
