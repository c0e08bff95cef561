"""Map source headers to canonical column names: convert to snake case, apply user renames, then resolve aliases.

These steps have two implementations: one for the columns of a DataFrame, and one for headers stored as an array
per row, which resolves any number of files with different schemas in a single query plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.functions.names import to_snake_case
from staffscope.functions.text import snake_case
from staffscope.layout import ALIASES


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise InputError(f"Several columns would be named: {', '.join(duplicates)}")
    return df if list(names) == df.columns else df.toDF(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Convert all column names to snake case."""
    return _rename_columns(df, [to_snake_case(name) for name in df.columns])


def apply_column_map(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Rename columns, normalizing source and target names to snake case. Entries for missing columns are ignored."""
    renames = {
        to_snake_case(header): to_snake_case(target)
        for header, target in column_map.items()
    }
    return _rename_columns(
        df, [renames.get(to_snake_case(name), name) for name in df.columns]
    )


def resolve_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]] = ALIASES
) -> DataFrame:
    """For each missing canonical column, rename its highest-priority existing alias to the canonical name."""
    columns = df.columns
    renames = {
        next(
            (name for name in (canonical, *alias_names) if name in columns), None
        ): canonical
        for canonical, alias_names in aliases.items()
    }
    return _rename_columns(df, [renames.get(name, name) for name in columns])


def canonicalize_headers(
    df: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize headers, apply `column_map` and resolve aliases. Raises `InputError` on duplicate column names."""
    return resolve_aliases(apply_column_map(normalize_headers(df), column_map or {}))


def resolve_header_arrays(df: DataFrame) -> DataFrame:
    """Canonicalize each row's `header` array using its `column_map`, adding `snake_names` and `final_names`.

    `column_map` holds (header, target) pairs. The last pair for a header takes precedence, and pairs containing a
    null are ignored.
    """
    normalized_df = df.withColumns(
        {
            "snake_names": F.transform("header", snake_case),
            "_renames": F.transform(
                "column_map",
                lambda pair: F.struct(
                    snake_case(pair.header).alias("header"),
                    snake_case(pair.target).alias("target"),
                ),
            ),
        }
    )
    last_rename_sql = "try_element_at(filter(_renames, pair -> pair.header = name AND pair.target IS NOT NULL), -1)"
    renamed_df = normalized_df.selectExpr(
        "*",
        f"transform(snake_names, name -> coalesce({last_rename_sql}.target, name)) AS _renamed",
    )
    alias_matches_sql = ", ".join(
        f"get(array_intersect(array{(canonical, *alias_names)!r}, _renamed), 0)"
        for canonical, alias_names in ALIASES.items()
    )
    canonical_name_sql = (
        f"get(array{tuple(ALIASES)!r}, int(array_position(_chosen, name)) - 1)"
    )
    return (
        renamed_df.selectExpr("*", f"array({alias_matches_sql}) AS _chosen")
        .selectExpr(
            "*",
            f"transform(_renamed, name -> coalesce({canonical_name_sql}, name)) AS final_names",
        )
        .drop("_renames", "_renamed", "_chosen")
    )
