"""Validation and deduplication of revisions to the supply table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.formulas import finite
from staffscope.layout import KEY_COLUMNS

_HAS_KEY_SQL = " AND ".join(f"{name} IS NOT NULL" for name in KEY_COLUMNS)
_IS_ACTIONABLE_SQL = f"(withdrawn OR {finite('workforce_supply')}) IS TRUE"


def get_valid_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return revisions that have no null key columns and are either withdrawals or have a finite supply."""
    return revisions_df.filter(f"{_HAS_KEY_SQL} AND {_IS_ACTIONABLE_SQL}")


def get_invalid_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return revisions that fail validation, unchanged apart from an added rejection `reason`."""
    reason_sql = f"IF({_HAS_KEY_SQL}, 'no_usable_supply', 'incomplete_key') AS reason"
    return revisions_df.filter(
        f"NOT ({_HAS_KEY_SQL} AND {_IS_ACTIONABLE_SQL})"
    ).selectExpr("*", reason_sql)


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest valid revision per key, breaking ties by highest id. Withdrawals get a null supply."""
    revision_struct = """struct(
        issued_at,
        revision_id,
        withdrawn IS TRUE AS withdrawn,
        IF(withdrawn IS TRUE, NULL, workforce_supply) AS workforce_supply)"""
    latest_df = (
        get_valid_revisions(revisions_df)
        .groupBy(*KEY_COLUMNS)
        .agg(F.expr(f"max({revision_struct}) AS latest"))
    )
    return latest_df.select(*KEY_COLUMNS, "latest.*")


def filter_newer_revisions(latest_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Filter the output of `get_latest_revisions` to revisions newer than the stored row, which is added as `stored`.

    Both inputs have one row per key. Any revision supersedes a stored row that has never been revised.
    """
    current_df = stored_df.selectExpr(
        *KEY_COLUMNS, f"struct(* EXCEPT ({', '.join(KEY_COLUMNS)})) AS stored"
    )
    is_newer = "stored.revision_id IS NULL OR (issued_at, revision_id) > (stored.issued_at, stored.revision_id)"
    return latest_df.join(current_df, list(KEY_COLUMNS), "left").filter(is_newer)
