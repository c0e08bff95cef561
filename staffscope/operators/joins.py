"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.names import column, quote_identifier
from staffscope.operators.tables import drop_null_rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a table of facts about the keys onto `rows`. Null keys match each other only if `match_nulls`.

    Lookups grow with the data, so none is broadcast by hand: adaptive execution does that when the measured size
    allows, and otherwise splits the partition of a hot key over several tasks. It can split only if both sides
    come straight from a shuffle, which a lookup just aggregated by the same keys would skip. Comparing the keys
    null-safely gives both sides that shuffle.
    """
    if not match_nulls:
        lookup = drop_null_rows(lookup, keys)
    twins = {name: f"_lookup_key_{place}" for place, name in enumerate(keys)}
    same_keys = " AND ".join(
        f"{quote_identifier(name)} <=> {twin}" for name, twin in twins.items()
    )
    return rows.join(lookup.withColumnsRenamed(twins), F.expr(same_keys), how).drop(
        *twins.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Give each row the columns of its group's summary row. With no keys, the one row is a scalar subquery."""
    if keys:
        return join_lookup(rows, summary, keys, "left", match_nulls=True)
    whole = summary.selectExpr("struct(*) AS _summary").scalar()
    return rows.withColumn("_summary", whole).select("*", "_summary.*").drop("_summary")


def filter_by_allow_list(
    df: DataFrame, name: str, allowed: DataFrame | Collection[str]
) -> DataFrame:
    """Keep the rows whose label is on an allow-list, given as values or as a one-column table."""
    if isinstance(allowed, DataFrame):
        return join_lookup(df, allowed.toDF(name), [name], "left_semi")
    return df.filter(column(name).isin(*allowed))
