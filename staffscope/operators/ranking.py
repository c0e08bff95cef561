"""Deduplicate, rank and number rows within groups without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions.names import quote_identifiers, quote_identifier
from staffscope.operators.joins import join_lookup
from staffscope.workspace import materialize


def dedupe_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    count_as: str | None = None,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the smallest `order_by` per key. Null keys compare equal; with no keys, all rows are kept.

    This uses an aggregation, so duplicates are combined before the shuffle, and no sort is needed if all non-key
    columns are numeric. `count_as` adds each key's input row count, and the `summed` columns are summed per key.
    """
    if not keys:
        return df.withColumn(count_as, F.lit(1).cast("bigint")) if count_as else df
    order_col = quote_identifier(order_by)
    value_cols = quote_identifiers(
        name for name in df.columns if name not in (*keys, order_by, *summed)
    )
    deduped_df = df.groupBy(*quote_identifiers(keys)).agg(
        F.expr(f"min({order_col}) AS {order_col}"),
        *[F.expr(f"min_by({name}, {order_col}) AS {name}") for name in value_cols],
        *[F.expr(f"sum({name}) AS {name}") for name in quote_identifiers(summed)],
        F.expr("count(*) AS _rows"),
    )
    return deduped_df.selectExpr(
        *quote_identifiers(df.columns),
        *([f"_rows AS {quote_identifier(count_as)}"] if count_as else []),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Spark applies the limit per partition before the shuffle."""
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(*quote_identifiers(keys)).orderBy(*sort_order)
        ),
    )
    return ranked_df.filter(f"{quote_identifier(rank_col)} <= {n}")


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, ordered by `order_by`. Scales to groups of any size.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, numbered within each
    partition, and offset by the group's row count in earlier partitions. Materializing fixes the partition
    boundaries, which are sampled and could otherwise differ between the two reads.
    """
    key_cols = quote_identifiers(keys)
    partitioned_df = materialize(
        df.repartitionByRange(*key_cols, quote_identifier(order_by)).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    cumulative_window = Window.partitionBy(*key_cols).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*key_cols, "_slice")
        .agg(F.count("*").alias("_rows"))
        .select(
            *key_cols,
            "_slice",
            (F.sum("_rows").over(cumulative_window) - F.col("_rows")).alias("_offset"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*key_cols, "_slice").orderBy(quote_identifier(order_by))
    )
    numbered_df = join_lookup(
        partitioned_df.withColumn("_place", local_row_number),
        offsets_df,
        [*keys, "_slice"],
        match_nulls=True,
    )
    return numbered_df.selectExpr(
        *quote_identifiers(df.columns),
        f"_offset + _place AS {quote_identifier(output_col)}",
    )
