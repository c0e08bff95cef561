"""Exact quantiles for groups too large for a single task.

Spark's `percentile` collects a group's distinct values in a single task. Clamping the values to a range that
contains the target ranks preserves the result while collapsing everything outside the range into two values.
Quantile sketches, which have bounded rank error, first narrow that range until it holds few values, and the exact
aggregate then runs on the clamped column. Only the sketches and the values in the final range are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.formulas import literal
from staffscope.functions.names import quote_identifiers, quote_identifier
from staffscope.operators.joins import join_group_summary
from staffscope.workspace import materialize, materialize_with_metrics

VALUES_PER_TASK = 250_000

_SPLITS_PER_PASS = 250
_SKETCH_ACCURACY = 4 * _SPLITS_PER_PASS
# Each pass keeps the buckets containing the target ranks, plus one on each side for sketch error: fewer than 5 total.
_SHRINK_FACTOR_PER_PASS = _SPLITS_PER_PASS // 5
_MAX_BROADCAST_RANGES = 100_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    row_count: int | None = None,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute `value_count` and the named, linearly interpolated `quantiles` for each group with non-null values.

    Values must be finite or null. `df` is read several times, so materialize it if it is expensive to compute.
    Pass `row_count` if known, so that small tables can skip the scan that computes group sizes.
    """
    values_df = df.selectExpr(
        *quote_identifiers(keys), f"double({quote_identifier(value_col)}) AS _value"
    ).filter("_value IS NOT NULL")
    value_exprs = ["_value"] * len(quantiles)
    if row_count is None or row_count > values_per_task:
        ranges_df = _find_large_group_ranges(
            values_df, keys, list(quantiles.values()), values_per_task
        )
        if ranges_df is not None:
            values_df = join_group_summary(values_df, ranges_df, keys)
            value_exprs = [
                f"greatest(least(_value, _high{i}), _low{i})"
                for i in range(len(quantiles))
            ]
    quantile_exprs = [
        f"percentile({x}, {literal(q)}) AS {quote_identifier(name)}"
        for x, (name, q) in zip(value_exprs, quantiles.items())
    ]
    return values_df.groupBy(*quote_identifiers(keys)).agg(
        F.expr("count(*) AS value_count"), *map(F.expr, quantile_exprs)
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass, with a relative rank error of at most 1 / `accuracy`."""
    probabilities_sql = ", ".join(f"{literal(q)}" for q in quantiles.values())
    sketch_df = (
        df.filter(f"{quote_identifier(value_col)} IS NOT NULL")
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"percentile_approx({quote_identifier(value_col)}, array({probabilities_sql}), {accuracy}) AS _found"
            ),
        )
    )
    quantile_exprs = [
        f"_found[{i}] AS {quote_identifier(name)}" for i, name in enumerate(quantiles)
    ]
    return sketch_df.selectExpr(
        *quote_identifiers(keys), "value_count", *quantile_exprs
    )


def _find_large_group_ranges(
    values_df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[float],
    values_per_task: int,
) -> DataFrame | None:
    """Bound each quantile of each oversized group by a range that fits in one task. Return None if all groups fit."""
    large_groups_df = (
        values_df.groupBy(*quote_identifiers(keys))
        .agg(F.expr("count(*) AS _size"))
        .filter(f"_size > {values_per_task}")
    )
    initial_bounds = [
        bound
        for i in range(len(quantiles))
        for bound in (f"double('-inf') AS _low{i}", f"double('inf') AS _high{i}")
    ]
    ranges_df, metrics = materialize_with_metrics(
        large_groups_df.selectExpr("*", *initial_bounds),
        groups=F.count("*"),
        largest=F.max("_size"),
    )
    if not metrics["groups"]:
        return None

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return (
            F.broadcast(df)
            if keys and metrics["groups"] <= _MAX_BROADCAST_RANGES
            else df
        )

    remaining_count = metrics["largest"]
    while remaining_count > values_per_task:
        ranges_df = materialize(
            _narrow_ranges(values_df, broadcast_if_small(ranges_df), keys, quantiles)
        )
        remaining_count //= _SHRINK_FACTOR_PER_PASS
    return broadcast_if_small(ranges_df)


def _narrow_ranges(
    values_df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[float],
) -> DataFrame:
    """Split each range into roughly equal-frequency buckets and keep those around the target ranks."""
    probabilities_sql = ", ".join(
        f"{literal(split / _SPLITS_PER_PASS)}" for split in range(_SPLITS_PER_PASS + 1)
    )
    agg_exprs, bound_exprs = [], []
    for i, quantile in enumerate(quantiles):
        in_range = f"_value > _low{i} AND _value < _high{i}"
        agg_exprs += [
            f"count_if(_value <= _low{i}) AS _below{i}",
            f"count_if({in_range}) AS _inside{i}",
            f"percentile_approx(IF({in_range}, _value, NULL), array({probabilities_sql}), {_SKETCH_ACCURACY}) AS _cuts{i}",
        ]
        rank = f"{literal(quantile)} * (_size - 1) - _below{i}"
        lower_index = f"least(floor(floor({rank}) * {_SPLITS_PER_PASS} / greatest(_inside{i}, 1)) - 1, {_SPLITS_PER_PASS})"
        upper_index = f"greatest(ceil((ceil({rank}) + 1) * {_SPLITS_PER_PASS} / greatest(_inside{i}, 1)) + 1, 0)"
        bound_exprs += [
            f"coalesce(get(_cuts{i}, try_cast({lower_index} AS int)), _low{i}) AS _low{i}",
            f"coalesce(get(_cuts{i}, try_cast({upper_index} AS int)), _high{i}) AS _high{i}",
        ]
    large_group_values_df = join_group_summary(values_df, ranges_df, keys).filter(
        "_size IS NOT NULL"
    )
    sketch_df = large_group_values_df.groupBy(
        *quote_identifiers(ranges_df.columns)
    ).agg(*map(F.expr, agg_exprs))
    return sketch_df.selectExpr(*quote_identifiers(keys), "_size", *bound_exprs)
