"""Grid search for the smoothing weights that minimise the one-step-ahead sum of squared errors (SSE).

This is the only forecasting step that runs outside the JVM: it evaluates several hundred weight pairs per series,
vectorised with NumPy over each Arrow batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from staffscope.functions.names import quote_identifiers

# Serialise this module's functions by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Conventional default weights for level and trend, used unless another pair fits measurably better.
DEFAULT_ALPHA = 0.3
DEFAULT_BETA = 0.1

GRID_STEPS = 20
_GRID_ALPHA, _GRID_BETA = (
    np.indices((GRID_STEPS + 1, GRID_STEPS + 1)).reshape(2, -1) / GRID_STEPS
)
_DEFAULT_PAIR_INDEX = round(DEFAULT_ALPHA * GRID_STEPS) * (GRID_STEPS + 1) + round(
    DEFAULT_BETA * GRID_STEPS
)

# After the coarse search, refine the best pair with successively finer 5 x 5 grids centred on it.
_NEARBY_ALPHA, _NEARBY_BETA = np.indices((5, 5)).reshape(2, -1) - 2
_CENTRE_PAIR_INDEX = 12
_REFINEMENT_STEP_SIZES = (0.02, 0.005, 0.00125, 0.0003125)

# Errors within these tolerances are tied, so that floating-point summation order can't change the selected pair.
_RELATIVE_TIE, _ABSOLUTE_TIE = 1e-10, 1e-15

# Series per block; small enough for the working arrays to fit in the CPU cache.
_BLOCK_SIZE = 64

_RESULT_TYPE = (
    "struct<alpha: double, beta: double, undetermined: boolean, overflowed: boolean>"
)


def _blocks(series: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of equal-length series as (row indices, matrix of second differences)."""
    lengths = series.value_lengths().fill_null(0).to_numpy()
    values = series.flatten().to_numpy(zero_copy_only=False)
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths >= 3]):
        row_indices = np.flatnonzero(lengths == length)
        for block in np.array_split(row_indices, -(-len(row_indices) // _BLOCK_SIZE)):
            yield block, np.diff(values[offsets[block, None] + np.arange(length)], n=2)


def _compute_sse(
    differences: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Compute the one-step-ahead SSE per series and weight pair, returning infinity on overflow.

    Level and trend cancel out of the recurrence: each error is the series' second difference plus a weighted sum
    of the previous two errors.
    """
    lag1_coef = 2 - alpha * (1 + beta)
    lag2_coef = alpha - 1
    sse, lag1_error, lag2_error = np.zeros((3, len(differences), alpha.shape[-1]))
    for difference in differences.T:
        lag2_error *= lag2_coef
        lag2_error += lag1_coef * lag1_error
        lag2_error += difference[:, None]
        lag1_error, lag2_error = lag2_error, lag1_error
        sse += lag1_error * lag1_error
    return np.where(np.isnan(sse), np.inf, sse)


def _select_best_pair(sse: np.ndarray, preferred_index: int) -> np.ndarray:
    is_best = (
        sse <= sse.min(axis=1, keepdims=True) * (1 + _RELATIVE_TIE) + _ABSOLUTE_TIE
    )
    return np.where(
        is_best[:, preferred_index], preferred_index, is_best.argmax(axis=1)
    )


def _grid_search(series: pa.Array) -> pa.Array:
    alphas, betas = np.full((2, len(series)), np.nan)
    undetermined, overflowed = np.zeros((2, len(series)), dtype=bool)
    with np.errstate(over="ignore", invalid="ignore"):
        for row_indices, differences in _blocks(series):
            sse = _compute_sse(differences, _GRID_ALPHA, _GRID_BETA)
            max_sse = sse.max(axis=1)
            undetermined[row_indices], overflowed[row_indices] = (
                max_sse <= _ABSOLUTE_TIE,
                np.isinf(max_sse),
            )
            best_index = _select_best_pair(sse, _DEFAULT_PAIR_INDEX)
            alpha, beta = _GRID_ALPHA[best_index, None], _GRID_BETA[best_index, None]
            for step_size in _REFINEMENT_STEP_SIZES:
                alpha = np.clip(alpha + step_size * _NEARBY_ALPHA, 0, 1)
                beta = np.clip(beta + step_size * _NEARBY_BETA, 0, 1)
                best_index = _select_best_pair(
                    _compute_sse(differences, alpha, beta), _CENTRE_PAIR_INDEX
                )[:, None]
                alpha, beta = np.take_along_axis(
                    alpha, best_index, 1
                ), np.take_along_axis(beta, best_index, 1)
            alphas[row_indices], betas[row_indices] = alpha[:, 0].round(9), beta[
                :, 0
            ].round(9)
    return pa.StructArray.from_arrays(
        [alphas, betas, undetermined, overflowed],
        names=["alpha", "beta", "undetermined", "overflowed"],
        mask=pa.array(np.isnan(alphas)),
    )


def find_best_weights(values: Column) -> Column:
    """Return the optimal `alpha` and `beta` in [0, 1] for an array of values, or null for a null array.

    `undetermined` is true if every pair fits exactly, and `overflowed` is true if the SSE overflowed for any pair.
    """
    return F.arrow_udf(_grid_search, _RESULT_TYPE)(values)


def _compute_pooled_sse(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per batch and group: series count, point count and total SSE for every grid pair."""
    for batch in batches:
        indexed_table = pa.table(batch).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        groups = indexed_table.group_by(keys, use_threads=False).aggregate(
            [("_row", "list"), ("_points", "sum")]
        )
        rows_by_group = groups["_row_list"].combine_chunks()
        group_ids = np.empty(len(batch), dtype=np.int64)
        group_ids[rows_by_group.flatten().to_numpy()] = (
            rows_by_group.value_parent_indices().to_numpy()
        )
        group_sse = np.zeros((len(groups), len(_GRID_ALPHA)))
        with np.errstate(over="ignore", invalid="ignore"):
            for row_indices, differences in _blocks(batch["_values"]):
                np.add.at(
                    group_sse,
                    group_ids[row_indices],
                    _compute_sse(differences, _GRID_ALPHA, _GRID_BETA),
                )
        totals = {
            "series_count": rows_by_group.value_lengths().cast(pa.int64()),
            "point_count": groups["_points_sum"],
            "_errors": pa.array(list(group_sse), pa.list_(pa.float64())),
        }
        yield from pa.table({name: groups[name] for name in keys} | totals).to_batches()


def find_pooled_weights(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the grid pair (`alpha`, `beta`) that minimises the total `sse` over all series in each group.

    SSE is additive across series, so each task pre-aggregates and only one error grid per batch and group is shuffled.
    """
    group_cols = quote_identifiers(by)
    values_df = series.selectExpr(
        *group_cols, "points.value AS _values", "size(points) AS _points"
    )
    schema = StructType([values_df.schema[name] for name in by])
    schema.add("series_count", LongType()).add("point_count", LongType()).add(
        "_errors", ArrayType(DoubleType())
    )
    pair_sse_df = (
        values_df.mapInArrow(partial(_compute_pooled_sse, list(by)), schema)
        .selectExpr("*", "posexplode(_errors) AS (_pair, sse)")
        .groupBy(*group_cols, "_pair")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("series_count", "point_count", "sse")
            ]
        )
    )
    best_df = pair_sse_df.groupBy(*group_cols, "series_count", "point_count").agg(
        F.expr("min(struct(sse, _pair)) AS _best")
    )
    return best_df.selectExpr(
        *group_cols,
        "series_count",
        "point_count",
        f"(_best._pair div {GRID_STEPS + 1}) / {GRID_STEPS} AS alpha",
        f"mod(_best._pair, {GRID_STEPS + 1}) / {GRID_STEPS} AS beta",
        "_best.sse",
    )
