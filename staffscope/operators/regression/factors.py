"""Single-pass least squares using mergeable triangular factors.

The R factor of a QR decomposition summarises any number of rows, and factorising several stacked factors gives the
factor of all their rows (Demmel, Grigori, Hoemmen and Langou, "Communication-optimal parallel and sequential QR and LU
factorizations", 2012). With the target as the last variable, the last diagonal entry is the residual norm.
Computing that from cross-products instead would suffer catastrophic cancellation when the fit is close.

Variables are indexed as in `moments`. Each factor is stored as a flat array in row-major order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffscope.functions.names import quote_identifiers
from staffscope.operators.regression.moments import (
    COLLINEARITY_TOLERANCE,
    matrix_entry_name,
    upper_triangle_indices,
)

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Residuals below this tolerance, relative to the terms being subtracted, are treated as rounding error in an exact fit.
_ROUNDING_TOLERANCE = 1e-14
_ROWS_PER_CHUNK = 1 << 18


def compute_group_factors(
    df: DataFrame, model_keys: Sequence[str], effect_col: str, size: int
) -> DataFrame:
    """Return one row per model and `effect_col` value, with its row count `n` and each variable's `mean<i>`.

    Only some of a model's output rows have a `factor`. Stacked, these represent all of the model's input rows, centred
    on their group means. Each task pre-aggregates by group before the shuffle, and the partial aggregates are merged
    as a stream, so a whole group never has to fit in memory.
    """
    keys = [*model_keys, effect_col]

    def build_schema(*fields: str) -> StructType:
        return StructType(
            [*[df.schema[key] for key in keys], *StructType.fromDDL(", ".join(fields))]
        )

    summaries_df = df.mapInArrow(
        partial(_summarise_batches, keys, size),
        build_schema("n bigint", "means array<double>", "factor array<double>"),
    )
    sorted_df = summaries_df.repartition(*quote_identifiers(keys)).sortWithinPartitions(
        *quote_identifiers(keys)
    )
    mean_fields = [f"mean{i} double" for i in range(size)]
    return sorted_df.mapInArrow(
        partial(_merge_sorted_summaries, keys, size),
        build_schema("n bigint", *mean_fields, "factor array<double>"),
    )


def solve_from_factors(
    factors: Column, mean_squares: Column, num_slopes: int
) -> Column:
    """Solve a model from its factors, returning a struct of `kept<i>`, `slope<i>`, the `inverse` Gram matrix and `sse`.

    A slope that is collinear with earlier ones is dropped and set to zero, as are its row and column of the inverse.
    `mean_squares` holds each variable's sum of squared group means over all rows, used to estimate rounding error.
    """
    field_names = [
        f"{prefix}{i}" for prefix in ("kept", "slope") for i in range(num_slopes)
    ]
    field_names += [
        *[
            matrix_entry_name(i, j, "inverse")
            for i, j in upper_triangle_indices(num_slopes)
        ],
        "sse",
    ]
    schema_ddl = ", ".join(
        f"{name} {'boolean' if index < num_slopes else 'double'}"
        for index, name in enumerate(field_names)
    )

    def solve(stacked_factors: pa.Array, mean_square_lists: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _solve(
                stacked_factors, _lists_to_matrices(mean_square_lists, num_slopes + 1)
            ),
            field_names,
        )

    return F.arrow_udf(solve, schema_ddl)(factors, mean_squares)


def compute_triangular_factors(
    rows: np.ndarray, bounds: np.ndarray, collinearity_tolerance: float = 0.0
) -> np.ndarray:
    """Compute the R factor of each group `rows[bounds[g]:bounds[g + 1]]` using vectorised modified Gram-Schmidt.

    Any variable but the last is skipped, leaving a row of zeros, if the fraction of its sum of squares that earlier
    variables leave unexplained is at most `collinearity_tolerance`.
    """
    variables = rows.T.copy()
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    thresholds = collinearity_tolerance * np.add.reduceat(variables**2, starts, axis=1)
    thresholds[-1] = 0
    factors = np.zeros((len(starts), len(variables), len(variables)))
    for j, variable in enumerate(variables):
        products = np.add.reduceat(variable * variables[j:], starts, axis=1)
        coefficients = np.divide(
            products,
            products[0],
            out=np.zeros_like(products),
            where=products[0] > thresholds[j],
        )
        factors[:, j, j:] = (coefficients * np.sqrt(products[0])).T
        variables[j + 1 :] -= np.repeat(coefficients[1:], lengths, axis=1) * variable
    return factors


def _summarise_batches(
    keys: Sequence[str], size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        rows, bounds = _group_by_keys(table, keys)
        values = np.column_stack([rows[f"x{i}"].to_numpy() for i in range(size)])
        counts = np.ones(len(rows), np.int64)
        empty_factors = np.zeros((len(rows), 0, size))
        yield from _merge_group_partials(
            rows.select(keys), bounds, counts, values, empty_factors
        ).to_batches()


def _merge_sorted_summaries(
    keys: Sequence[str], size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge summaries by key. The input is sorted, so only a batch's last group can continue into the next batch."""
    pending = []
    for batch in filter(len, batches):
        partials, bounds = _group_by_keys(
            pa.concat_tables([*pending, pa.Table.from_batches([batch])]), keys
        )
        means = _lists_to_matrices(partials["means"], size)
        factors = _lists_to_matrices(partials["factor"], size, size)
        groups = _merge_group_partials(
            partials.select(keys), bounds, partials["n"].to_numpy(), means, factors
        ).cast(batch.schema)
        pending = [groups[-1:]]
        yield from _finalize_groups(groups[:-1], keys, size)
    for group in pending:
        yield from _finalize_groups(group, keys, size)


def _merge_group_partials(
    keys: pa.Table,
    bounds: np.ndarray,
    counts: np.ndarray,
    means: np.ndarray,
    factors: np.ndarray,
) -> pa.Table:
    """Merge each group's partial aggregates, stacking each factor with a row for its deviation from the group means.

    Offsets are relative to the group's first partial, so a variable that is constant in the group gets exact zeros.
    """
    starts, lengths = bounds[:-1], np.diff(bounds)
    group_counts = np.add.reduceat(counts, starts)
    offsets = means - np.repeat(means[starts], lengths, axis=0)
    mean_offsets = (
        np.add.reduceat(np.ascontiguousarray(offsets.T) * counts, starts, axis=1)
        / group_counts
    ).T
    weighted_deviations = np.sqrt(counts)[:, None] * (
        offsets - np.repeat(mean_offsets, lengths, axis=0)
    )
    stacked = np.concatenate([weighted_deviations[:, None], factors], axis=1)
    merged = compute_triangular_factors(
        stacked.reshape(-1, means.shape[1]), bounds * stacked.shape[1]
    )
    return _append_columns(
        keys.take(starts),
        n=group_counts,
        means=_matrices_to_lists(means[starts] + mean_offsets),
        factor=_matrices_to_lists(merged),
    )


def _finalize_groups(
    groups: pa.Table, keys: Sequence[str], size: int
) -> list[pa.RecordBatch]:
    """Expand the means into columns, and store each model's merged factor on its first group."""
    if not len(groups):
        return []
    groups, bounds = _group_by_keys(groups, keys[:-1])
    model_factors = _matrices_to_lists(
        compute_triangular_factors(
            _lists_to_matrices(groups["factor"], size), bounds * size
        )
    )
    factor_indices = pc.index_in(
        pa.array(np.arange(len(groups))), pa.array(bounds[:-1])
    )
    mean_columns = {
        f"mean{i}": mean
        for i, mean in enumerate(_lists_to_matrices(groups["means"], size).T)
    }
    return _append_columns(
        groups.select([*keys, "n"]),
        **mean_columns,
        factor=model_factors.take(factor_indices),
    ).to_batches()


def _solve(stacked_factors: pa.Array, mean_squares: np.ndarray) -> list[np.ndarray]:
    """Compute the struct fields for `solve_from_factors`, each as an array with one value per model."""
    size = mean_squares.shape[1]
    bounds = np.append(
        0, np.cumsum(pc.list_value_length(stacked_factors).to_numpy() // size)
    )
    factors = compute_triangular_factors(
        _lists_to_matrices(stacked_factors, size), bounds, COLLINEARITY_TOLERANCE
    )
    slope_mask = factors.diagonal(axis1=1, axis2=2)[:, :-1] > 0
    matrix_mask = slope_mask[:, :, None] & slope_mask[:, None, :]
    r_inverse = (
        np.linalg.inv(np.where(matrix_mask, factors[:, :-1, :-1], np.eye(size - 1)))
        * matrix_mask
    )
    slopes = (r_inverse @ factors[:, :-1, -1:])[:, :, 0]
    gram_inverse = r_inverse @ r_inverse.transpose(0, 2, 1)

    norms = np.sqrt(mean_squares + (factors**2).sum(axis=1))
    residual_norm = factors[:, -1, -1]
    noise_floor = _ROUNDING_TOLERANCE * (
        norms[:, -1] + (np.abs(slopes) * norms[:, :-1]).sum(axis=1)
    )
    return [
        *slope_mask.T,
        *slopes.T,
        *gram_inverse[:, *np.triu_indices(size - 1)].T,
        np.where(residual_norm <= noise_floor, 0, residual_norm**2),
    ]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _group_by_keys(table: pa.Table, keys: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    """Return the table with each group contiguous, in order of first occurrence, and the group boundaries."""
    group_ids = np.zeros(len(table), np.int64)
    for key in keys:
        codes = (
            table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )
        group_ids = (
            pa.array(group_ids * len(table) + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return table.take(np.argsort(group_ids, kind="stable")), np.append(
        0, np.cumsum(np.bincount(group_ids))
    )


def _lists_to_matrices(lists: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, *shape)


def _matrices_to_lists(matrices: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrices.size + 1, matrices[0].size, np.int32), matrices.ravel()
    )


def _append_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        [*table.columns, *columns.values()], [*table.column_names, *columns]
    )
