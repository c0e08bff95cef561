"""Solver for a second set of fixed effects after the first has been absorbed.

The input is a table of cells, one per `unit` (such as a region) and `level` (such as a profession), with the row
counts `n` of the cell and `unit_n` of its unit. For each variable, the level effects e satisfy

    level_n * e[level] - sum over the level's cells of n * (mean of e in the cell's unit) = total[level]

where `total` sums the variable after centring within units. The system is singular, since the two sets of effects
are only identified up to a constant, but all solutions give the same fitted values.

The solver uses matrix-free block conjugate gradients (O'Leary 1980). Each iteration makes one pass over the cached
cells to multiply the matrix by a block of search directions, reducing the remaining dimension by about the block width.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.operators.array_sums import sum_over_partitions
from staffscope.workspace import cached

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These limits cap the block of search directions, the only data sent to every task, at about 50 MB.
MAX_LEVELS = 100_000
_BLOCK_WIDTH = 64

_ZERO_EIGENVALUE_TOLERANCE = 1e-13
_RELATIVE_RESIDUAL_TOLERANCE = 1e-11


def solve_level_effects(
    cells_df: DataFrame, levels_df: DataFrame, sums_of_squares: list[float]
) -> DataFrame:
    """Add `effect<i>` to `levels_df`, which holds `level`, `level_n` and one `total<i>` per variable.

    `sums_of_squares` has one entry per variable and is used to normalise the right-hand sides.
    """
    spark, levels_table = cells_df.sparkSession, levels_df.limit(
        MAX_LEVELS + 1
    ).toArrow().sort_by("level")
    if len(levels_table) > MAX_LEVELS:
        raise InputError(
            f"The second effect has over {MAX_LEVELS} levels; only the first may have any number"
        )
    preconditioner = 1 / np.sqrt(levels_table["level_n"].to_numpy())
    level_index_df = spark.createDataFrame(
        pa.table(
            {
                "level": levels_table["level"],
                "place": range(len(levels_table)),
                "balance": preconditioner,
            }
        )
    )
    units_df = (
        cells_df.join(F.broadcast(level_index_df), "level")
        .groupBy("unit")
        .agg(
            F.expr(
                "collect_list(struct(place, n * balance / sqrt(unit_n) AS weight)) AS cells"
            )
        )
    )
    norms = np.sqrt(sums_of_squares)
    totals = np.column_stack(
        [
            levels_table[f"total{i}"].to_numpy() * preconditioner
            for i in range(len(sums_of_squares))
        ]
    )
    with cached(units_df.select("cells")) as cached_df:
        solution = _block_conjugate_gradients(
            lambda block: block
            - sum_over_partitions(
                cached_df, partial(_compute_unit_contributions, block), block.shape
            ),
            totals / np.where(norms > 0, norms, np.inf),
        )
    for i, effects in enumerate((solution * norms).T):
        levels_table = levels_table.append_column(
            f"effect{i}", pa.array(effects * preconditioner)
        )
    return spark.createDataFrame(levels_table)


def _compute_unit_contributions(
    block: np.ndarray, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the contribution of this batch's units to the system's second term, for each direction in `block`."""
    level_indices, weights = (
        field.to_numpy() for field in batch["cells"].flatten().flatten()
    )
    unit_indices = batch["cells"].value_parent_indices().to_numpy()
    unit_means = (
        np.bincount(unit_indices, weights * direction[level_indices])
        for direction in block.T
    )
    yield np.column_stack(
        [
            np.bincount(level_indices, weights * means[unit_indices], len(block))
            for means in unit_means
        ]
    )


def _block_conjugate_gradients(
    matmul: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric system with eigenvalues in [0, 1] for several right-hand sides with norm at most 1.

    Each block holds the residuals, padded with the previous block's matrix products (random directions initially).
    """
    solution = np.zeros_like(rhs)
    residuals = rhs
    recent_blocks = []
    products = np.random.default_rng(0).standard_normal((len(rhs), _BLOCK_WIDTH))
    for _ in range(len(rhs) + _BLOCK_WIDTH):
        residual_norms = np.linalg.norm(residuals, axis=0)
        unconverged = residual_norms > _RELATIVE_RESIDUAL_TOLERANCE
        if not unconverged.any():
            return solution
        candidates = np.hstack(
            [residuals[:, unconverged] / residual_norms[unconverged], products]
        )
        for previous_block, previous_products in recent_blocks:
            candidates = candidates - previous_block @ (
                previous_products.T @ candidates
            )
        residual_directions, padding = np.hsplit(candidates, [unconverged.sum()])
        residual_directions = _orthonormalize(residual_directions)
        padding = _orthonormalize(
            padding - residual_directions @ (residual_directions.T @ padding)
        )
        block = np.linalg.qr(
            np.hstack([residual_directions, padding])[:, :_BLOCK_WIDTH]
        ).Q

        products = matmul(block) if block.size else block
        eigenvalues, eigenvectors = np.linalg.eigh(block.T @ products)
        conjugate_transform = eigenvectors[
            :, eigenvalues > _ZERO_EIGENVALUE_TOLERANCE
        ] / np.sqrt(eigenvalues[eigenvalues > _ZERO_EIGENVALUE_TOLERANCE])
        if not conjugate_transform.size:
            return solution
        block = block @ conjugate_transform
        products = products @ conjugate_transform
        step_sizes = block.T @ residuals
        solution = solution + block @ step_sizes
        residuals = residuals - products @ step_sizes
        recent_blocks = [*recent_blocks[-1:], (block, products)]
    raise ArithmeticError("The effects did not settle")


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for `vectors` by descending singular value, dropping negligible directions."""
    basis, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    return basis[:, singular_values > 1e-9]
