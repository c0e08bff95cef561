"""Exact top-k inner product search over sparse integer vectors, using term-at-a-time scoring.

Queries and candidates are partitioned into blocks of bounded size, and every query block is paired with every candidate
block, so neither side is broadcast. For each pair, the candidates are indexed into posting lists, each term's weighted
postings are accumulated into dense score arrays, and the top k per query are selected. A ranking window then merges
the results of all block pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.names import column
from staffscope.llm.batches import column_to_array
from staffscope.llm.ragged import from_lists, look_up, element_row_indices, find_runs
from staffscope.llm.shards import compute_group_count, measure
from staffscope.operators.ranking import top_n_per_group

_SCORES_PER_TILE = 1 << 17


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize float vectors to the search input schema: `id`, `terms` and `weights`, each weight floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    projected = vectors.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    valid_vectors = projected.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    weights_expr = f"transform(vector, x -> floor({scale} * x)) AS weights"
    return valid_vectors.selectExpr(
        "id", "transform(vector, (x, place) -> place) AS terms", weights_expr
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_weights: int = 1 << 19,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank` (1-based), `id` and `score`.

    Both inputs need a non-null `id` and equal-length integer arrays `terms` (distinct) and `weights`. Missing terms
    have weight 0, so vectors may differ in length or be empty. Ties are broken by ascending id, and `exclude_self`
    skips candidates with the query's id. Duplicate candidate rows are ranked separately. Duplicate query rows are
    deduplicated, and different queries with the same id share one ranking. If either input is empty, so is the result.
    Scores are exact; one that overflows 64 bits fails the job with an `OverflowError`.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    columns = [
        "bigint(id) id",
        "cast(terms AS array<bigint>) terms",
        "cast(weights AS array<bigint>) weights",
    ]
    queries = queries.selectExpr(*columns).distinct()
    candidates = candidates.selectExpr(*columns)
    row_hash = F.xxhash64("id", "terms", "weights")
    row_size = F.size("weights") + 1
    num_query_blocks = max(
        -(-(queries.agg(F.sum(row_size)).first()[0] or 0) // block_weights), 1
    )
    candidate_size, duplicate_size = measure(candidates, row_hash, row_size)
    num_candidate_blocks = compute_group_count(
        candidates.sparkSession, candidate_size, block_weights
    )
    if duplicate_size > block_weights:
        candidates = _limit_duplicate_candidates(candidates, k)

    def group_by_block_pair(
        df: DataFrame,
        block_column: str,
        num_blocks: int,
        other_column: str,
        num_other_blocks: int,
    ):
        bucketed = df.withColumn(
            block_column, F.pmod(row_hash, F.lit(num_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_column, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    query_groups = group_by_block_pair(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_groups = group_by_block_pair(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    local_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        partial(_search_block_pair, k=k, exclude_self=exclude_self),
        "query_id bigint, id bigint, score bigint",
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [F.desc("score"), F.asc("id")], k, "rank"
    )
    return global_top_k.select("query_id", "rank", "id", "score")


def _limit_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Cap identical rows at `k` copies to limit skew: they all hash to one block, and at most `k` can be ranked."""
    row_counts = candidates.groupBy(*candidates.columns).count()
    return row_counts.selectExpr(
        "*", f"explode(sequence(1, least(count, {k}))) AS copy"
    ).drop("count", "copy")


class _InvertedIndex:
    """Inverted index over vectors: posting list i holds the rows in which `terms[i]` has a non-zero weight."""

    def __init__(self, vectors: pa.Table, dtype: type):
        terms, bounds = from_lists(column_to_array(vectors, "terms"))
        weights, _ = from_lists(column_to_array(vectors, "weights"))
        nonzero = np.flatnonzero(weights)
        order = nonzero[np.argsort(terms[nonzero], kind="stable")]
        self.terms, self.bounds = find_runs(terms[order])
        self.rows = element_row_indices(bounds)[order]
        self.weights = weights[order].astype(dtype)
        self.row_count = len(vectors)


def _search_block_pair(
    queries: pa.Table, candidates: pa.Table, *, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("id")
        score_bound = _max_l2_norm(queries) * _max_l2_norm(candidates)
        dtype = np.int32 if score_bound < 2**30 else np.int64
        candidate_ids = candidates["id"].to_numpy()
        postings = _InvertedIndex(candidates, dtype)
        tile_rows = max(_SCORES_PER_TILE // len(candidate_ids), 1)
        for start in range(0, len(queries), tile_rows):
            tile = queries.slice(start, tile_rows)
            query_ids = tile["id"].to_numpy()
            scores = _compute_inner_products(_InvertedIndex(tile, dtype), postings)
            is_eligible = (query_ids[:, None] != candidate_ids) | (not exclude_self)
            if score_bound >= 2**62:
                _require_no_overflow(scores, is_eligible, tile, candidates)
            rows, columns = _select_top_k(scores, is_eligible, k)
            results.append(
                np.stack(
                    [query_ids[rows], candidate_ids[columns], scores[rows, columns]]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])


def _require_no_overflow(
    scores: np.ndarray, is_eligible: np.ndarray, queries: pa.Table, candidates: pa.Table
) -> None:
    """Raise if a score overflowed. A wrapped sum is off by a multiple of 2^64, which recomputing in floats reveals."""
    approx_scores = _compute_inner_products(
        _InvertedIndex(queries, np.float64), _InvertedIndex(candidates, np.float64)
    )
    rows, columns = np.nonzero(is_eligible & (np.abs(approx_scores - scores) > 2.0**63))
    if len(rows):
        pair = f"{queries['id'][rows[0]]} and {candidates['id'][columns[0]]}"
        raise OverflowError(
            f"The inner product of the vectors {pair} doesn't fit 64 bits."
        )


def _max_l2_norm(vectors: pa.Table) -> float:
    """Return the largest L2 norm of the vectors. The product of two such norms bounds every partial inner product."""
    weights, bounds = from_lists(column_to_array(vectors, "weights"))
    return float(
        np.sqrt(
            np.bincount(
                element_row_indices(bounds), weights.astype(float) ** 2, minlength=1
            ).max()
        )
    )


def _compute_inner_products(
    queries: _InvertedIndex, candidates: _InvertedIndex
) -> np.ndarray:
    """Compute all inner products term at a time. A long posting list is densified once and added as a whole row."""
    scores = np.zeros((queries.row_count, candidates.row_count), queries.weights.dtype)
    term_indices = look_up(
        candidates.terms, np.arange(len(candidates.terms)), queries.terms, -1
    )
    for (start, end), term_index in zip(
        pairwise(queries.bounds.tolist()), term_indices.tolist()
    ):
        if term_index < 0:
            continue
        posting_slice = slice(
            candidates.bounds[term_index], candidates.bounds[term_index + 1]
        )
        rows = queries.rows[start:end]
        query_weights = queries.weights[start:end, None]
        columns = candidates.rows[posting_slice]
        candidate_weights = candidates.weights[posting_slice]
        if 8 * len(columns) < candidates.row_count:
            scores[rows[:, None], columns] += query_weights * candidate_weights
        else:
            dense_weights = np.zeros(candidates.row_count, scores.dtype)
            dense_weights[columns] = candidate_weights
            scores[rows] += query_weights * dense_weights
    return scores


def _select_top_k(
    scores: np.ndarray, is_eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` eligible scores, breaking ties by lowest column."""
    scores = np.where(is_eligible, scores, np.iinfo(scores.dtype).min)
    kth = max(scores.shape[1] - k, 0)
    rows, columns = np.nonzero(
        is_eligible & (scores >= np.partition(scores, kth, axis=1)[:, kth, None])
    )
    order = np.lexsort((~scores[rows, columns], rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices]
