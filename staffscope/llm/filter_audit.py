"""Audit how document filters interact by measuring what each one removes under every possible ordering.

The corpus is scanned once. Each document gets a bitmask of the filters it fails, and documents are counted by corpus
part and mask. All reports are derived from these counts. Filter subsets are enumerated in Gray code order, toggling one
filter at a time. Each mask tracks how many active filters it fails, so the survivor count only needs updating for masks
whose counter changes to or from zero. Survivor counts are stored for every subset, and each step of an ordering is
computed as the difference between two subsets.

Every row counts as a document, regardless of its id. Null texts and null parts are treated as empty strings, and a
filter that evaluates to null counts as a pass. Texts are never truncated. Other columns are ignored, and empty input
returns no rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.names import column
from staffscope.llm.batches import text_digest, sanitize_text
from staffscope.llm.ragged import to_lists
from staffscope.llm.words import WORD_PATTERN
from staffscope.operators.joins import join_lookup
from staffscope.workspace import materialize, scratch

# Seven filters have 5,040 orderings, which produce 35,280 step rows per part.
MAX_FILTERS = 7

_STATES_SCHEMA = "part string, survivors array<array<bigint>>, shapley array<bigint>"
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, number: int, before: int, after: int>>"
_OVERLAPS_SCHEMA = (
    "array<struct<first: string, second: string, first_fails: bigint, second_fails: bigint, both_fail: bigint, "
    "jaccard: double, lift: double>>"
)


class ExactDuplicateFilter:
    """Filter that rejects a document if another with a smaller `doc_id` has identical text.

    Duplicates are detected across all parts, including documents removed by other filters. Rows tied for the smallest
    id all pass. Null ids sort last.
    """


Filter = Column | ExactDuplicateFilter


def _extract_words() -> Column:
    return F.regexp_extract_all(sanitize_text("text"), F.lit(WORD_PATTERN), 0)


def has_too_few_words(min_words: int) -> Column:
    """Flag texts with fewer than `min_words` words."""
    return F.size(_extract_words()) < min_words


def has_low_distinct_word_ratio(min_percent: int) -> Column:
    """Flag texts whose case-sensitive distinct word count is below `min_percent` percent of the total word count."""
    return (
        F.size(F.array_distinct(_extract_words())).cast("bigint") * 100
        < F.size(_extract_words()).cast("bigint") * min_percent
    )


def has_high_uppercase_ratio(max_percent: int) -> Column:
    """Flag texts in which A-Z make up more than `max_percent` percent of the code points."""
    text = sanitize_text("text")
    return (
        F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") * 100
        > F.length(text).cast("bigint") * max_percent
    )


def contains_any_char(chars: str) -> Column:
    """Flag texts that contain any character in `chars`."""
    return reduce(
        Column.__or__,
        [sanitize_text("text").contains(char) for char in chars],
        F.lit(False),
    )


@dataclass(frozen=True)
class FilterAudit:
    """Materialized survivor counts for every subset of `filters`, with methods that derive reports from them.

    `states` has one row per part. `survivors[subset]` holds the number of documents that pass every filter in the
    bitmask `subset`: the total first, followed by one count per `tracked` category.
    """

    filters: Sequence[str]
    tracked: Sequence[str]
    states: DataFrame

    def subsets(self) -> DataFrame:
        """Return the order-independent `kept` and `<tracked>_kept` counts for each `part` and subset of `filters`."""
        states = self.states.select(
            "part", F.posexplode("survivors").alias("subset", "left")
        )
        active_filters = F.filter(
            F.lit(list(self.filters)), lambda _, idx: F.bit_get("subset", idx) == 1
        )
        col_names = ["kept", *[f"{category}_kept" for category in self.tracked]]
        count_cols = [
            F.col("left")[idx].alias(name) for idx, name in enumerate(col_names)
        ]
        return states.select("part", active_filters.alias("filters"), *count_cols)

    def steps(self, separator: str = " > ") -> DataFrame:
        """Return one row per `part`, `filter_order` (names joined by `separator`) and `step`, including zero counts.

        - `kept` and `removed`: documents remaining after this step, and documents removed by it.
        - `redundant`: documents that fail this step's `filter` but were removed by an earlier step.
        - `unique_fails`: documents that fail only this filter, so it removes them in every ordering.
        - `<tracked>_lost`: documents in each tracked category removed by this step.
        - `shapley`: the filter's `removed` summed over all orderings. Divide by their count to get its Shapley value.
        """
        before = F.col("before")
        after = F.col("after")
        full_mask = (1 << len(self.filters)) - 1
        filter_bit = after - before
        removed = _survivor_count(before) - _survivor_count(after)
        order_steps = F.from_json(
            F.lit(json.dumps(list(_enumerate_order_steps(self.filters, separator)))),
            _STEPS_SCHEMA,
        )
        return self.states.select("*", F.inline(order_steps)).select(
            "part",
            "filter_order",
            "step",
            _survivor_count(after).alias("kept"),
            removed.alias("removed"),
            (_survivor_count(0) - _survivor_count(filter_bit) - removed).alias(
                "redundant"
            ),
            (
                _survivor_count(full_mask - filter_bit) - _survivor_count(full_mask)
            ).alias("unique_fails"),
            *[
                (
                    _survivor_count(before, count_idx)
                    - _survivor_count(after, count_idx)
                ).alias(f"{category}_lost")
                for count_idx, category in enumerate(self.tracked, start=1)
            ],
            F.col("shapley")[F.col("number")].alias("shapley"),
            "filter",
        )

    def overlaps(self) -> DataFrame:
        """Return overlap statistics for each `part` and pair of filters (`first`, `second`).

        `first_fails`, `second_fails` and `both_fail` are document counts. `jaccard` is `both_fail` divided by the count
        failing either filter, and `lift` is `both_fail` divided by its expected value for independent filters. Ratios
        with a zero denominator are null.
        """

        def build_overlap_struct(i: int, j: int) -> Column:
            first_fails, second_fails, either_fails = (
                _survivor_count(0) - _survivor_count(subset)
                for subset in (1 << i, 1 << j, 1 << i | 1 << j)
            )
            both_fail = first_fails + second_fails - either_fails
            return F.struct(
                F.lit(self.filters[i]).alias("first"),
                F.lit(self.filters[j]).alias("second"),
                first_fails.alias("first_fails"),
                second_fails.alias("second_fails"),
                both_fail.alias("both_fail"),
                F.try_divide(both_fail, either_fails).alias("jaccard"),
                (
                    F.try_divide(both_fail, first_fails)
                    * F.try_divide(_survivor_count(0), second_fails)
                ).alias("lift"),
            )

        pairs = F.array(
            *[
                build_overlap_struct(*indices)
                for indices in combinations(range(len(self.filters)), 2)
            ]
        )
        return self.states.select("part", F.inline(pairs.cast(_OVERLAPS_SCHEMA)))

    def cheapest_order(
        self, costs: Mapping[str, float], separator: str = " > "
    ) -> DataFrame:
        """Return the `filter_order` with the lowest `cost` for each `part`, plus the `worst_cost` of any ordering.

        `costs` maps each filter to its per-document cost, which is incurred for every document that reaches the
        filter. All orderings keep the same documents. Ties are broken lexicographically by `filter_order`.
        """
        if costs.keys() != set(self.filters) or not all(
            0 <= cost < math.inf for cost in costs.values()
        ):
            raise ValueError(
                f"Give a finite cost of 0 or more for each of: {', '.join(self.filters)}"
            )
        cost_map = F.map_from_arrays(
            F.lit(list(costs)), F.lit([float(cost) for cost in costs.values()])
        )
        total_cost = F.sum(
            (F.col("kept") + F.col("removed")) * cost_map[F.col("filter")]
        ).alias("cost")
        order_costs = (
            self.steps(separator).groupBy("part", "filter_order").agg(total_cost)
        )
        min_max_costs = order_costs.groupBy("part").agg(
            F.expr("min(struct(cost, filter_order)) best"), F.expr("max(cost) worst")
        )
        return min_max_costs.selectExpr(
            "part", "best.filter_order", "best.cost", "worst AS worst_cost"
        )


def _survivor_count(subset: Column | int, count_idx: int = 0) -> Column:
    return F.col("survivors")[subset][count_idx]


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Filter],
    part_col: str | None = None,
    labels: DataFrame | None = None,
    tracked: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit named filters, grouped by `part_col`. Each filter is a predicate on `docs` that is true on failure.

    `tracked` maps category names to predicates on `labels`; removals are counted separately for each category. A
    document belongs to a category if any `labels` row with its `doc_id` satisfies the predicate.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters.")
    if tracked and labels is None:
        raise ValueError("Tracked kinds of documents need a table of labels.")
    categories = dict(tracked or {})
    with scratch(docs.sparkSession) as persist_result:
        mask_counts = _count_by_mask(
            compute_failure_masks(docs, filters, part_col),
            labels,
            list(categories.values()),
        )
        states = mask_counts.mapInArrow(
            partial(_compute_part_states, len(filters), 1 + len(categories)),
            _STATES_SCHEMA,
        )
        return FilterAudit(list(filters), list(categories), persist_result(states))


def compute_failure_masks(
    docs: DataFrame, filters: Mapping[str, Filter], part_col: str | None = None
) -> DataFrame:
    """Return each document's `doc_id`, `part` and `mask`, where bit i is set if the document fails the i-th filter."""
    filters_by_bit = {
        1 << idx: predicate for idx, predicate in enumerate(filters.values())
    }
    bit_cols = [
        predicate.eqNullSafe(True).cast("int") * bit
        for bit, predicate in filters_by_bit.items()
        if isinstance(predicate, Column)
    ]
    output_cols = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (
            F.coalesce(column(part_col).cast("string"), F.lit(""))
            if part_col
            else F.lit("")
        ).alias("part"),
        sum(bit_cols, F.lit(0)).alias("mask"),
    ]
    duplicate_bits = sum(
        bit
        for bit, predicate in filters_by_bit.items()
        if isinstance(predicate, ExactDuplicateFilter)
    )
    if not duplicate_bits:
        return docs.select(*output_cols)

    hashed_docs = materialize(
        docs.select(*output_cols, text_digest("text").alias("digest"))
    )
    canonical_docs = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_first")
    )
    # Including `doc_id` in the join key avoids skew by spreading duplicates of the same text across tasks.
    flagged_docs = join_lookup(
        hashed_docs, canonical_docs, ["digest", "doc_id"], "left", match_nulls=True
    )
    return flagged_docs.selectExpr(
        "doc_id", "part", f"mask + IF(is_first, 0, {duplicate_bits}) AS mask"
    )


def _count_by_mask(
    masks: DataFrame, labels: DataFrame | None, categories: Sequence[Column]
) -> DataFrame:
    """Return one row per part with each observed mask's `tallies`: the total count, then one count per category."""
    flag_cols = [f"kind_{idx}" for idx in range(len(categories))]
    if categories:
        label_flags = labels.groupBy("doc_id").agg(
            *[
                F.bool_or(predicate).alias(name)
                for predicate, name in zip(categories, flag_cols)
            ]
        )
        masks = join_lookup(masks, label_flags, ["doc_id"], "left")
    mask_counts = masks.groupBy("part", "mask").agg(
        F.array(F.count("*"), *map(F.count_if, flag_cols)).alias("tallies")
    )
    return mask_counts.groupBy("part").agg(
        F.collect_list(F.struct("mask", "tallies")).alias("cells")
    )


def count_subset_survivors(mask_counts: np.ndarray) -> np.ndarray:
    """Count documents passing each filter subset, mapping `[part, mask, count_idx]` to `[part, subset, count_idx]`."""
    masks = np.arange(mask_counts.shape[1])
    active_failures = np.zeros(len(masks), np.int64)
    survivors = mask_counts.sum(axis=1)
    subset = 0
    states = np.empty_like(mask_counts)
    states[:, subset] = survivors
    for step in range(1, len(masks)):
        # The reflected Gray code toggles the lowest set bit of the step number.
        toggled_bit = step & -step
        subset ^= toggled_bit
        failing = np.flatnonzero(masks & toggled_bit)
        if subset & toggled_bit:
            survivors -= mask_counts[:, failing[active_failures[failing] == 0]].sum(
                axis=1
            )
            active_failures[failing] += 1
        else:
            active_failures[failing] -= 1
            survivors += mask_counts[:, failing[active_failures[failing] == 0]].sum(
                axis=1
            )
        states[:, subset] = survivors
    return states


def _sum_marginal_removals(survivors: np.ndarray, filters: int) -> np.ndarray:
    """Sum marginal removals per part and filter, weighting each preceding subset by its number of orderings."""
    totals = np.zeros((len(survivors), filters), np.int64)
    for subset in range((1 << filters) - 1):
        num_orderings = math.factorial(subset.bit_count()) * math.factorial(
            filters - 1 - subset.bit_count()
        )
        totals += num_orderings * (
            survivors[:, [subset]] - survivors[:, subset | (1 << np.arange(filters))]
        )
    return totals


def _compute_part_states(
    filters: int, tallies: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["cells"].flatten()
        mask_counts = np.zeros((len(batch), 1 << filters, tallies), np.int64)
        indices = (
            batch["cells"].value_parent_indices().to_numpy(),
            entries.field("mask").to_numpy(),
        )
        mask_counts[indices] = (
            entries.field("tallies").flatten().to_numpy().reshape(-1, tallies)
        )
        states = count_subset_survivors(mask_counts)
        shapley = _sum_marginal_removals(states[:, :, 0], filters)
        yield pa.record_batch(
            {
                "part": batch["part"],
                "survivors": _to_nested_lists(states),
                "shapley": _to_nested_lists(shapley),
            }
        )


def _to_nested_lists(array: np.ndarray) -> pa.Array:
    """Convert a multidimensional NumPy array to nested Arrow lists, with one element per index of the first axis."""
    values = pa.array(array.ravel())
    for width in reversed(array.shape[1:]):
        values = to_lists(values, np.arange(0, len(values) + 1, width))
    return values


def _enumerate_order_steps(
    filter_names: Sequence[str], separator: str
) -> Iterator[dict]:
    """Yield every step of every filter ordering, with bitmasks of the filters active `before` and `after` it."""
    for order in permutations(range(len(filter_names))):
        label = separator.join(filter_names[idx] for idx in order)
        before = 0
        for step, idx in enumerate(order, start=1):
            after = before | (1 << idx)
            yield dict(
                filter_order=label,
                step=step,
                filter=filter_names[idx],
                number=idx,
                before=before,
                after=after,
            )
            before = after
