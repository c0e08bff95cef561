"""Benchmark decontamination by approximate string matching, using a q-gram filter with no false negatives.

By the q-gram lemma, a passage of m characters and a substring within edit distance k of it share at least
m + 1 - q(k + 1) q-grams, all on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of
diagonals, as in Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches" (2006), and
only bands that meet the threshold are kept. A passage may start at any offset in an item, so the lemma is reapplied to
each remaining band with shorter q-grams to select candidate start offsets, which are then verified by alignment.

Documents and benchmark items are normalised before comparison: text is lowercased, and each run of characters other
than letters, marks and digits is collapsed to a single space.
"""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.batches import column_to_array, map_texts, sanitize_text
from staffscope.llm.mapped import MappedObject
from staffscope.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    look_up,
    chunk_by_size,
    ranges,
    reduce_rows,
    find_runs,
    to_lists,
    to_structs,
)
from staffscope.llm.words import GOLDEN_RATIO_64
from staffscope.workspace import materialize, new_folder_path, scratch

log = logging.getLogger(__name__)

_LEAKS_SCHEMA = "array<struct<item_id: bigint, item_start: bigint, item_end: bigint, text_end: bigint, edits: int>>"
_SPACE = ord(" ")
# Smallest code points that need two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
_HITS_PER_CHUNK = 1 << 20
_BANDS_PER_CHUNK = 512
_STARTS_PER_ALIGNMENT = 4096
_STARTS_PER_SECTION = 512


@dataclass(frozen=True)
class LeakRule:
    """Leak criteria: a passage of a benchmark item must match with at most `error_rate` edits per character.

    A passage is any substring of at least `passage_chars` characters, up to the whole item. A passage of twice that
    length is within the error rate only if one of its halves is, so longer ones need not be checked. An item shorter
    than `passage_chars` is a single passage. The edit budget is capped so that at least one q-gram stays intact.

    Items under `min_bytes` of UTF-8 would match by chance; measuring in bytes lets a few characters of a dense script
    qualify. These items, and items shorter than a q-gram, are skipped. Use `find_skipped_items` to list them.
    """

    error_rate: float = 0.1
    passage_chars: int = 60
    min_bytes: int = 20
    q: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= min(8, self.passage_chars)
            and 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "q must be 1 to 8, no longer than a passage, and below 1 / error_rate."
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = 1 << 21,
) -> DataFrame:
    """Add or replace the `leaks` column, with one entry per span of a benchmark item found in the document's text.

    For each start offset in an item, the shortest matching passage is selected, with ties broken by fewest edits and
    then earliest end in the text. Overlapping passages are merged into one entry with the `item_id`, their combined
    `item_start` and `item_end`, the `text_end` of the passage that extends furthest, and the minimum `edits`. Offsets
    are character positions in the original texts and may overshoot the quoted span by the edit budget. `benchmark`
    must have an integer `item_id` and a `text` column, and is deduplicated. Null and empty texts on either side never
    match, and an empty `docs` returns no rows. Each text is searched in full, which takes tens of times its size in
    one task's memory.

    Documents are scanned once without a shuffle, regardless of benchmark size. The benchmark is indexed in blocks of
    about `index_chars` characters. A single block is serialized in the task closure; multiple blocks are written to
    files that the workers memory-map.
    """
    leaks_df = _with_leaks(docs, benchmark, rule, index_chars)
    return leaks_df.select(
        F.col("doc").withField("leaks", F.col("leaks")).alias("doc")
    ).select("doc.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = 1 << 21,
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak, leaving the remaining rows unchanged."""
    return (
        _with_leaks(docs, benchmark, rule, index_chars)
        .filter("size(leaks) = 0")
        .select("doc.*")
    )


def find_skipped_items(benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Return the benchmark rows that are too short to search for. Documents are never checked against them."""
    return benchmark.filter(
        ~map_texts(
            "text",
            lambda texts: pa.array(_NormalisedTexts(texts).can_leak(rule)),
            "boolean",
        )
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, index_chars: int
) -> DataFrame:
    leaks = map_texts(
        "doc.text",
        partial(
            _search_index_blocks, _build_index_loaders(benchmark, rule, index_chars)
        ),
        _LEAKS_SCHEMA,
    )
    return docs.select(F.struct("*").alias("doc")).withColumn(
        "leaks", F.sort_array(F.array_distinct(leaks))
    )


def _build_index_loaders(
    benchmark: DataFrame, rule: LeakRule, index_chars: int
) -> list[Callable[[], _PassageIndex]]:
    """Return one callable per benchmark block that loads the block's index inside a task."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).distinct()
    num_blocks = -(
        -(items.agg(F.sum(F.length("text") + 1)).first()[0] or 0) // index_chars
    )
    if num_blocks <= 1:
        index = _build_passage_index(items, rule)
        return [lambda: index]
    with scratch(spark):
        items, index_dir = materialize(items), new_folder_path(spark, "benchmark-index")
        blocks = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            for block_id in range(num_blocks)
        )
        return [
            MappedObject.ship(spark, _build_passage_index(block, rule), index_dir).open
            for block in blocks
        ]


def _build_passage_index(items: DataFrame, rule: LeakRule) -> _PassageIndex:
    index = _PassageIndex(items.toArrow(), rule)
    if skipped_ids := index.item_ids.filter(~index.items.can_leak(rule)).to_pylist():
        log.warning(
            "%d benchmark items are too short to be searched for, such as %s",
            len(skipped_ids),
            skipped_ids[:10],
        )
    return index


def _search_index_blocks(
    blocks: Sequence[Callable[[], _PassageIndex]], batch: pa.Array
) -> pa.Array:
    """Search every index block and return the combined list of leaks for each text."""
    texts = _NormalisedTexts(batch)
    rows, leaks = zip(*[load_index().search(texts) for load_index in blocks])
    order = np.argsort(rows := np.concatenate(rows))
    return to_lists(
        pa.concat_arrays(leaks).take(order),
        np.searchsorted(rows[order], np.arange(len(batch) + 1)),
    )


class _NormalisedTexts:
    """Texts stored as a ragged array of normalised code points, with a mapping back to the original offsets."""

    def __init__(self, texts: pa.Array):
        code_points = np.frombuffer(
            from_binary(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._original_bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy())
        char_map = np.zeros(max(code_points.max(initial=0), 127) + 1, np.uint32)
        char_map[:128] = char_map[code_points[code_points > 127]] = 1
        alphabet = np.flatnonzero(char_map)
        char_map[alphabet] = [
            _normalise_char(chr(code_point)) for code_point in alphabet.tolist()
        ]
        normalised = char_map.take(code_points)

        after_space = np.ones(len(normalised) + 1, bool)
        after_space[1:] = is_space = normalised == _SPACE
        after_space[self._original_bounds] = True
        dropped = np.flatnonzero(is_space & after_space[:-1])
        self.points = np.delete(normalised, dropped)
        self.bounds = self._original_bounds - np.searchsorted(
            dropped, self._original_bounds
        )
        self._kept_before_drop = dropped - np.arange(len(dropped))

    def sizes(self) -> np.ndarray:
        """Return the length of each text, excluding any trailing space."""
        return np.diff(self.bounds) - (
            np.append(0, self.points)[self.bounds[1:]] == _SPACE
        )

    def can_leak(self, rule: LeakRule) -> np.ndarray:
        """Return a boolean mask of the texts that are long enough to search for as benchmark items."""
        continuation_bytes = reduce_rows(
            np.searchsorted(_UTF8_LIMITS, self.points, "right"), self.bounds
        )
        return (self.sizes() >= rule.q) & (
            self.sizes() + continuation_bytes >= rule.min_bytes
        )

    def original(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Map positions in `points` to character offsets in the corresponding original texts."""
        return (
            positions
            + np.searchsorted(self._kept_before_drop, positions, "right")
            - self._original_bounds[rows]
        )

    def grams(self, q: int) -> np.ndarray:
        """Hash the q-gram at every position. Collisions are harmless, as they only add candidate hits."""
        low_bytes = np.concatenate(
            [self.points.astype(np.uint8), np.zeros(8, np.uint8)]
        )
        return np.ndarray(len(self.points), "<u8", low_bytes, strides=(1,)) * (
            (GOLDEN_RATIO_64 << (64 - 8 * q)) % (1 << 64)
        )


def _normalise_char(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE


class _PassageIndex:
    """Inverted index from q-gram hashes to their positions in sections of benchmark items.

    Long items are split into overlapping sections, so each passage is fully contained in the section it starts in.
    """

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.q = rule.q
        self.item_ids = column_to_array(items, "item_id")
        self.items = _NormalisedTexts(column_to_array(items, "text"))
        bounds = self.items.bounds
        sizes = self.items.sizes()
        min_lengths = np.minimum(sizes, rule.passage_chars)
        max_length = 2 * rule.passage_chars - 1
        section_counts = np.where(
            self.items.can_leak(rule),
            (sizes - min_lengths) // _STARTS_PER_SECTION + 1,
            0,
        )
        self.item = np.repeat(np.arange(len(sizes)), section_counts)
        offsets = (
            ranges(np.zeros_like(section_counts), section_counts) * _STARTS_PER_SECTION
        )
        self.starts, self.shortest = bounds[self.item] + offsets, min_lengths[self.item]
        self.lengths = np.minimum(
            sizes[self.item] - offsets, _STARTS_PER_SECTION - 1 + max_length
        )

        # For each passage length, compute the edit budget and the minimum number of q-grams a match must share.
        passage_lengths = np.arange(max_length + 1)
        self.error_rate = rule.error_rate
        self.budgets = np.minimum(
            (passage_lengths * rule.error_rate + 1e-9).astype(int),
            passage_lengths // rule.q - 1,
        )
        min_shared = passage_lengths + 1 - rule.q * (self.budgets + 1)
        min_shared[rule.passage_chars :] = np.minimum.accumulate(
            min_shared[rule.passage_chars :]
        )
        self.least_hits = min_shared[np.minimum(self.lengths, max_length)]

        # A band spans two adjacent strips of diagonals, so any `budget + 1` consecutive diagonals fit in one band.
        self.strip_bits = int(self.budgets.max(initial=0)).bit_length()
        self.margin = int(self.lengths.max(initial=0)) + (4 << self.strip_bits)

        gram_counts = self.lengths - rule.q + 1
        positions = ranges(self.starts, gram_counts)
        sections = np.repeat(np.arange(len(self.starts)), gram_counts)
        self.slot_bits = min(len(positions).bit_length() + 4, 23)
        slots = self._slots(self.items)[positions]
        order = np.argsort(slots)
        self.slot_bounds = lengths_to_bounds(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.slot_is_used = np.diff(self.slot_bounds) > 0
        self.postings = ((sections << 40) - (positions - self.starts[sections]))[order]

    def _slots(self, texts: _NormalisedTexts) -> np.ndarray:
        return (texts.grams(self.q) >> (64 - self.slot_bits)).view(np.int64)

    def search(self, texts: _NormalisedTexts) -> tuple[np.ndarray, pa.Array]:
        """Find leaks in `texts`, returning each leak's row index and the leak structs."""
        matches = [np.zeros((5, 0), np.int64)]
        for candidates in self._promising_starts(texts):
            for start in range(0, candidates.shape[1], _STARTS_PER_ALIGNMENT):
                matches.append(
                    self._best(
                        self._align(
                            texts, *candidates[:, start : start + _STARTS_PER_ALIGNMENT]
                        )
                    )
                )
        rows, starts, ends, edits, text_ends = self._best(np.hstack(matches))

        row_offsets = rows * len(self.items.points)
        max_ends = np.maximum.accumulate(row_offsets + ends)
        bounds = np.append(
            np.flatnonzero(row_offsets + starts >= np.append(0, max_ends)[:-1]),
            len(rows),
        )
        max_end_idx = reduce_rows(
            np.where(row_offsets + ends == max_ends, np.arange(len(rows)), 0),
            bounds,
            np.maximum,
        )
        rows = rows[bounds[:-1]]
        starts = starts[bounds[:-1]]
        item_idx = np.searchsorted(self.items.bounds, starts, "right") - 1
        leaks = to_structs(
            item_id=self.item_ids.take(item_idx),
            item_start=self.items.original(starts, item_idx),
            item_end=self.items.original(ends[max_end_idx] - 1, item_idx) + 1,
            text_end=texts.original(text_ends[max_end_idx] - 1, rows) + 1,
            edits=reduce_rows(edits, bounds, np.minimum).astype(np.int32),
        )
        return rows, leaks

    def _best(self, matches: np.ndarray) -> np.ndarray:
        """Sort and deduplicate matches by (row, start), preferring the shortest, then fewest edits, then earliest."""
        matches = matches[:, np.lexsort(matches[::-1])]
        return matches[
            :, find_runs(matches[0] * len(self.items.points) + matches[1])[1][:-1]
        ]

    def _promising_starts(self, texts: _NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield batches of candidate matches as (row, section, offset in the section, first diagonal of the band).

        An edit destroys at most `q` of a passage's q-grams. `slack` is the cumulative number of missing q-grams the
        error rate allows, minus the number missing from the band, so it can drop only slightly across a true match.
        """
        bands = np.stack(self._promising_bands(texts))
        if not bands.size:
            return
        bands = bands[:, np.argsort(self.lengths[bands[1]])]
        q = max(self.q // 2, 1)
        band_width = 2 << self.strip_bits
        text_grams, item_grams = (
            np.pad((source.grams(q) >> 48).astype(np.uint16), self.margin)
            for source in (texts, self.items)
        )
        pending = np.zeros((4, 0), np.int64)
        for start in range(0, bands.shape[1], _BANDS_PER_CHUNK):
            rows, sections, diagonals = bands[:, start : start + _BANDS_PER_CHUNK]
            width = self.lengths[sections].max()
            min_length = self.shortest[sections].min()
            item_windows = sliding_window_view(item_grams, width + band_width)[
                self.starts[sections] + self.margin
            ].ravel()
            text_windows = sliding_window_view(text_grams, width + band_width)[
                diagonals + self.margin
            ].ravel()
            is_missing = np.ones(len(item_windows), bool)
            for shift in range(band_width):
                is_missing[:-band_width] &= (
                    text_windows[shift : shift - band_width]
                    != item_windows[:-band_width]
                )
            is_missing = is_missing.reshape(len(rows), -1)[:, : width - q + 1]
            meets_threshold = (
                np.count_nonzero(~is_missing, axis=1)
                >= min_length * (1 - q * self.error_rate) - q
            )
            rows = rows[meets_threshold]
            sections = sections[meets_threshold]
            diagonals = diagonals[meets_threshold]

            slack = np.zeros((len(rows), width - q + 2))
            np.cumsum(
                q * self.error_rate - is_missing[meets_threshold],
                axis=1,
                out=slack[:, 1:],
            )
            max_end_slack = np.maximum.accumulate(slack[:, ::-1], axis=1)[:, ::-1][
                :, min_length - q + 1 :
            ]
            slack_drop = slack[:, : width - min_length + 1] - max_end_slack
            band_idx, offsets = np.nonzero(
                slack_drop <= (q - 1) * q * self.error_rate + 1e-6
            )
            in_bounds = (
                offsets <= (self.lengths[sections] - self.shortest[sections])[band_idx]
            )
            pending = np.hstack(
                [
                    pending,
                    np.stack(
                        [
                            rows[band_idx],
                            sections[band_idx],
                            offsets,
                            diagonals[band_idx],
                        ]
                    )[:, in_bounds],
                ]
            )
            if pending.shape[1] >= _STARTS_PER_ALIGNMENT:
                yield pending
                pending = pending[:, :0]
        yield pending

    def _promising_bands(
        self, texts: _NormalisedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, section and first diagonal of each band that meets the shared q-gram threshold.

        Positions are offset as if each text were preceded by a margin, so that no band spans two texts.
        """
        margins = np.arange(1, len(texts.bounds)) * self.margin
        strips, hits = self._count_hits(texts, margins)
        sections = strips >> (40 - self.strip_bits)
        candidate_strips = strips[2 * hits >= self.least_hits[sections]]
        bands = np.union1d(candidate_strips - 1, candidate_strips)
        sections, diagonals = np.divmod(bands << self.strip_bits, 1 << 40)
        meets_threshold = (
            look_up(strips, hits, bands, 0) + look_up(strips, hits, bands + 1, 0)
            >= self.least_hits[sections]
        )
        rows = np.searchsorted(
            texts.bounds[1:] + margins, diagonals[meets_threshold], "right"
        )
        return (
            rows,
            sections[meets_threshold],
            diagonals[meets_threshold] - margins[rows],
        )

    def _count_hits(
        self, texts: _NormalisedTexts, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and hit counts of strips with shared q-grams. Ids encode the section, then the diagonal."""
        slots = self._slots(texts)
        positions = np.flatnonzero(self.slot_is_used.take(slots))
        posting_starts = self.slot_bounds.take(slots[positions])
        counts = self.slot_bounds.take(slots[positions] + 1) - posting_starts
        positions += np.repeat(
            margins, np.diff(np.searchsorted(positions, texts.bounds))
        )

        partial_counts = [np.zeros((2, 0), np.int64)]
        for chunk in chunk_by_size(counts, _HITS_PER_CHUNK):
            hits = self.postings.take(
                ranges(posting_starts[chunk], counts[chunk])
            ) + np.repeat(positions[chunk], counts[chunk])
            strips, bounds = find_runs(np.sort(hits >> self.strip_bits))
            partial_counts.append(np.stack([strips, np.diff(bounds)]))
        strips, hits = np.hstack(partial_counts)
        order = np.argsort(strips, kind="stable")
        strips, bounds = find_runs(strips[order])
        return strips, reduce_rows(hits[order], bounds)

    def _align(
        self,
        texts: _NormalisedTexts,
        rows: np.ndarray,
        sections: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Run banded alignment and return each candidate's shortest match, if any: (row, start, end, edits, text end).

        `costs[i, candidate]` is the edit distance for the passage's first `prefix_len` characters, with the alignment
        ending before text position `diagonal + offset + i + prefix_len`.
        """
        starts = self.starts[sections] + offsets
        min_lengths = self.shortest[sections]
        band_width = 2 << self.strip_bits
        max_lengths = np.minimum(
            self.lengths[sections] - offsets, len(self.budgets) - 1
        )
        row_starts = texts.bounds[rows]
        row_ends = texts.bounds[rows + 1]
        positions = (
            diagonals + offsets + np.arange(max_lengths.max() + band_width)[:, None]
        )
        text_windows = texts.points.take(positions, mode="clip") * (
            (positions >= row_starts) & (positions < row_ends)
        )

        costs = np.zeros((band_width, len(rows)), np.min_scalar_type(len(positions)))
        lengths, edits, ends = np.zeros((3, len(rows)), np.int64)
        for prefix_len in range(1, max_lengths.max() + 1):
            if not (active := (lengths == 0) & (prefix_len <= max_lengths)).any():
                break
            item_chars = self.items.points.take(starts + prefix_len - 1, mode="clip")
            next_costs = costs + (
                text_windows[prefix_len - 1 : prefix_len - 1 + band_width] != item_chars
            ).view(np.uint8)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in (1 << bit for bit in range(self.strip_bits)):
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            costs = next_costs
            matched = np.flatnonzero(
                active
                & (prefix_len >= min_lengths)
                & (costs.min(axis=0) <= self.budgets[prefix_len])
            )
            lengths[matched], edits[matched], ends[matched] = (
                prefix_len,
                costs[:, matched].min(axis=0),
                costs[:, matched].argmin(axis=0) + prefix_len,
            )
        return np.stack(
            [
                rows,
                starts,
                starts + lengths,
                edits,
                np.minimum(positions[0] + ends, row_ends),
            ]
        )[:, lengths > 0]
