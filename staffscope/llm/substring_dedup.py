"""Line- and passage-level deduplication of documents by hashing normalised text units.

Units are normalised, hashed and grouped by digest across the corpus. The first occurrence of each is kept and the rest
are removed. A unit is either a line or, because a duplicated passage need not align with line boundaries, a word
n-gram of fixed length. A line without a letter or digit, such as a closing brace or a horizontal rule, is formatting
rather than content and is treated as blank.

Nearly all n-grams are unique, and shuffling them would move far more data than the corpus itself. An n-gram can repeat
only if its anchor does: the half-length n-gram inside it with the smallest hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent n-grams share anchors, so the few anchors are counted first and only n-grams with a
repeated anchor become units. Lines are counted in the same pass. These counts may overestimate but never underestimate,
so they serve only as a prefilter for the exact grouping.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffscope.functions.names import column
from staffscope.llm.batches import column_to_array
from staffscope.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    ranges,
    reduce_rows,
    find_runs,
    to_binary,
    to_lists,
    to_structs,
)
from staffscope.llm.shards import CorpusCounts, Shards, text_size
from staffscope.llm.words import (
    WHITESPACE_BYTES,
    RollingHasher,
    hash_strings,
    mix64,
    split_words,
)

_UNITS_SCHEMA = (
    "digest bigint, repeated boolean, rank bigint, shard bigint, copies bigint, needed bigint, is_passage boolean, "
    "spans array<struct<start: int, end: int>>"
)
_RESULT_SCHEMA = (
    "text string, removed array<struct<start: bigint, end: bigint, kind: string>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
)


@dataclass(frozen=True)
class UnitSizes:
    """Deduplication thresholds. By default, any repeated line or n-gram of `passage_words` words is a duplicate.

    Raise `line_words` to keep short lines that repeat by chance. A line with fewer words is a duplicate only if it
    occurs at least `boilerplate_copies` times in the corpus, within one document or across many.
    """

    line_words: int = 1
    passage_words: int = 50
    boilerplate_copies: int = 10

    def __post_init__(self) -> None:
        if self.line_words < 1 or self.passage_words < 2:
            raise ValueError("A line needs at least one word, and a passage two.")
        if self.boilerplate_copies < 2:
            raise ValueError("Boilerplate needs at least two copies.")


def remove_duplicate_substrings(
    docs: DataFrame, sizes: UnitSizes = UnitSizes(), rank_by: str = "doc_id"
) -> DataFrame:
    """Remove duplicate lines and passages from `text`, keeping the first occurrence of each.

    Returns the input row as the struct `doc`, plus:

    - `text`: the remaining text, otherwise unchanged; empty if all of it was duplicated.
    - `removed`: the removed spans, as `start` and `end` (exclusive) character offsets into the original text. A span
      includes the whitespace on one side. Its `kind` is 'passage' if it contains a duplicate n-gram, otherwise 'line'.

    Occurrences are ordered by `rank_by` (an integer column; nulls last) and then by offset, so duplicates within a
    document are removed too. Rank ties are broken by a hash of the text, and one of several identical rows keeps its
    text. Units are compared by a 64-bit digest that ignores case, Unicode compatibility forms and the type and amount
    of whitespace. Null and empty texts are unchanged. There is one output row per input row, so empty input gives empty
    output. Long texts are not split, and processing one takes tens of times its size in a single task's memory.
    """
    ranked = docs.select(
        column(rank_by).cast("bigint").alias("rank"),
        F.xxhash64(column(rank_by), "text").alias("tie"),
        F.struct("*").withField("text", F.make_valid_utf8("text")).alias("doc"),
    )
    shards = Shards.deal_with_copies(ranked, F.col("tie"), text_size("doc.text"))
    units = shards.visit_with_counts(
        lambda shard: _TokenizedShard(shard, sizes).counted(),
        partial(_extract_candidate_units, sizes=sizes),
        _UNITS_SCHEMA,
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    return shards.visit_with(
        _find_duplicate_spans(units),
        _remove_spans_from_shard,
        StructType([ranked.schema["doc"], *result_schema]),
    )


def _find_duplicate_spans(units: DataFrame) -> DataFrame:
    """Return the `shard`, `start` and `end` of all but the first occurrence of each unit that meets its threshold."""
    rank_window = Window.partitionBy("digest", "repeated").orderBy(
        F.asc_nulls_last("rank"), "shard"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(rank_window)
    total_copies = F.sum("copies").over(unbounded_window)
    duplicates = units.withColumns({"place": row_number, "total": total_copies}).filter(
        "repeated OR total >= needed"
    )
    spans = duplicates.selectExpr(
        "shard",
        "repeated",
        "place",
        "is_passage",
        "posexplode(spans) AS (number, span)",
    )
    return spans.filter("repeated OR place > 1 OR number > 0").select(
        "shard", "is_passage", "span.*"
    )


def _sort_by_rank(shard: pa.Table) -> tuple[pa.Table, pa.Array]:
    """Return a shard's rows and texts in the order every pass uses. Spans are offsets into the concatenated texts."""
    rows = shard.sort_by([("rank", "ascending"), ("tie", "ascending")])
    return rows, column_to_array(rows, "doc").field("text")


class _TokenizedShard:
    """The normalised words of one shard and the positions of its lines and passages."""

    def __init__(self, shard: pa.Table, sizes: UnitSizes):
        self.rows, texts = _sort_by_rank(shard)
        self.content, self.text_bounds = from_binary(texts.fill_null(""))
        self.sizes = sizes
        self.words = split_words(texts.fill_null(""))
        normalised = pc.utf8_lower(pc.utf8_normalize(self.words.vocabulary, "NFKC"))
        self._word_hashes = hash_strings(normalised)[self.words.codes]
        self._has_content = pc.match_substring_regex(normalised, r"[\pL\pN]").to_numpy(
            False
        )[self.words.codes]
        self.hasher = RollingHasher(self._word_hashes)
        self.passages = ranges(
            self.words.bounds[:-1],
            np.maximum(self.words.counts - sizes.passage_words + 1, 0),
        )

        anchor_words = sizes.passage_words // 2
        self._choices = sizes.passage_words - anchor_words + 1
        self._halves = self.hasher(
            np.arange(len(self.words.codes) - anchor_words + 1), anchor_words
        )
        self.passage_anchors = _sliding_window_extreme(
            np.minimum, self._halves, self._choices
        )[self.passages]

    def counted(self) -> np.ndarray:
        """Return the anchor and line hashes to count across the corpus."""
        return np.concatenate([self.anchors(), self.lines()[2]])

    def anchors(self) -> np.ndarray:
        """Return the hash of each half-length n-gram that is the minimum of some passage, once per position."""
        min_hashes = np.zeros(len(self._halves) + self._choices - 1, np.uint64)
        min_hashes[self.passages + self._choices - 1] = self.passage_anchors
        return mix64(
            self._halves[
                self._halves
                == _sliding_window_extreme(np.maximum, min_hashes, self._choices)
            ]
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, word count and digest of each non-blank line."""
        line_breaks = np.flatnonzero(
            (self.content == ord("\n")) | (self.content == ord("\r"))
        )
        bounds = np.union1d(
            np.searchsorted(self.words.starts, line_breaks), self.words.bounds
        )
        # Avoid a polynomial hash for lines: it collides on certain pairs of long sequences.
        digests = hash_strings(to_binary(self._word_hashes, bounds))
        non_blank = reduce_rows(self._has_content, bounds) > 0
        return bounds[:-1][non_blank], np.diff(bounds)[non_blank], digests[non_blank]


def _sliding_window_extreme(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_candidate_units(
    table: pa.Table, corpus_counts: CorpusCounts, sizes: UnitSizes
) -> pa.Table:
    """Return a row per unit that may reach its `needed` count, followed by the spans `repeated` within the shard.

    The `repeated` spans are later occurrences of units with enough `copies` in this shard alone, so they need no
    cross-shard comparison. Every other unit lists all of its few `spans`. This limits skew: even the most frequent
    digest contributes only one row per shard to its group.
    """
    shard = _TokenizedShard(table, sizes)
    line_starts, line_lengths, digests = shard.lines()
    min_copies = np.where(line_lengths >= sizes.line_words, 2, sizes.boilerplate_copies)
    is_frequent = corpus_counts(digests) >= min_copies
    passage_starts = shard.passages[corpus_counts(mix64(shard.passage_anchors)) > 1]
    digests = np.concatenate(
        [digests[is_frequent], shard.hasher(passage_starts, sizes.passage_words)]
    )
    min_copies = np.concatenate(
        [min_copies[is_frequent], np.full(len(passage_starts), 2)]
    )
    starts = shard.words.starts[
        np.concatenate([line_starts[is_frequent], passage_starts])
    ]
    ends = shard.words.ends[
        np.concatenate(
            [
                (line_starts + line_lengths)[is_frequent],
                passage_starts + sizes.passage_words,
            ]
        )
        - 1
    ]

    order = np.argsort(digests, kind="stable")
    unique_digests, bounds = find_runs(digests[order])
    copies = np.diff(bounds)
    min_copies = min_copies[order[bounds[:-1]]]
    span_counts = np.where(copies >= min_copies, 1, copies)
    candidate_indices = order[ranges(bounds[:-1], span_counts)]
    repeat_starts, repeat_ends = _merge_spans(
        np.delete(starts, candidate_indices), np.delete(ends, candidate_indices)
    )
    is_passage = np.arange(len(digests)) >= np.count_nonzero(is_frequent)
    has_passage = _spans_containing(
        repeat_starts,
        np.delete(starts, candidate_indices)[np.delete(is_passage, candidate_indices)],
    )
    starts = np.concatenate([starts[candidate_indices], repeat_starts])
    ends = np.concatenate([ends[candidate_indices], repeat_ends])
    ones = np.ones(len(repeat_starts), np.int64)
    span_bounds = lengths_to_bounds(np.concatenate([span_counts, ones]))
    row_indices = (
        np.searchsorted(shard.text_bounds, starts[span_bounds[:-1]], "right") - 1
    )
    rows = shard.rows.select(["rank", "shard", "tie"]).take(row_indices)
    salted_keys = rows["tie"].to_numpy()[len(unique_digests) :] ^ repeat_starts
    return pa.table(
        {
            "digest": np.concatenate([unique_digests.view(np.int64), salted_keys]),
            "repeated": np.arange(len(rows)) >= len(unique_digests),
            "rank": rows["rank"],
            "shard": rows["shard"],
            "copies": np.concatenate([copies, ones]),
            "needed": np.concatenate([min_copies, ones]),
            "is_passage": np.concatenate([is_passage[order[bounds[:-1]]], has_passage]),
            "spans": to_lists(
                to_structs(start=starts.astype(np.int32), end=ends.astype(np.int32)),
                span_bounds,
            ),
        }
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge overlapping ones. Adjacent spans stay separate, as they may belong to different texts."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _spans_containing(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted spans that contain any of `positions`. Every position must lie in some span."""
    return (
        np.bincount(
            np.searchsorted(starts, positions, "right") - 1, minlength=len(starts)
        )
        > 0
    )


def _remove_spans_from_shard(shard: pa.Table, spans: pa.Table) -> pa.Table:
    rows, texts = _sort_by_rank(shard)
    content, text_bounds = from_binary(texts.fill_null(""))
    starts, ends = _merge_spans(spans["start"].to_numpy(), spans["end"].to_numpy())
    has_passage = _spans_containing(
        starts, spans["start"].filter(spans["is_passage"]).to_numpy()
    )
    span_bounds = np.searchsorted(starts, text_bounds)
    output_texts = texts.to_pylist()
    removed = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(span_bounds)):
        span_slice = slice(span_bounds[row], span_bounds[row + 1])
        byte_offsets = [
            text_bounds[row],
            *np.column_stack([starts[span_slice], ends[span_slice]]).ravel(),
            text_bounds[row + 1],
        ]
        char_offsets = np.cumsum(
            [
                len(content[start:end].tobytes().decode())
                for start, end in pairwise(byte_offsets)
            ]
        )
        char_spans = char_offsets[:-1].reshape(-1, 2)
        output_texts[row], removed_spans = _remove_spans_from_text(
            output_texts[row], char_spans.tolist()
        )
        passage_mask = _spans_containing(
            np.array(removed_spans)[:, 0], char_spans[has_passage[span_slice], 0]
        )
        removed[row] = [
            (*span, "passage" if is_passage else "line")
            for span, is_passage in zip(removed_spans, passage_mask)
        ]
    return pa.table(
        {
            "doc": rows["doc"],
            "text": pa.array(output_texts, texts.type),
            "removed": pa.array(removed, _SPANS_TYPE),
        }
    )


def _remove_spans_from_text(
    text: str, spans: list[list[int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove spans from a text, keeping the whitespace on whichever side of each span has more line breaks."""
    whitespace = WHITESPACE_BYTES.decode()
    removed_spans = []
    kept_segments = []
    merged_spans = spans[:1]
    for start, end in spans[1:]:
        if text[merged_spans[-1][1] : start].strip(whitespace):
            merged_spans.append([start, end])
        else:
            merged_spans[-1][1] = end

    position = 0
    for (start, end), (next_start, _) in pairwise([*merged_spans, [len(text), None]]):
        before = text[position:start]
        after = text[end:next_start]
        gap_before = before[len(before.rstrip(whitespace)) :]
        gap_after = after[: len(after) - len(after.lstrip(whitespace))]
        is_first = before == gap_before
        is_last = after == gap_after
        if is_last or (
            not is_first and gap_before.count("\n") <= gap_after.count("\n")
        ):
            start -= len(gap_before)
        if is_first or (not is_last and gap_before.count("\n") > gap_after.count("\n")):
            end += len(gap_after)
        kept_segments.append(text[position:start])
        removed_spans.append((start, end))
        position = end
    return "".join(kept_segments) + text[position:], removed_spans
