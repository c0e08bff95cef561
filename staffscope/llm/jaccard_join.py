"""Exact self-join of documents on the Jaccard similarity of their word shingles, using prefix filtering.

Implements Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008). When each set is
sorted by ascending shingle frequency, two similar sets must share a shingle in their prefixes. Sets are joined on those
prefixes; candidate pairs must pass the length, positional and suffix filters, and are then verified once.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single shingle. A
null text or one without words has an empty set, which matches nothing. Shingles are compared by hash. Every input row
is treated as a document, even if its id is null or duplicated; other columns are ignored. Empty input returns no rows.
Texts are never truncated, and each needs tens of times its size in task memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.batches import column_to_array, text_digest, sanitize_text
from staffscope.llm.components import connected_components
from staffscope.llm.ragged import (
    lengths_to_bounds,
    ranges,
    reduce_rows,
    sort_rows,
    to_lists,
    to_structs,
)
from staffscope.llm.shards import CorpusCounts, Shards, text_size
from staffscope.llm.words import RollingHasher, hash_strings, split_words
from staffscope.operators.joins import join_lookup
from staffscope.workspace import materialize, materialize_with_metrics, scratch

# Maximum number of keys to broadcast. Each key is an id and a digest, so the hash table stays under 100 MB.
_BROADCAST_KEYS = 1_000_000

_PARITY_WORDS = 4
_PARITY_COLUMNS = [f"parity_{word}" for word in range(_PARITY_WORDS)]
_ENTRY_COLUMNS = ["text_id", "size", "rest", *_PARITY_COLUMNS]
_SHINGLE_SETS_SCHEMA = (
    "text_id bigint, digest binary, first_id bigint, size bigint, shared array<bigint>, "
    f"prefix array<struct<gram: bigint, rest: bigint, {', '.join(f'{name}: bigint' for name in _PARITY_COLUMNS)}>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def is_reached(self, overlap: str, left_size: str, right_size: str) -> str:
        """Return a SQL predicate for whether two sets with the given sizes and overlap meet the threshold."""
        numerator, denominator = self.ratio
        return f"({overlap}) * {numerator + denominator} >= ({left_size} + {right_size}) * {numerator}"


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts: `left_id`, `right_id` (the smallest id of each text) and `jaccard`.

    A cluster of n near duplicates has about n^2 / 2 pairs. If only groups are needed, use `find_near_duplicate_groups`.
    """
    with scratch(docs.sparkSession) as persist:
        _, sets = _build_ordered_shingle_sets(docs, similarity)
        return persist(
            _find_all_links(sets, similarity).select("left_id", "right_id", "jaccard")
        )


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: `doc_id`, `representative_id` (its text's id in `find_similar_pairs`) and `n_links`.

    `n_links` is the number of other documents similar to it. Exact duplicates are counted without generating pairs,
    but distinct texts cost as much as `find_similar_pairs`. Null text is treated as empty, and neither has links.
    """
    with scratch(docs.sparkSession) as persist:
        doc_digests, sets = _build_ordered_shingle_sets(docs, similarity)
        link_counts = _count_links_per_text(
            doc_digests, sets, _find_all_links(sets, similarity)
        )
        return persist(join_lookup(doc_digests, link_counts, ["digest"]).drop("digest"))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` and `component_size`.

    `component_id` is the smallest id in the document's connected component, or null if all ids in it are null.
    """
    with scratch(docs.sparkSession) as persist:
        return persist(_group_documents(docs, similarity).drop("digest", "is_head"))


def find_groups_with_evidence(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the output of `find_near_duplicate_groups` plus the verified pairs that connect each group.

    `representative_id` is the smallest id in the group with the same text as the document. On a representative's row,
    `links` lists other representatives as (`doc_id`, `jaccard`); each pair is stored on only one of its endpoints.
    Together, the pairs span all texts in the group. Texts already known to be connected aren't compared, so the cost
    stays linear in the size of a near-duplicate cluster; `find_similar_pairs` also returns those skipped pairs.
    """
    with scratch(docs.sparkSession) as persist:
        doc_digests, sets = _build_ordered_shingle_sets(docs, similarity)
        grouped, links = _group_texts(sets, similarity)
        representatives = sets.selectExpr("digest", "first_id AS representative_id")
        adjacency = sets.join(_build_adjacency_lists(links), "text_id").selectExpr(
            "digest", "first_id AS doc_id", "links"
        )
        with_representatives = join_lookup(
            _assign_components(doc_digests, grouped), representatives, ["digest"]
        )
        with_links = join_lookup(
            with_representatives,
            adjacency,
            ["digest", "doc_id"],
            "left",
            match_nulls=True,
        )
        fallbacks = {
            "representative_id": "if(n_shingles > 0, representative_id, doc_id)",
            "links": "nvl(links, array())",
        }
        return persist(
            with_links.withColumns(
                {name: F.expr(sql) for name, sql in fallbacks.items()}
            ).drop("digest", "is_head")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Texts without words match nothing and are kept. Rows with the same id and text are deduplicated to one row.

    Duplicates are identified on the key columns alone, and only their keys are joined back to the documents. Up to a
    million keys (by exact count) are broadcast to avoid shuffling the texts; more than that requires a shuffle on the
    join key. Identical rows are pre-aggregated within each task, so that heavily duplicated rows don't cause skew.
    """
    join_keys = ["doc_id", "digest"]
    with scratch(docs.sparkSession) as persist:
        key_counts = (
            _group_documents(docs, similarity).groupBy(*join_keys, "is_head").count()
        )
        duplicate_keys = persist(
            key_counts.filter("NOT is_head OR count > 1").drop("count")
        )
    n_keys, n_repeated_heads = duplicate_keys.selectExpr(
        "count(*)", "count_if(is_head)"
    ).first()
    if n_keys <= _BROADCAST_KEYS:
        duplicate_keys = F.broadcast(duplicate_keys)
    rows = docs.select(_doc_id(), _digest_column(), F.struct("*").alias("row"))
    deduplicated = join_lookup(
        rows, duplicate_keys, join_keys, "left_anti", match_nulls=True
    )
    if n_repeated_heads:
        repeated_heads = join_lookup(
            rows,
            duplicate_keys.filter("is_head"),
            join_keys,
            "left_semi",
            match_nulls=True,
        )
        deduplicated = deduplicated.union(
            repeated_heads.groupBy(*join_keys).agg(F.any_value("row"))
        )
    return deduplicated.select("row.*")


def _doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def _digest_column() -> Column:
    return text_digest("text").alias("digest")


def _find_all_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    entries = _entries(sets.withColumn("group", F.col("text_id")))
    return _verified(_generate_cross_group_pairs(entries, similarity), sets, similarity)


def _count_links_per_text(
    doc_digests: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return `digest`, `representative_id` and `n_links` for each distinct text."""
    doc_counts = doc_digests.groupBy("digest").agg(F.count("*").alias("copies"))
    texts = materialize(
        sets.select("digest", "text_id", "first_id", "size").join(doc_counts, "digest")
    )
    edges = links.selectExpr("stack(2, left, right, right, left) AS (text_id, partner)")
    weighted_edges = edges.join(
        texts.selectExpr("text_id AS partner", "copies"), "partner"
    )
    neighbor_counts = weighted_edges.groupBy("text_id").agg(
        F.sum("copies").alias("partners")
    )
    return texts.join(neighbor_counts, "text_id", "left").selectExpr(
        "digest",
        "first_id AS representative_id",
        "if(size > 0, copies - 1, 0) + coalesce(partners, 0) AS n_links",
    )


def _build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Store each link on its lower-degree endpoint, so hubs store none and no list exceeds sqrt(2 * total links)."""
    edges = links.selectExpr(
        "left",
        "right",
        "jaccard",
        "stack(2, left, right_id, right, left_id) AS (text_id, doc_id)",
    )
    with_degree = join_lookup(edges, edges.groupBy("text_id").count(), ["text_id"])
    oriented = with_degree.groupBy("left", "right").agg(
        F.expr("min(struct(count, text_id, doc_id, jaccard)) AS end")
    )
    return oriented.groupBy("end.text_id").agg(
        F.expr("sort_array(collect_list(struct(end.doc_id, end.jaccard))) links")
    )


def _group_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    doc_digests, sets = _build_ordered_shingle_sets(docs, similarity)
    return _assign_components(doc_digests, _group_texts(sets, similarity)[0])


def _assign_components(doc_digests: DataFrame, grouped: DataFrame) -> DataFrame:
    texts = grouped.selectExpr("digest", "size AS n_shingles", "group")
    doc_groups = materialize(join_lookup(doc_digests, texts, ["digest"]))
    group_heads = (
        doc_groups.filter("n_shingles > 0")
        .groupBy("group")
        .agg(
            F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, digest)) AS head"),
            F.expr("count(*) AS members"),
        )
    )
    return join_lookup(doc_groups, group_heads, ["group"], "left").selectExpr(
        "doc_id",
        "digest",
        "n_shingles",
        "coalesce(head.doc_id, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
        "head IS NULL OR (doc_id <=> head.doc_id AND digest = head.digest) AS is_head",
    )


def _group_texts(
    sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign linked texts the same `group` without comparing all pairs in a large cluster; also return the links used.

    The first pass compares each text with only one hub per prefix shingle, which connects a cluster in linear time.
    The second checks all remaining cross-group candidates, so that no link that could merge two groups is missed.
    """
    singletons = sets.withColumn("group", F.col("text_id"))
    hub_pairs = materialize(_generate_hub_pairs(_entries(singletons), similarity))
    hub_links = materialize(_verified(hub_pairs, sets, similarity))
    grouped = _merge_groups(singletons, hub_links)
    remaining_pairs = _generate_cross_group_pairs(_entries(grouped), similarity).join(
        hub_pairs, ["left", "right"], "left_anti"
    )
    cross_group_links = materialize(_verified(remaining_pairs, sets, similarity))
    return _merge_groups(grouped, cross_group_links), hub_links.unionByName(
        cross_group_links
    )


def _merge_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(
        links.select("left_group", "right_group")
    ).withColumnRenamed("node", "group")
    return (
        sets.join(roots, "group", "left")
        .withColumn("group", F.coalesce("root", "group"))
        .drop("root")
    )


def _entries(sets: DataFrame) -> DataFrame:
    """Explode the prefixes into inverted index entries, one row per text and prefix shingle."""
    entries = sets.filter("size(prefix) > 0").select(
        "text_id", "size", "group", F.inline("prefix")
    )
    return entries.select("gram", F.struct("group", *_ENTRY_COLUMNS).alias("entry"))


def _generate_hub_pairs(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each entry with its shingle's hub: the text with the smallest fraction of rarer shingles."""
    hubs = entries.groupBy("gram").agg(
        F.expr("max(struct((entry.rest + 1) / entry.size, entry)).entry AS x")
    )
    return _filter_candidate_pairs(
        join_lookup(entries.withColumnRenamed("entry", "y"), hubs, ["gram"]), similarity
    )


def _generate_cross_group_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs of texts in different groups that share a prefix shingle and pass the filters.

    Entries in a shingle's largest group are joined only to entries in other groups, never to each other. The smaller
    set of a pair only needs the shorter prefix required to match a set of its own size.
    """
    group_sizes = entries.groupBy("gram", "entry.group").count()
    gram_stats = group_sizes.groupBy("gram").agg(
        F.expr("max_by(group, count) AS largest"), F.expr("count(*) AS groups")
    )
    multi_group = join_lookup(entries, gram_stats.filter("groups > 1"), ["gram"])
    multi_group = materialize(
        multi_group.selectExpr("gram", "entry", "entry.group = largest AS inside")
    )
    smaller = multi_group.filter(
        similarity.is_reached("entry.rest + 1", "entry.size", "entry.size")
    )
    larger = multi_group.selectExpr(
        "gram",
        "entry AS y",
        "explode(if(inside, array(false), array(false, true))) inside",
    )
    candidates = smaller.withColumnRenamed("entry", "x").join(
        larger, ["gram", "inside"]
    )
    return _filter_candidate_pairs(
        candidates.filter(
            "x.size < y.size OR (x.size = y.size AND x.text_id < y.text_id)"
        ),
        similarity,
    )


def _filter_candidate_pairs(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct `x`, `y` pairs that could meet the threshold if the joined shingle is the first they share.

    For the suffix filter, the shingles after that one are hashed into buckets. A bucket whose count parity differs
    between the two suffixes must contain at least one shingle that they don't share.
    """
    numerator, denominator = similarity.ratio
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in _PARITY_COLUMNS
    )
    length_filter = f"least(x.size, y.size) * {denominator} >= greatest(x.size, y.size) * {numerator}"
    positional_filter = similarity.is_reached(
        "1 + least(x.rest, y.rest)", "x.size", "y.size"
    )
    suffix_filter = similarity.is_reached(
        f"1 + (x.rest + y.rest - ({hamming_distance})) div 2", "x.size", "y.size"
    )
    filtered = candidates.filter(
        f"x.group != y.group AND {length_filter} AND {positional_filter} AND {suffix_filter}"
    )
    return filtered.selectExpr(
        "least(x.text_id, y.text_id) AS left",
        "greatest(x.text_id, y.text_id) AS right",
        "if(x.text_id < y.text_id, x.group, y.group) AS left_group",
        "if(x.text_id < y.text_id, y.group, x.group) AS right_group",
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact Jaccard similarity."""
    candidate_sets = sets.filter("size(shared) > 0").select(
        "text_id", "first_id", "size", "shared"
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            candidate_sets.toDF(side, f"{side}_id", f"{side}_size", f"{side}_shared"),
            side,
        )
    with_overlap = pairs.withColumn(
        "overlap", F.expr("bigint(size(array_intersect(left_shared, right_shared)))")
    )
    matches = with_overlap.filter(
        similarity.is_reached("overlap", "left_size", "right_size")
    )
    id_columns = [
        f"{side}{suffix}"
        for side in ("left", "right")
        for suffix in ("", "_id", "_group")
    ]
    return matches.selectExpr(
        *id_columns, "overlap / (left_size + right_size - overlap) AS jaccard"
    )


def _build_ordered_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the text digest of each document and the ordered shingle set of each distinct text."""
    doc_sizes = docs.select(_doc_id(), _digest_column(), text_size().alias("bytes"))
    doc_digests, metrics = materialize_with_metrics(doc_sizes, bytes=F.sum("bytes"))
    texts = docs.select(
        _doc_id(), _digest_column(), sanitize_text("text").alias("text")
    )
    batch_deduplicated = texts.mapInArrow(
        _deduplicate_batches, "doc_id bigint, digest binary, text string"
    )
    shards = Shards.deal(
        batch_deduplicated, F.xxhash64("digest"), metrics["bytes"] or 0
    )
    sets = shards.visit_with_counts(
        lambda shard: _compute_shingle_sets(
            _deduplicate_texts(shard), similarity.shingle_words
        )[0],
        partial(_order_shingles_by_rarity, similarity=similarity),
        _SHINGLE_SETS_SCHEMA,
    )
    return doc_digests.drop("bytes"), materialize(sets)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, so that a heavily duplicated text doesn't skew its shard."""
    for batch in batches:
        yield from _deduplicate_texts(pa.Table.from_batches([batch])).to_batches(
            max_chunksize=1000
        )


def _deduplicate_texts(rows: pa.Table) -> pa.Table:
    """Return the row with the smallest id for each text, sorted by digest."""
    keys = rows.select(["digest", "doc_id"]).append_column(
        "row", pa.array(np.arange(len(rows)))
    )
    keys = keys.sort_by([("digest", "ascending"), ("doc_id", "ascending")])
    _, first_indices = np.unique(
        column_to_array(keys, "digest").dictionary_encode().indices, return_index=True
    )
    return rows.take(keys["row"].take(first_indices))


def _compute_shingle_sets(
    texts: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a ragged array (values and row bounds)."""
    words = split_words(column_to_array(texts, "text"))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hasher = RollingHasher(hash_strings(words.vocabulary)[words.codes])
    shingles = hasher(ranges(words.bounds[:-1], counts), np.repeat(widths, counts))
    bounds = lengths_to_bounds(counts)
    is_first = sort_rows(shingles, bounds)
    return shingles[is_first], lengths_to_bounds(reduce_rows(is_first, bounds))


def _order_shingles_by_rarity(
    shard: pa.Table, corpus_counts: CorpusCounts, similarity: SimilarityConfig
) -> pa.Table:
    """Sort each text's shingles by ascending document frequency and build its prefix entries.

    Shingles unique to one text sort first and can't match, so they are counted but not stored. If a text's entire
    prefix consists of such shingles, it can't match any other text and none of its shingles are stored.
    """
    texts = _deduplicate_texts(shard)
    shingles, bounds = _compute_shingle_sets(texts, similarity.shingle_words)
    frequencies = corpus_counts(shingles)
    sizes = np.diff(bounds)
    shared_counts = reduce_rows(frequencies > 1, bounds)
    numerator, denominator = similarity.ratio
    min_overlap = np.maximum(-(-sizes * numerator // denominator), 1)
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)

    keep_mask = (frequencies > 1) & np.repeat(prefix_lengths > 0, sizes)
    frequency_buckets = np.floor(4 * np.log2(frequencies[keep_mask] + 0.5)).astype(
        np.uint64
    )
    grams = (frequency_buckets << 56 | shingles[keep_mask] >> 8).astype(np.int64)
    gram_bounds = lengths_to_bounds(np.where(prefix_lengths > 0, shared_counts, 0))
    sort_rows(grams, gram_bounds)
    return pa.table(
        {
            "text_id": texts["shard"].to_numpy() << 32 | np.arange(len(texts)),
            "digest": texts["digest"],
            "first_id": texts["doc_id"],
            "size": sizes,
            "shared": to_lists(grams, gram_bounds),
            "prefix": _build_prefix_entries(grams, gram_bounds, prefix_lengths),
        }
    )


def _build_prefix_entries(
    grams: np.ndarray, bounds: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return each prefix shingle with its suffix length and a bitmap of the suffix's count parity per hash bucket."""
    prefix_indices = ranges(bounds[:-1], lengths)
    last_indices = np.repeat(bounds[1:] - 1, lengths)
    parities = {}
    for word, name in enumerate(_PARITY_COLUMNS):
        running_xor = np.bitwise_xor.accumulate(
            np.where((grams >> 6) % _PARITY_WORDS == word, 1 << (grams & 63), 0)
        )
        parities[name] = running_xor[last_indices] ^ running_xor[prefix_indices]
    return to_lists(
        to_structs(
            gram=grams[prefix_indices], rest=last_indices - prefix_indices, **parities
        ),
        lengths_to_bounds(lengths),
    )
