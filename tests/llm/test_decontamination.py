"""Test that the q-gram filter exactly matches a brute-force alignment of every passage against every text."""

import random
import re

import numpy as np
import pytest

from staffscope.llm import queries
from staffscope.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    find_skipped_items,
)
from staffscope.sources import files
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, intermediates_left

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(passage, 1):
        next_costs = np.append(
            prefix_len, np.minimum(costs[:-1] + (text_chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min())


def find_reference_leaks(item, text, rule):
    """Align the item from every start offset and return (start, end, min edits) per group of overlapping matches."""
    if len(item.encode()) < rule.min_bytes or len(item) < rule.q:
        return []
    min_length = min(len(item), rule.passage_chars)
    positions = np.arange(len(text) + 1, dtype=np.int16)
    mismatches = np.array(list(item), "U1")[:, None] != np.array(list(text), "U1")
    starts, matches, merged_spans = np.arange(len(item) - min_length + 1), [], []
    costs = np.zeros((len(starts), len(positions)), np.int16)
    for length in range(1, len(item) + 1):
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + mismatches[starts + length - 1]
        )
        costs = np.minimum.accumulate(next_costs - positions, axis=1) + positions
        edits = costs.min(axis=1)
        matched = (length >= min_length) & (
            edits <= min(int(length * rule.error_rate), length // rule.q - 1)
        )
        matches += zip(
            starts[matched].tolist(),
            (starts[matched] + length).tolist(),
            edits[matched].tolist(),
        )
        active = ~matched & (starts + length < len(item))
        starts, costs = starts[active], costs[active]
    for start, end, edits in sorted(matches):
        if end - start >= 2 * rule.passage_chars:
            assert any(
                start <= a and b <= end and b - a < 2 * rule.passage_chars
                for a, b, _ in matches
            )
        elif merged_spans and start < merged_spans[-1][1]:
            merged_spans[-1] = (
                merged_spans[-1][0],
                max(merged_spans[-1][1], end),
                min(merged_spans[-1][2], edits),
            )
        else:
            merged_spans.append((start, end, edits))
    return merged_spans


def apply_random_edits(rng, text, num_edits, alphabet):
    """Return a synthetic copy of `text` with random insertions, deletions and substitutions."""
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randrange(2)] = rng.choices(
            alphabet, k=rng.randrange(2)
        )
    return "".join(chars)


def find_leak_rows(docs_df, items, **options):
    leaks_df = find_leaks(
        docs_df,
        docs_df.sparkSession.createDataFrame(items, BENCHMARK_SCHEMA),
        **options,
    )
    return leaks_df.selectExpr("doc_id", "inline(leaks)")


@pytest.mark.parametrize(
    "rule, alphabet, index_chars",
    [(LeakRule(), "abcdé漢", 1 << 20), (LeakRule(0.2, 30, 10, 3), "abš", 300)],
    ids=str,
)
def test_matches_brute_force_above_and_below_edit_threshold(
    spark, rule, alphabet, index_chars
):
    rng = random.Random(0)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    items = [random_text(length) for length in (5, 19, 20, 33, 64, 99, 199, 260)] + [
        "ab" * 30
    ]
    texts = [
        random_text(rng.choice([0, 3, 80]))
        + apply_random_edits(
            rng, item, int(len(item) * rule.error_rate * rng.uniform(0, 4)), alphabet
        )[rng.randrange(3) :]
        + random_text(rng.choice([0, 3, 80]))
        for item in items * 14
    ]
    texts += [
        apply_random_edits(rng, item, 2 * len(item), alphabet) for item in items[1:] * 2
    ]
    chunk_matches = set()
    for item_id, item in enumerate(items):
        num_chunks = (
            max(len(item) // rule.passage_chars, 1)
            if len(item) >= rule.min_bytes
            else 0
        )
        for start, end in (
            (i * len(item) // num_chunks, (i + 1) * len(item) // num_chunks)
            for i in range(num_chunks)
        ):
            max_edits = min(
                int((end - start) * rule.error_rate), (end - start) // rule.q - 1
            )
            distances = enumerate(
                min_substring_edit_distance(item[start:end], text) for text in texts
            )
            chunk_matches |= {
                (doc_id, item_id) for doc_id, edits in distances if edits <= max_edits
            }
    expected = [
        (doc_id, item_id, *span)
        for item_id, item in enumerate(items)
        for doc_id, text in enumerate(texts)
        for span in find_reference_leaks(item, text, rule)
    ]
    assert chunk_matches < {row[:2] for row in expected}
    assert 30 < len({row[0] for row in expected}) < len(texts) - 30
    leaks_df = find_leak_rows(
        create_documents_df(spark, texts),
        list(enumerate(items)),
        rule=rule,
        index_chars=index_chars,
    )
    assert_same_rows(leaks_df.drop("text_end"), expected)


def test_finds_excerpts_at_every_offset_of_short_and_long_items(spark):
    rng = random.Random(1)
    items = [
        "".join(rng.choices("abcdefghijklm", k=length)) for length in (150, 300, 1300)
    ]
    excerpts = [
        (item_id, item[start : start + 60])
        for item_id, item in enumerate(items)
        for start in range(len(item) - 59)
    ]
    texts = [f"{'x' * 40}{excerpt}{'z' * 40}" for _, excerpt in excerpts] + [
        items[1][120:173]
    ]
    leaks_df = find_leak_rows(
        create_documents_df(spark, texts), list(enumerate(items))
    ).select("doc_id", "item_id", "edits")
    assert_same_rows(
        leaks_df, [(doc_id, item_id, 0) for doc_id, (item_id, _) in enumerate(excerpts)]
    )


def test_finds_full_item_when_its_shortest_passages_exceed_error_rate(spark):
    item = "".join(random.Random(2).choices("abcdefghijklm", k=100))
    # Synthetic case: all ten edits are in the middle, so every 60-character window contains them.
    leaks_df = find_leak_rows(
        create_documents_df(spark, [item[:45] + "x" * 10 + item[55:]]), [(0, item)]
    )
    assert_same_rows(leaks_df, [(0, 0, 0, 100, 100, 10)])


def test_ignores_case_and_punctuation_and_reports_original_offsets(spark):
    item = "  Which river, if any, flows through Étang-Vert?  "
    text = "😀 ... Quiz:\n\nWHICH   river (if any) flows\tthrough ÉTANG vert! None."
    (leak,) = find_leak_rows(create_documents_df(spark, [text]), [(7, item)]).collect()
    assert (leak.item_id, leak.edits) == (7, 0)
    assert (
        item[leak.item_start : leak.item_end] == item.strip(" ?")
        and text[leak.text_end :] == "! None."
    )


def test_respects_document_boundaries_and_fully_scans_long_or_repetitive_texts(spark):
    item = prose(1, 14)
    texts = [
        item[:60],
        item[60:],
        f"{prose(2, 300_000)} {item}",
        "a" * 30_000,
        prose(3, 500),
    ]
    texts += [item[:45], item[45:90]]
    leaks_df = find_leak_rows(
        create_documents_df(spark, texts, partitions=1), [(0, item), (1, "a" * 150)]
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"), [(0, 0), (1, 0), (2, 0), (3, 1)]
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = prose(1, 12)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*clean_rows, (None, item), (3, item)], DOCUMENT_SCHEMA)
    )
    items = [(None, item), (None, item), (1, None), (2, ""), (3, "?!"), (4, "one")]
    decontaminated_df = drop_contaminated(
        docs_df, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert_same_rows(
        find_leak_rows(docs_df, items).select("doc_id", "item_id"),
        [(None, None), (3, None)],
    )
    assert (
        find_leak_rows(docs_df, items[2:]).collect()
        == find_leak_rows(docs_df, []).collect()
        == []
    )
    assert (
        find_leak_rows(create_documents_df(spark, []), items).collect()
        == find_leak_rows(create_documents_df(spark, [None]), items).collect()
        == []
    )


def test_short_items_are_matched_or_reported_as_skipped(spark, caplog):
    question = "世界上最长的河流是哪一条河流呢"
    items = [(1, question), (2, "Who is it?"), (3, "你好吗"), (4, None)]
    leaks_df = find_leak_rows(
        create_documents_df(spark, [f"请问{question}？", "Who is it? 你好吗"]), items
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id"), [(0, 1)])
    assert "3 benchmark items are too short" in caplog.text
    assert_same_rows(
        find_skipped_items(spark.createDataFrame(items, BENCHMARK_SCHEMA)), items[1:]
    )


def test_multi_block_index_returns_same_rows_in_single_scan(spark, capsys):
    item_a, item_b = prose(1, 12), prose(2, 12)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item_a),
        (3, f"{item_b} and {item_a}"),
        (3, f"{item_b} and {item_a}"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )
    benchmark_df = spark.createDataFrame(
        [(None, item_a), (None, item_a.capitalize()), (1, item_b), (2, None)],
        BENCHMARK_SCHEMA,
    )
    with intermediates_left(spark) as intermediate_paths:
        leaks_df = find_leaks(docs_df, benchmark_df, index_chars=90)
    leaks_df.explain()
    plan = capsys.readouterr().out
    multi_block_rows = leaks_df.collect()
    assert (
        plan.count("Scan") == 1
        and "Exchange" not in plan
        and len(files.glob_paths(spark, f"{intermediate_paths[0]}/*")) >= 3
    )
    assert sorted(map(repr, multi_block_rows)) == sorted(
        map(repr, find_leaks(docs_df, benchmark_df).collect())
    )
    assert (
        sum(len(row.leaks) for row in multi_block_rows) == 5
        and len(intermediate_paths) == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    docs, items = (
        queries.read_corpus_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    item_pattern = re.compile("|".join(re.escape(item.text) for item in items))
    expected = [(doc.doc_id, bool(item_pattern.search(doc.text))) for doc in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
