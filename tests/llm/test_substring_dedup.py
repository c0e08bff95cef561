"""Tests for substring deduplication against a brute-force reference that stores every line and word n-gram."""

import random
import re
import unicodedata
from collections import Counter

import pytest

from staffscope.llm import queries
from staffscope.llm.substring_dedup import UnitSizes, remove_duplicate_substrings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def tokenize_lines(text):
    return [
        words
        for line in re.split("[\r\n]", text or "")
        if (words := re.findall(WORD_PATTERN, line))
    ]


def normalize_words(words):
    return tuple(unicodedata.normalize("NFKC", word).lower() for word in words)


def brute_force_dedup(texts, sizes):
    seen = set()
    line_counts = Counter(
        normalize_words(line) for text in texts for line in tokenize_lines(text)
    )
    for text in texts:
        lines = tokenize_lines(text)
        words = [word for line in lines for word in line]
        normalized = normalize_words(words)
        units = [
            ("run", start, start + sizes.passage_words)
            for start in range(len(words) - sizes.passage_words + 1)
        ]
        start, removed_indices = 0, set()
        for line in lines:
            is_eligible = (
                len(line) >= sizes.line_words
                or line_counts[normalize_words(line)] >= sizes.boilerplate_copies
            )
            if is_eligible and any(map(str.isalnum, "".join(normalize_words(line)))):
                units.append(("line", start, start + len(line)))
            start += len(line)
        for kind, start, end in units:
            if (kind, *normalized[start:end]) in seen:
                removed_indices.update(range(start, end))
            seen.add((kind, *normalized[start:end]))
        yield [word for i, word in enumerate(words) if i not in removed_indices]


def assert_matches_brute_force(rows, texts, sizes):
    """Assert that `rows` of (doc_id, text, removed spans) match brute-force deduplication of `texts`."""
    assert len(rows) == len(texts)
    for (_, deduped_text, spans), text, expected in zip(
        sorted(rows), texts, brute_force_dedup(texts, sizes)
    ):
        assert re.findall(WORD_PATTERN, deduped_text or "") == expected
        for span in reversed(spans):
            text = text[: span.start] + text[span.end :]
        assert deduped_text == text


def deduplicate_texts(docs_df, **options):
    return {
        row.doc.doc_id: row.text
        for row in remove_duplicate_substrings(docs_df, **options).collect()
    }


@pytest.mark.parametrize(
    "sizes", [UnitSizes(), UnitSizes(20), UnitSizes(1, 2), UnitSizes(3, 7)], ids=str
)
def test_matches_brute_force_on_texts_with_shared_fragments(spark, sizes):
    rng = random.Random(sizes.passage_words)
    fragments = [
        prose(seed, rng.choice([1, 3, 7, 19, 20, 49, 50, 90]), rng.choice([1, 3, 5000]))
        for seed in range(40)
    ]
    texts = [
        "".join(
            rng.choice([*fragments, prose(rng.random(), 9)]) + rng.choice(" \n\t")
            for _ in range(rng.randrange(6))
        )
        for _ in range(150)
    ]
    texts = [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS]
    rows = (
        remove_duplicate_substrings(create_documents_df(spark, texts), sizes)
        .select("doc.doc_id", "text", "removed")
        .collect()
    )
    assert_matches_brute_force(rows, texts, sizes)


def test_query_matches_brute_force_on_sample_documents(spark, tiny_dir):
    texts = [
        row.text
        for row in queries.read_corpus_table(spark, tiny_dir)
        .orderBy("doc_id")
        .collect()
    ]
    result = queries.substring_dedup(spark, tiny_dir).collect()
    assert_matches_brute_force(
        [(row.doc_id, row.text, row.removed_spans) for row in result],
        texts,
        UnitSizes(),
    )
    assert all(
        row.removed_chars == len(texts[row.doc_id]) - len(row.text) for row in result
    )
    assert all(row.has_repeats == bool(row.removed_spans) for row in result)
    assert (
        0
        < sum(
            any(span.kind == "passage" for span in row.removed_spans) for row in result
        )
        < len(texts) / 3
    )
    lenient_df = remove_duplicate_substrings(
        queries.read_corpus_table(spark, tiny_dir), UnitSizes(line_words=20)
    )
    assert 0 < lenient_df.filter("size(removed) > 0").count() < len(texts) / 3


def test_removes_exact_spans_and_preserves_formatting(spark):
    passage = prose(1, 51)
    line = prose(2, 20)
    long_text = prose(3, 300_000)
    expected_by_input = {
        f"before {passage} after\n{line}": f"before {passage} after\n{line}",
        f"déjà {passage.replace('é', 'É').replace('k', 'K').replace(' ', '  ')} vu": "déjà vu",
        f"one\n{line}\n  two\n\n{passage} three {passage}\nfour": "one\n  two\n\nthree\nfour",
        f" {line}\n{passage}\n": "",
        f"{line} is only part of this line": f"{line} is only part of this line",
        f"{long_text} {passage} last": f"{long_text} last",
    }
    assert deduplicate_texts(
        create_documents_df(spark, list(expected_by_input))
    ) == dict(enumerate(expected_by_input.values()))


def test_removes_duplicate_lines_but_keeps_punctuation_only_lines(spark):
    line, passage = prose(1, 19), prose(2, 50)
    texts = [
        f"{line}\nHome\nint f() {{\n}}\n---\n{passage}",
        f"{line}\nint g() {{\n}}\n---\nHOME\nsee {passage}",
    ]
    (row,) = (
        remove_duplicate_substrings(create_documents_df(spark, texts))
        .filter("size(removed) > 0")
        .collect()
    )
    assert (row.doc.doc_id, row.text) == (1, "int g() {\n}\n---\nsee")
    assert [span.kind for span in row.removed] == ["line", "line", "passage"]


def test_keeps_distinct_lines_that_collide_under_polynomial_hash(spark):
    thue_morse = [i.bit_count() % 2 for i in range(1024)]
    texts = [" ".join(words[bit] for bit in thue_morse) for words in ("ab", "ba")]
    assert deduplicate_texts(
        create_documents_df(spark, texts), sizes=UnitSizes(passage_words=2000)
    ) == dict(enumerate(texts))


@pytest.mark.parametrize(
    "per_text",
    [[1] * 9, [1] * 10, [3, 3, 3], [4, 3, 3], [9], [10], [1, 12, 2], [1] * 200],
)
def test_short_line_is_deduplicated_as_boilerplate_at_ten_copies(spark, per_text):
    line = "\nBack to top"
    unique_texts = [prose(seed, 8) for seed in range(len(per_text))]
    texts = [text + line * copies for text, copies in zip(unique_texts, per_text)]
    expected = (
        [unique_texts[0] + line, *unique_texts[1:]] if sum(per_text) >= 10 else texts
    )
    assert deduplicate_texts(
        create_documents_df(spark, texts), sizes=UnitSizes(line_words=20)
    ) == dict(enumerate(expected))


def test_keeps_first_copy_by_rank_and_handles_null_and_duplicate_ids(spark):
    text_a, text_b = prose(1, 30), prose(2, 30)
    docs_df = spark.createDataFrame(
        [
            (None, text_a),
            (7, text_a),
            (4, text_a),
            (4, text_a),
            (None, text_b),
            (None, text_b),
        ],
        DOCUMENT_SCHEMA,
    )
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(docs_df)
    ).selectExpr("doc.doc_id", "text", "doc.rank")
    expected = [(None, ""), (7, ""), (4, text_a), (4, ""), (None, text_b), (None, "")]
    assert_same_rows(result_df, [(*row, "extra") for row in expected])
    assert (
        deduplicate_texts(
            docs_df.selectExpr("*", "-doc_id AS priority"), rank_by="priority"
        )[7]
        == text_a
    )


def test_keeps_one_copy_when_identical_rows_exceed_shard_size(spark):
    first_text = prose(1, 60)
    duplicated_text = prose(2, 1000)
    docs_df = spark.createDataFrame(
        [
            (1, first_text),
            *[(2, f"{duplicated_text} {first_text}")] * 600,
            (3, f"{duplicated_text} end"),
        ],
        DOCUMENT_SCHEMA,
    )
    result_df = (
        remove_duplicate_substrings(docs_df).groupBy("doc.doc_id", "text").count()
    )
    assert_same_rows(
        result_df,
        [(1, first_text, 1), (2, duplicated_text, 1), (2, "", 599), (3, "end", 1)],
    )


def test_texts_are_shuffled_once(spark):
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, [prose(1, 60)] * 20)
    )
    assert sum(row.text != "" for row in result_df.collect()) == 1
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_texts(create_documents_df(spark, [])) == {}
