"""Tests for the compiled quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
import regex

from staffscope.llm import queries, queries_sql
from staffscope.llm.quality_rules import (
    MEASURES,
    QualityRules,
    Threshold,
    apply_rules,
    filter_by_rules,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    create_documents_df,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_reference_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    stop_words = set(QualityRules().stop_words)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": len(regex.findall(r"\p{Lu}", text)),
        "n_letterless_words": sum(not regex.search(r"\p{L}", word) for word in words),
        "n_stop_words": sum(
            token in stop_words for token in regex.findall(r"\p{L}+", text.lower())
        ),
        "n_repeat_words": len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(5)
            }
        ),
        "n_lines": len(lines),
        "line_chars": sum(map(len, lines)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "dup_line_chars": sum(map(len, lines)) - sum(map(len, set(lines))),
        "n_bullet_lines": sum(
            bool(re.match(r"\s*[-*•‣◦▪]\s", line, re.ASCII)) for line in lines
        ),
        "n_ellipsis_lines": sum(
            line.rstrip(" \t\v\f\r").endswith(("...", "…")) for line in lines
        ),
    }


def find_reference_violations(counts, lang):
    thresholds_by_rule = {
        threshold.rule: threshold
        for threshold in QualityRules().thresholds
        if threshold.lang in (None, lang)
    }
    violations = []
    for threshold in thresholds_by_rule.values():
        numerator, denominator = (
            counts.get(name, 1) for name in MEASURES[threshold.measure]
        )
        if denominator and counts["n_words"] >= threshold.from_words:
            lower = Fraction(str(threshold.at_least or 0))
            upper = Fraction(str(threshold.at_most or 10**9))
            violations += (
                []
                if lower <= Fraction(numerator, denominator) <= upper
                else [threshold.rule]
            )
    return violations


def generate_sentence(seed, num_words=30):
    """Generate synthetic text in which every third word is a stop word."""
    return " ".join(
        word if i % 3 else "the"
        for i, word in enumerate(prose(seed, num_words).split())
    )


LOW_QUALITY_TEXTS = {
    "too_short": generate_sentence(1, 9),
    "odd_word_length": " ".join(f"the {word * 4}" for word in prose(1, 20).split()),
    "many_symbols": generate_sentence(1).replace("the", "the#"),
    "shouting": generate_sentence(1).upper(),
    "few_letters": generate_sentence(1) + " 1 2 3 4 5 6 7 8",
    "few_stop_words": prose(1, 60),
    "repeated_phrases": f"{generate_sentence(1)} {generate_sentence(1, 5)}",
    "choppy_lines": "\n".join(f"the {word}" for word in prose(1, 30).split()),
    "duplicate_lines": "\nmenu\n".join(generate_sentence(seed) for seed in range(5)),
    "duplicate_characters": "\n".join(
        [
            generate_sentence(1, 6),
            "x" * 90,
            generate_sentence(2, 3),
            generate_sentence(3, 3),
            "x" * 90,
        ]
    ),
    "bullet_list": "\n".join(f" - {generate_sentence(seed, 8)}" for seed in range(5)),
    "teasers": "\n".join(f"{generate_sentence(seed, 8)}... " for seed in range(5)),
}


def test_counts_and_verdicts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "a b",
        "A",
        "The,",
        "7",
        "#",
        "- x",
        "…",
        "😀",
        "é",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    random_texts = [
        " ".join(rng.choices(fragments[: rng.choice([2, 5, 16])], k=rng.randrange(80)))
        for _ in range(300)
    ]
    ngram_texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "a b c d e A b c d e",
        "a b\nc d e a b c\td e",
    ]
    long_texts = [
        prose(1, 150_000, 12),
        "again " * 100_000,
        "\n".join(prose(2, 50_000).split()),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *random_texts,
        *ngram_texts,
        *long_texts,
    ]
    rows = [
        (rng.choice([None, 1, 2]), text, rng.choice(["en", "de", None]))
        for text in texts
    ]
    result = apply_rules(
        with_conflicting_columns(
            spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, lang string")
        )
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        counts = compute_reference_counts(row.text)
        violations = find_reference_violations(counts, row.lang)
        assert row.verdict.asDict(recursive=True) == {
            "counts": counts,
            "broken_rules": violations,
            "kept": not violations,
        }


def test_each_rule_flags_only_its_target_text_and_clean_text_passes(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*LOW_QUALITY_TEXTS.values(), generate_sentence(1, 200)]
        )
    )
    violations_df = apply_rules(docs_df).select("doc_id", "verdict.broken_rules")
    assert_same_rows(
        violations_df, enumerate([*[[rule] for rule in LOW_QUALITY_TEXTS], []])
    )
    filtered_df = filter_by_rules(docs_df)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [len(LOW_QUALITY_TEXTS)]


def test_base_thresholds_are_inclusive(spark, tmp_path):
    repeated_phrase = generate_sentence(1, 5)
    texts = [
        generate_sentence(1, 10),
        generate_sentence(1, 9),
        *[
            f"{repeated_phrase} x {generate_sentence(2, n)} y {repeated_phrase}"
            for n in (38, 37)
        ],
        None,
    ]
    result_df = queries.rule_verdicts(
        spark, write_tables(tmp_path, documents=create_documents_df(spark, texts))
    )
    expected = [
        (10, 0, False),
        (9, 0, True),
        (50, 10, False),
        (49, 10, True),
        (0, 0, True),
    ]
    assert_same_rows(
        result_df.select("n_words", "n_repeat_words", "base_failed"), expected
    )
    assert result_df.filter("kept = base_failed").collect() == []


def test_loads_thresholds_from_table_with_language_overrides(spark):
    threshold_rows = [
        ("length", "words", 2.0, None, None),
        ("length", "words", None, 1.0, "zh"),
        ("x", "words", 9.0, None, "fr"),
    ]
    thresholds_df = spark.createDataFrame(
        threshold_rows,
        "rule string, measure string, at_least double, at_most double, lang string",
    )
    doc_rows = [
        (1, "one", "en"),
        (2, "one", "zh"),
        (3, "one two", None),
        (4, "one two", "zh"),
        (5, "one two", "fr"),
    ]
    filtered_df = filter_by_rules(
        spark.createDataFrame(doc_rows, f"{DOCUMENT_SCHEMA}, lang string"),
        QualityRules.from_table(thresholds_df),
    )
    assert_same_rows(filtered_df.select("doc_id"), [(2,), (3,)])
    assert filter_by_rules(
        create_documents_df(spark, EDGE_CASE_TEXTS), QualityRules([], [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_rejects_invalid_thresholds():
    with pytest.raises(ValueError, match="no known measure"):
        Threshold("rule", "charm")
    with pytest.raises(ValueError, match="No text can meet"):
        Threshold("rule", "words", 5, 4)
    with pytest.raises(ValueError, match="2 rows"):
        QualityRules([Threshold("rule", "words", 5)] * 2)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.rule_verdicts(
            spark, write_tables(tmp_path, documents=create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_plan_tokenizes_once_without_shuffle_or_python_udfs(spark, data_dir, capsys):
    for result_df in (
        queries.rule_verdicts(spark, data_dir),
        filter_by_rules(queries.read_corpus_table(spark, data_dir)),
    ):
        result_df.explain()
        plan = capsys.readouterr().out.split("FileScan")[0]
        assert plan.count(WORD_PATTERN) == 1 and not re.search(
            "Exchange|Python|Arrow|Generate", plan
        )


def test_verdicts_agree_with_quality_labels(spark, data_dir):
    labeled_df = queries.rule_verdicts(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates_df = labeled_df.selectExpr(
        "avg(IF(quality = 0, int(kept), NULL))", "avg(IF(quality = 1, int(kept), NULL))"
    )
    low_quality_pass_rate, high_quality_pass_rate = pass_rates_df.first()
    assert low_quality_pass_rate < 0.05 and high_quality_pass_rate > 0.9


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.rule_verdicts(spark, data_dir)
    assert_matches_corpus_sql(
        result_df, queries_sql.BASE_RULE_COUNTS, data_dir, "documents"
    )
