"""Tests for threshold fitting and rule reports against a pure-Python reference. All texts are synthetic."""

import re

import pytest

from staffscope.llm import queries
from staffscope.llm.quality_rules import QualityRules, Threshold, filter_by_rules
from staffscope.llm.rule_tuning import fit_thresholds, rule_report
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_quality_rules import (
    LOW_QUALITY_TEXTS,
    WORD_PATTERN,
    find_reference_violations,
    compute_reference_counts,
    generate_sentence,
)
from tests.support import assert_same_rows

COLUMNS = f"{DOCUMENT_SCHEMA}, lang string"
INITIAL_THRESHOLDS = [
    ("length", "words", 50.0, 60.0, 0, None),
    ("symbols", "symbols_per_word", None, 0.5, 11, None),
    ("length", "words", 7.0, None, 0, "de"),
]
RULES = QualityRules([Threshold(*row) for row in INITIAL_THRESHOLDS])


def test_fits_quantile_thresholds_per_language(spark):
    lengths_by_lang = {
        "en": range(1, 41),
        "de": range(21, 61),
        "fr": range(1, 6),
        None: range(1, 41),
    }
    rows = [
        (num_words, "#" + " word" * (num_words - 1), lang)
        for lang, lengths in lengths_by_lang.items()
        for num_words in lengths
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, None, "fr")], COLUMNS)
    )
    thresholds_df = fit_thresholds(docs_df, RULES, tail=0.125, min_documents=10)
    expected_fitted = [
        ("length", "words", 5.0, 35.0, 0, "en"),
        ("symbols", "symbols_per_word", None, 1 / 14, 11, "en"),
        ("symbols", "symbols_per_word", None, 1 / 26, 11, "de"),
    ]
    assert_same_rows(thresholds_df, INITIAL_THRESHOLDS + expected_fitted)
    filtered_df = filter_by_rules(
        docs_df, QualityRules.from_table(thresholds_df)
    ).select("lang", "doc_id")
    lengths_within_bounds = {"en": [*range(5, 11), *range(14, 36)], "de": range(26, 61)}
    assert_same_rows(
        filtered_df,
        [
            (lang, num_words)
            for lang, lengths in lengths_within_bounds.items()
            for num_words in lengths
        ],
    )


def test_empty_input_leaves_thresholds_unchanged(spark):
    empty_df = spark.createDataFrame([], COLUMNS)
    assert_same_rows(fit_thresholds(empty_df, RULES), INITIAL_THRESHOLDS)
    assert (
        fit_thresholds(empty_df, QualityRules([])).collect()
        == rule_report(empty_df, part="lang").collect()
        == []
    )
    with pytest.raises(ValueError, match="under 0.5"):
        fit_thresholds(empty_df, tail=0.5)


def test_report_matches_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *LOW_QUALITY_TEXTS.values(),
        "# # #",
        generate_sentence(1, 200),
    ]
    rows = [
        (None, text, [None, "de", "en", "", "en"][i % 5])
        for i, text in enumerate(texts)
    ]
    doc_counts = [(lang, compute_reference_counts(text)) for _, text, lang in rows]
    verdicts = [
        (lang or "", counts["n_words"], find_reference_violations(counts, lang))
        for lang, counts in doc_counts
    ]
    expected = []
    for group in ("", "de", "en"):
        group_verdicts = [
            (num_words, violations)
            for lang, num_words, violations in verdicts
            if lang == group
        ]
        for rule in LOW_QUALITY_TEXTS:
            failed_lengths = [
                num_words
                for num_words, violations in group_verdicts
                if rule in violations
            ]
            sole_failure_lengths = [
                num_words
                for num_words, violations in group_verdicts
                if violations == [rule]
            ]
            expected.append(
                (
                    group,
                    rule,
                    len(group_verdicts),
                    len(failed_lengths),
                    sum(failed_lengths),
                    len(sole_failure_lengths),
                    sum(sole_failure_lengths),
                )
            )
    assert_same_rows(
        rule_report(
            with_conflicting_columns(spark.createDataFrame(rows, COLUMNS)), part="lang"
        ),
        expected,
    )


@pytest.mark.parametrize("job", [fit_thresholds, rule_report])
def test_plan_scans_and_tokenizes_once_without_python_udfs(
    spark, tiny_dir, capsys, job
):
    job(queries.read_corpus_table(spark, tiny_dir)).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count(WORD_PATTERN) == 1 and not re.search(
        "Python|Arrow", plan
    )
