"""Test license template matching against word-level regular expressions. All copyright holders are fictional."""

import random
import re

import pytest

from staffscope.llm import queries, queries_sql
from staffscope.llm.license_scan import STANDARD_TEMPLATES, Template, scan_licenses
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    create_documents_df,
    prose,
    with_conflicting_columns,
    write_tables,
)

OPEN = "<<beginOptional>>"
CLOSE = "<<endOptional>>"


def collect_license_matches(spark, texts, *templates):
    return sorted(
        scan_licenses(create_documents_df(spark, texts), *templates).collect()
    )


def test_automata_match_equivalent_regexes(spark):
    regex_by_markup = {
        "a b a": "aba",
        f"{OPEN}c{CLOSE} a {OPEN}b {OPEN}b c{CLOSE}{CLOSE} a": "c?a(b(bc)?)?a",
        'b <<var;name="x";words="0-3">> c c': "b.{0,3}cc",
        f'<<var;words="1-2">> c {OPEN}a <<var;words="2-2">>{CLOSE} b': ".{1,2}c(a..)?b",
    }
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd", k=rng.randrange(25))) for _ in range(300)]
    rows = collect_license_matches(
        spark,
        map(", ".join, texts),
        [Template("any", markup) for markup in regex_by_markup],
    )
    for text, row in zip(texts, rows):
        for template_index, pattern in enumerate(regex_by_markup.values()):
            spans = [
                (start, end) for end in range(len(text) + 1) for start in range(end)
            ]
            regex_spans = {
                span for span in spans if re.fullmatch(pattern, text[slice(*span)])
            }
            actual_spans = [
                (match.first_word, match.first_word + match.n_words)
                for match in row.matches
                if match.template == template_index
            ]
            assert regex_spans.issuperset(actual_spans)
            assert sorted(end for _, end in actual_spans) == sorted(
                {end for _, end in regex_spans}
            )


def test_required_text_must_match_exactly_and_optional_text_increases_score(spark):
    expected_by_notice = {
        "Licensed under the GNU General Public License, version 3.": (
            ["gpl-3"],
            9 / 17,
        ),
        "the GNU General Public License as published by\n# the Free Software Foundation; either version 2": (
            ["gpl-2"],
            15 / 17,
        ),
        "the GNU General Private License, version 3": ([], 0),
        "GNU Lesser General Public License 3": (["lgpl-3"], 6 / 18),
        "Copyright 2031 Nobody & Sons. ALL RIGHTS RESERVED. CC0 1.0": (
            ["all-rights-reserved", "cc0"],
            1,
        ),
        "all rights": ([], 0),
        "reserved": ([], 0),
    }
    assert [
        (row.labels, row.score)
        for row in collect_license_matches(spark, expected_by_notice)
    ] == list(expected_by_notice.values())


def test_standard_templates_match_their_own_text(spark):
    rendered_texts = [
        re.sub("<<.*?>>", " ", re.sub("<<var.*?>>", " x ", template.markup))
        for template in STANDARD_TEMPLATES
    ]
    assert [
        (row.labels, row.score)
        for row in collect_license_matches(spark, rendered_texts)
    ] == [([template.label], 1) for template in STANDARD_TEMPLATES]


@pytest.mark.parametrize(
    "markup",
    [
        f"{OPEN}a{CLOSE}",
        f"a {OPEN}b",
        f"a{CLOSE}",
        "a <<var>>",
        'a <<var;words="2-1">>',
    ],
)
def test_rejects_invalid_markup(spark, markup):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(create_documents_df(spark, []), [Template("any", markup)])


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    phrases = [
        "CC-BY-NC cc by nc_4",
        "écc by nc",
        "under\nthe (MIT) license; Apache License Version 2.0",
        "cc by",
    ]
    edge_case_df = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, *phrases, "nc", f"{prose(0, 5000)} cc by nc"]
        )
    )
    for corpus_dir in (data_dir, write_tables(tmp_path, documents=edge_case_df)):
        result_df = queries.license_labels(spark, corpus_dir)
        assert_matches_corpus_sql(
            result_df, queries_sql.LICENSE_PHRASES, corpus_dir, "documents"
        )
        for row in result_df.collect():
            assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_scans_each_row_independently(spark):
    rows = [(None, "CC0 1.0"), (1, "CC0 1.0 " * 50_000), (1, None), (1, None)]
    result_df = scan_licenses(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).selectExpr(
        "size(matches)"
    )
    assert [count for (count,) in result_df.collect()] == [1, 50_000, 0, 0]
    assert collect_license_matches(spark, []) == []
