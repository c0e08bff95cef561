"""Test the filter audit against a reference that applies the filters sequentially in every possible order."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffscope.llm import queries, queries_sql
from staffscope.llm.filter_audit import (
    ExactDuplicateFilter,
    audit_filters,
    compute_failure_masks,
    has_too_few_words,
    count_subset_survivors,
)
from staffscope.session import settings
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

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_filters(doc_id, text, docs):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if other_id is not None and (other_text or "") == text
    ]
    failed_by_filter = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def compute_reference_steps(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column_index] == 1} - {None}
        for column_index in (1, 2)
    )
    filter_results = [
        (lang or "", doc_id, get_failed_filters(doc_id, text, docs))
        for doc_id, text, lang in docs
    ]
    rows, shapley = [], Counter()
    for group in {group for group, _, _ in filter_results}:
        group_docs = [
            (doc_id, failed)
            for doc_group, doc_id, failed in filter_results
            if doc_group == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = group_docs, []
            for step, name in enumerate(order, start=1):
                removed = [
                    (doc_id, failed) for doc_id, failed in remaining if name in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(name in failed for _, failed in already_removed)
                unique = sum(failed == {name} for _, failed in group_docs)
                removed_per_label = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                rows.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_per_label,
                    )
                )
                already_removed += removed
                shapley[group, name] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def generate_varied_texts(rng):
    """Generate texts that fail every combination of filters, plus boundary cases exactly at a threshold."""
    texts = []
    for seed in range(90):
        text = prose(seed, rng.choice([30, 99, 100, 160]), rng.choice([20, 5000]))
        texts.append(rng.choice([str, str.upper])(text) + rng.choice(["", "#", "|"]))
    boundary_texts = [
        "a b c d a",
        "a b c a a",
        "Aaaaaaaaa😀",
        "Aaaaaaaa😀",
        "ÉÉÉ <> a A",
    ]
    return [*texts, *boundary_texts, *EDGE_CASE_TEXTS, prose(1, 60_000) + " $"]


def test_steps_match_brute_force_on_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    texts = generate_varied_texts(rng)
    texts += rng.choices(texts, k=120)
    rng.shuffle(texts)
    docs = [
        (doc_id, text, rng.choice(["en", "en", "de", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        *docs[:8],
        (3, "another text", "fr"),
        (None, texts[0], "en"),
        (None, "alone", "en"),
        (None, "alone", "de"),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for doc_id in range(0, 400, 2)
    ]
    labels += [(0, 1, 0), (0, 0, 1), (None, 1, 1)]
    corpus_dir = write_tables(
        tmp_path,
        documents=with_conflicting_columns(
            spark.createDataFrame(docs, f"{DOCUMENT_SCHEMA}, lang string")
        ),
        labels=with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
    )
    assert_same_rows(
        queries.filter_interactions(spark, corpus_dir),
        compute_reference_steps(docs, labels),
    )


@pytest.mark.parametrize("filters", [1, 2, 5, 7])
def test_counts_survivors_for_every_filter_subset(filters):
    mask_counts = np.random.default_rng(filters).integers(
        0, 10**12, (3, 1 << filters, 2)
    )
    for subset, survivors in enumerate(
        count_subset_survivors(mask_counts).transpose(1, 0, 2)
    ):
        assert (
            survivors
            == mask_counts[
                :, [mask for mask in range(1 << filters) if not mask & subset]
            ].sum(axis=1)
        ).all()


def test_supports_custom_predicates_and_treats_null_as_pass(spark):
    docs_df = create_documents_df(spark, ["a", "a", "b c", None, "http://x y"])
    audit = audit_filters(
        docs_df, {"short": has_too_few_words(2), "link": F.col("text").contains("://")}
    )
    expected_subsets = [
        ("", [], 5),
        ("", ["short"], 2),
        ("", ["link"], 4),
        ("", ["short", "link"], 1),
    ]
    assert_same_rows(audit.subsets(), expected_subsets)
    steps_df = (
        audit.steps()
        .filter("filter_order = 'link > short'")
        .select("step", "filter", "removed", "shapley")
    )
    assert_same_rows(steps_df, [(1, "link", 1, 2), (2, "short", 3, 6)])


def test_duplicate_texts_do_not_skew_partitions(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 1, 'the same', string(id)) AS text"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        masks_df = compute_failure_masks(docs_df, {"copy": ExactDuplicateFilter()})
        partition_stats_df = masks_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.sum("mask").alias("copies")
        )
        max_partition_rows, duplicate_count = partition_stats_df.agg(
            F.max("rows"), F.sum("copies")
        ).first()
    assert duplicate_count == 2999 and max_partition_rows < 1000


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    schemas = {"documents": f"{DOCUMENT_SCHEMA}, lang string", "labels": LABEL_SCHEMA}
    corpus_dir = write_tables(
        tmp_path,
        **{name: spark.createDataFrame([], schema) for name, schema in schemas.items()},
    )
    assert queries.filter_interactions(spark, corpus_dir).collect() == []


def test_rejects_invalid_audit_arguments(spark):
    docs_df = create_documents_df(spark, [])
    for filters in ({}, dict.fromkeys("ABCDEFGH", ExactDuplicateFilter())):
        with pytest.raises(ValueError, match="filters"):
            audit_filters(docs_df, filters)
    with pytest.raises(ValueError, match="labels"):
        audit_filters(
            docs_df,
            {"copy": ExactDuplicateFilter()},
            tracked={"good": F.col("quality") == 1},
        )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.filter_interactions(spark, data_dir)
    assert_matches_corpus_sql(
        result_df, queries_sql.FILTER_STEPS, data_dir, "documents", "labels"
    )


class TestChoosingFilters:
    DIVISORS = {"even": 2, "third": 3, "fourth": 4, "never": 1000}
    IDS = {"en": range(1, 61), "de": range(63, 120, 3)}

    @pytest.fixture(scope="class")
    @classmethod
    def audit(cls, spark):
        rows = [(doc_id, "", lang) for lang, ids in cls.IDS.items() for doc_id in ids]
        filters = {
            name: F.col("doc_id") % divisor == 0
            for name, divisor in cls.DIVISORS.items()
        }
        return audit_filters(
            spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, lang string"),
            filters,
            "lang",
        )

    def failing(self, lang, filter_name):
        return {
            doc_id
            for doc_id in self.IDS[lang]
            if doc_id % self.DIVISORS[filter_name] == 0
        }

    def test_overlaps_match_set_operations(self, audit):
        expected = []
        for lang, ids in self.IDS.items():
            for filter_pair in combinations(self.DIVISORS, 2):
                first_ids, second_ids = (
                    self.failing(lang, name) for name in filter_pair
                )
                overlap = len(first_ids & second_ids)
                chance_overlap = len(first_ids) * len(second_ids) / len(ids)
                lift = overlap / chance_overlap if chance_overlap else None
                expected.append(
                    (
                        lang,
                        *filter_pair,
                        len(first_ids),
                        len(second_ids),
                        overlap,
                        overlap / len(first_ids | second_ids),
                        lift,
                    )
                )
        assert_same_rows(audit.overlaps(), expected)

    def test_cheapest_order_matches_brute_force(self, audit):
        costs = {"even": 5, "third": 2, "fourth": 1, "never": 0.5}
        expected = []
        for lang, ids in self.IDS.items():
            order_costs = []
            for order in permutations(costs):
                remaining, total_cost = set(ids), 0
                for name in order:
                    remaining, total_cost = remaining - self.failing(
                        lang, name
                    ), total_cost + costs[name] * len(remaining)
                order_costs.append((total_cost, " > ".join(order)))
            expected.append((lang, *reversed(min(order_costs)), max(order_costs)[0]))
        assert_same_rows(audit.cheapest_order(costs), expected)
        for invalid_costs in (
            {"even": 1},
            costs | {"even": -1},
            costs | {"even": float("nan")},
        ):
            with pytest.raises(ValueError, match="finite cost"):
                audit.cheapest_order(invalid_costs)

    def test_single_filter_has_no_overlaps(self, spark):
        assert (
            audit_filters(
                create_documents_df(spark, ["a"]), {"short": has_too_few_words(2)}
            )
            .overlaps()
            .collect()
            == []
        )
