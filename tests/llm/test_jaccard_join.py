"""Test the Jaccard join against brute-force pairwise comparison, and connected components against union-find."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from staffscope.llm import jaccard_join, queries, queries_sql
from staffscope.llm.components import connected_components
from staffscope.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    find_groups_with_evidence,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from staffscope.session import settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    create_documents_df,
    prose,
    with_conflicting_columns,
    tokenize_words,
    write_tables,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = tokenize_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def all_links(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    jaccard_by_pair = {
        (i, j): Fraction(len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b
    }
    return {
        pair: float(jaccard)
        for pair, jaccard in jaccard_by_pair.items()
        if jaccard >= Fraction(str(similarity.threshold))
    }


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def generate_near_duplicates(seed):
    """Generate clusters of successively edited copies, so that similarities fall above and below any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        variants = [
            prose(
                cluster_id, rng.choice([6, 14, 40, 150, 400]), rng.choice([4, 5000])
            ).split()
        ]
        for _ in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randrange(3)] = prose(
                    rng.random(), rng.randrange(3), 20
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS, "two\twords"]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 0.5)], ids=str
)
def test_groups_and_pairs_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.shingle_words)
    links = all_links(texts, similarity)
    roots = find_component_roots(range(len(texts)), links)
    expected = [
        (
            doc_id,
            len(shingles(text, similarity.shingle_words)),
            roots[doc_id],
            list(roots.values()).count(roots[doc_id]),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, texts), similarity),
        expected,
    )

    representative_ids = {texts.index(text) for text in texts}
    actual_pairs = [
        (*sorted(row[:2]), row.jaccard)
        for row in find_similar_pairs(
            create_documents_df(spark, texts), similarity
        ).collect()
    ]
    assert_same_rows(
        actual_pairs,
        [
            (*pair, jaccard)
            for pair, jaccard in links.items()
            if representative_ids.issuperset(pair)
        ],
    )


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates(3)
    texts += texts[20:60]
    links = all_links(texts, SimilarityConfig())
    filled_texts = [text or "" for text in texts]
    expected = [
        (doc_id, filled_texts.index(text), sum(doc_id in pair for pair in links))
        for doc_id, text in enumerate(filled_texts)
    ]
    assert_same_rows(
        count_links(with_conflicting_columns(create_documents_df(spark, texts))),
        expected,
    )


def test_evidence_links_are_valid_and_span_every_group(spark):
    texts = generate_near_duplicates(4)
    texts += texts[20:60]
    links = all_links(texts, SimilarityConfig())
    filled_texts = [text or "" for text in texts]
    rows = find_groups_with_evidence(
        with_conflicting_columns(create_documents_df(spark, texts))
    ).collect()
    evidence_links = [
        (tuple(sorted((row.doc_id, link.doc_id))), link.jaccard)
        for row in rows
        for link in row.links
    ]
    assert len(dict(evidence_links)) == len(evidence_links) and all(
        links[pair] == jaccard for pair, jaccard in evidence_links
    )
    membership = sorted((row.doc_id, row.representative_id) for row in rows)
    assert membership == [
        (doc_id, filled_texts.index(text) if tokenize_words(text) else doc_id)
        for doc_id, text in enumerate(filled_texts)
    ]
    expected = find_component_roots(range(len(texts)), links)
    assert (
        find_component_roots(range(len(texts)), [*dict(evidence_links), *membership])
        == expected
    )
    assert {row.doc_id: row.component_id for row in rows} == expected


def test_groups_transitively_and_counts_links_with_null_and_duplicate_ids(
    spark, tmp_path
):
    a, b, c = (" ".join(prose(1, 64).split()[:length]) for length in (44, 54, 64))
    docs_df = spark.createDataFrame(
        [(1, a), (1, a), (None, b), (3, c), (4, None), (5, "")], DOCUMENT_SCHEMA
    )
    result_df = queries.near_duplicates(
        spark, write_tables(tmp_path, documents=docs_df)
    )
    expected = [
        (1, 1, 4, 1),
        (1, 1, 4, 1),
        (None, 1, 4, None),
        (3, 1, 4, 3),
        (4, 4, 1, 4),
        (5, 5, 1, 5),
    ]
    assert_same_rows(
        result_df.select(
            "doc_id", "component_id", "component_size", "representative_id"
        ),
        expected,
    )
    expected_counts = [(1, 2), (1, 2), (None, 3), (3, 1), (4, 0), (5, 0)]
    assert_same_rows(count_links(docs_df).select("doc_id", "n_links"), expected_counts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = prose(1, 14).split()
    long_text = prose(2, 200_000)
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
        long_text,
        long_text + " end",
        long_text + prose(3, 60_000),
    ]
    groups_df = find_near_duplicate_groups(create_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, enumerate([0, 0, 2, 3, 3, 5]))


def test_verifies_few_candidate_pairs_for_large_cluster_and_shared_boilerplate(
    spark, monkeypatch, tmp_path
):
    base_words = prose(1, 200).split()
    boilerplate = prose(2, 100)
    candidate_counts = []
    cluster_texts = [
        " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 + 1 :]])
        for i in range(600)
    ]
    unrelated_texts = [f"{boilerplate} {prose(seed, 18)}" for seed in range(3, 303)]

    def verify_spy(pairs_df, *args, verify=jaccard_join._verified):
        candidate_counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    result_df = queries.near_duplicates(
        spark,
        write_tables(
            tmp_path,
            documents=create_documents_df(spark, cluster_texts + unrelated_texts),
        ),
    )
    groups_df = result_df.select("doc_id", "component_id")
    assert_same_rows(
        groups_df, [(doc_id, 0 if doc_id < 600 else doc_id) for doc_id in range(900)]
    )
    assert sum(candidate_counts) < 5 * len(cluster_texts)
    assert result_df.selectExpr("max(size(links))").first()[0] < 20


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = (prose(seed, 60) for seed in range(3))
    expected = [(3, a), (None, b), (3, c), (8, None), (9, ""), (None, " ")]
    rows = [(5, a + " more"), (None, a), (3, a), (None, b), (9, ""), *expected]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    assert find_groups_with_evidence(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.near_duplicates(spark, data_dir)
    assert_matches_corpus_sql(
        result_df, queries_sql.NEAR_DUPLICATE_GROUPS, data_dir, "documents"
    )


def test_connected_components_handles_long_path_and_hub_across_partitions(spark):
    rng = random.Random(0)
    nodes = list(range(-300, 700))
    rng.shuffle(nodes)
    edges = [
        *zip(nodes[:400], nodes[1:400]),
        *[(10**12, node) for node in nodes[400:700]],
        (5000, 5000),
    ]
    edges += [tuple(rng.sample(nodes[700:], 2)) for _ in range(200)]
    rng.shuffle(edges)
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )
