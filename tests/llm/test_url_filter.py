"""Test listed URL rules against SQL and mined rules against a brute-force reference. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from staffscope.llm import queries, queries_sql, url_filter
from staffscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    MinedRule,
    classify_urls,
    mine_rules,
    tokenize_url,
)
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    with_conflicting_columns,
    write_tables,
)

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "HTTP://WWW.Example.COM/en/x",
    "http://a.www.example.com/en/?q",
    "http://awww.example.com/en/#",
    "http://badexample.com/en/",
    "http://example.com/EN/",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://example.com:80/en/",
    "ftp://É.net/es/\n",
    "http://net/fr/",
    "http://xnet/fr/",
    "see/x://a.org/go?to=http://example.com/en/",
]


def make_labelled_urls(seed, count):
    """Yield (url, verdict) pairs that block host `casino`, host `free` with path `pills`, and most `promo` paths."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["casino", "free", "news", "wiki"])
        path = rng.choice(["pills", "promo", "sport", "art"])
        blocked = (
            host == "casino"
            or (host, path) == ("free", "pills")
            or (path == "promo" and rng.random() < 0.96)
        )
        url = f"http://{host}.{rng.choice(['test', 'invalid'])}/{path}/{rng.choice(['a', 'b', 'c'])}"
        yield url, BLOCK if blocked else ALLOW


def brute_force_rules(rows, min_count, min_confidence, max_tokens):
    """Mine rules by counting every token combination. Assumes each host has exactly two labels."""

    def subsets(tokens, max_size):
        return (
            subset
            for size in range(1, max_size + 1)
            for subset in combinations(tokens, size)
        )

    totals, support = Counter(), Counter()
    for url, verdict in rows:
        words = re.findall(r"\w+", url)[1:]
        tokens = sorted(
            tag + word
            for tag, word in zip(
                ["host:", "tld:", "section:", *["path:"] * len(words)], words
            )
        )
        for itemset in subsets(tokens, max_tokens):
            totals[itemset] += 1
            support[verdict, itemset] += 1
    confidence = {
        key: count / totals[key[1]]
        for key, count in support.items()
        if count >= min_count
    }
    return {
        MinedRule(verdict, tokens, support[verdict, tokens], conf)
        for (verdict, tokens), conf in confidence.items()
        if conf >= min_confidence
        and all(
            confidence[verdict, sub] < conf for sub in subsets(tokens, len(tokens) - 1)
        )
    }


def test_tokenize_url(spark):
    tokens = spark.createDataFrame(
        [(0, "https://M.Win-24.test.:80/Été/12/34.html?ref=m#top")], PAGES
    ).select(tokenize_url("url"))
    assert (
        tokens.first()[0]
        == "host:m host:win host:0 tld:test section:été path:0 path:html query:ref query:m".split()
    )


def test_mined_rules_match_brute_force_and_predict_held_out_urls(spark):
    rows = list(make_labelled_urls(0, 800))
    mined_rules = mine_rules(
        spark.createDataFrame(rows, LABELLED),
        min_support=0.02,
        min_confidence=0.9,
        rule_tokens=2,
    )
    assert set(mined_rules) == brute_force_rules(rows, 16, 0.9, 2)
    assert ("host:free", "section:pills") in [rule.tokens for rule in mined_rules]

    held_out_df = spark.createDataFrame(
        make_labelled_urls(1, 500), "url string, truth string"
    )
    predictions = (
        classify_urls(held_out_df, [], mined_rules)
        .withColumn("tokens", tokenize_url("url"))
        .collect()
    )
    assert sum(row.verdict == row.truth for row in predictions) > 0.97 * len(
        predictions
    )
    for row in predictions:
        matching_rules = [
            " & ".join(rule.tokens)
            for rule in mined_rules
            if set(rule.tokens) <= set(row.tokens)
        ]
        assert row.mined_rule == next(iter(matching_rules), None)


@pytest.mark.parametrize("basket_tokens", [0, 8, 13])
def test_mines_all_rules_from_long_urls(spark, basket_tokens):
    rng, rows = random.Random(0), []
    for length in [*rng.choices(range(1, 10), k=400), 14, 14]:
        words = rng.sample("abcdefghijklmn", length)
        blocked = (
            {"l", "m", "n"} <= set(words)
            or {"a", "b"} <= set(words)
            or rng.random() < 0.05
        )
        rows.append(
            (
                f"http://{rng.choice(['one', 'two'])}.test/x/{'/'.join(words)}",
                BLOCK if blocked else ALLOW,
            )
        )
    mined_rules = mine_rules(
        spark.createDataFrame(rows, LABELLED),
        0.0,
        0.85,
        min_count=9,
        basket_tokens=basket_tokens,
    )
    assert set(mined_rules) == brute_force_rules(rows, 9, 0.85, 3)
    assert ("path:l", "path:m", "path:n") in [rule.tokens for rule in mined_rules]


def test_rule_precedence_is_listed_then_mined_then_default(spark):
    pages_df = spark.createDataFrame(
        enumerate(["x://a.test/win", "x://b.test/win", "x://b.test/", None]), PAGES
    )
    mined_rules = [MinedRule(BLOCK, ("section:win",))]
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), [ListedRule(ALLOW, "a.test")], mined_rules
    )
    assert [row.verdict for row in classified_df.collect()] == [
        ALLOW,
        BLOCK,
        ALLOW,
        ALLOW,
    ]


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    words = list(map("".join, combinations("abcdefghijklmnop", 2)))
    url = "http://spam.test/" + "/".join(words)
    rows = (
        [(url, BLOCK)] * 50
        + [("http://fine.invalid/", ALLOW)] * 100
        + [(None, ALLOW), (url, None), (url, "?")]
    )
    mined_rules = mine_rules(spark.createDataFrame(rows, LABELLED))
    assert (
        classify_urls(spark.createDataFrame([(0, url)], PAGES), [], mined_rules)
        .first()
        .verdict
        == BLOCK
    )
    tokens = [
        "host:fine",
        "tld:invalid",
        "host:spam",
        *(f"path:{w}" for w in words[1:]),
        "section:ab",
        "tld:test",
    ]
    assert [rule.tokens for rule in mined_rules] == [(token,) for token in tokens]


def test_url_verdicts_match_sql_for_listed_rules(spark, data_dir, tmp_path):
    edge_case_dir = write_tables(
        tmp_path / "odd",
        pages=with_conflicting_columns(
            spark.createDataFrame(enumerate(EDGE_CASE_URLS), PAGES)
        ),
    )
    empty_dir = write_tables(tmp_path / "empty", pages=spark.createDataFrame([], PAGES))
    for folder in (data_dir, edge_case_dir, empty_dir):
        result = queries.url_verdicts(spark, folder)
        assert {row.verdict for row in result.collect()} <= {ALLOW, BLOCK}
        listed_df = result.selectExpr(
            "* EXCEPT (verdict)", "IF(rule IS NULL, NULL, verdict) AS verdict"
        )
        assert_matches_corpus_sql(
            listed_df, queries_sql.LISTED_URL_VERDICTS, folder, "pages"
        )


def test_url_verdicts_block_unlisted_host_variant_but_not_other_sites(spark, tmp_path):
    page_counts = {
        "spam.example.com": 60,
        "fine.example.org": 60,
        "spam.example.com:8080": 1,
        "news.com.test": 1,
    }
    urls = [
        f"http://{host}/en/{i}"
        for host, count in page_counts.items()
        for i in range(count)
    ]
    result = queries.url_verdicts(
        spark,
        write_tables(tmp_path, pages=spark.createDataFrame(enumerate(urls), PAGES)),
    )
    assert {(row.host, row.verdict) for row in result.collect()} == set(
        zip(page_counts, [BLOCK, ALLOW, BLOCK, ALLOW])
    )


def test_blocks_site_only_when_nearly_all_pages_contain_keyword(spark, tmp_path):
    spam_pages = [
        (f"http://lucky.test/a/{i}", "<p>Online CASINO!</p>") for i in range(60)
    ]
    news_pages = [
        (f"http://news.test/a/{i}", "A casino closed" if i < 5 else "Alphabets")
        for i in range(60)
    ]
    rows = [
        (i, *page)
        for i, page in enumerate(
            [*spam_pages, *news_pages, ("http://lucky.test/unfetched", None)]
        )
    ]
    folder = write_tables(
        tmp_path, pages=spark.createDataFrame(rows, f"{PAGES}, html string")
    )
    verdicts = {
        (row.host, row.verdict) for row in queries.url_verdicts(spark, folder).collect()
    }
    assert verdicts == {("lucky.test", BLOCK), ("news.test", ALLOW)}


def test_rules_mined_from_sample_pages_generalize_to_held_out_pages(spark, data_dir):
    labelled_df = url_filter.label_pages(
        queries.read_corpus_table(spark, data_dir, "pages"), queries.LISTED_URL_RULES
    )
    mined_rules = mine_rules(labelled_df.filter("crc32(url) % 4 > 0"))
    classified_df = classify_urls(
        labelled_df.filter("crc32(url) % 4 = 0").toDF("url", "truth"), [], mined_rules
    )
    confusion_matrix = Counter(
        (row.truth, row.verdict) for row in classified_df.collect()
    )
    assert confusion_matrix[BLOCK, BLOCK] > 9 * max(
        confusion_matrix[ALLOW, BLOCK], confusion_matrix[BLOCK, ALLOW]
    )
