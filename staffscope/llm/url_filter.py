"""URL filtering by allowlist and blocklist rules, falling back to association rules mined from labelled URLs.

FP-growth finds sets of URL tokens that frequently co-occur with a verdict. Rules with enough support and confidence
are ranked as in Liu, Hsu and Ma, "Integrating classification and association rule mining" (1998), and the first rule
whose tokens all occur in a URL sets its verdict. Classification is a column expression, so it needs no shuffle.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.workspace import materialize_with_metrics, scratch

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult and pharmacy spam sites.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Captures the host, path and query of a URL, starting at its first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_LISTS_SCHEMA = "array<array<string>>"


@dataclass(frozen=True)
class ListedRule:
    """An allowlist or blocklist entry for `host` and its subdomains, matching paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MinedRule:
    """An association rule `tokens` -> `verdict`.

    `support` is the number of labelled URLs with all the tokens and this verdict. `confidence` is their fraction of
    the labelled URLs with all the tokens.
    """

    verdict: str
    tokens: tuple[str, ...]
    support: int = 0
    confidence: float = 0.0


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased; empty if missing."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_url_path(url: Column | str) -> Column:
    """Extract the path, from the host to `?`, `#` or the end; empty for a null URL or one without `://`."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Split a URL into distinct lowercase tokens prefixed by component, like `host:casino`. Numbers become `0`.

    The components are `host`, `tld` (the host's last label), `section` (the first path segment), `path` and `query`,
    so a rule learned from `.com/en/` does not match `com.example.org/news/en`.
    """
    host = F.regexp_replace(_extract_url_part(url, 1), r"\.?(?::\d*+)?\z", "")
    path = _extract_url_part(url, 2)
    tld = F.substring_index(host, ".", -1)
    section = F.substring_index(path, "/", 2)
    components = {
        "host:": F.left(host, F.length(host) - F.length(tld)),
        "tld:": tld,
        "section:": section,
        "path:": F.substr(path, F.length(section) + 1),
        "query:": _extract_url_part(url, 3),
    }

    def tokenize_component(prefix: str, text: Column) -> Column:
        normalised = F.regexp_replace(F.lower(text), r"\d+", "0")
        return F.transform(
            F.regexp_extract_all(normalised, F.lit(r"\p{L}+|0"), 0),
            lambda word: F.concat(F.lit(prefix), word),
        )

    return F.array_distinct(
        F.concat(
            *[tokenize_component(prefix, text) for prefix, text in components.items()]
        )
    )


def label_pages(
    pages: DataFrame,
    listed_rules: Iterable[ListedRule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Derive weak labels (`url`, `verdict`) from already fetched pages, for rule mining without manual labels.

    A page is labelled as blocked if a listed rule blocks it or its `html`, if present, contains a blocked word. These
    labels are noisy, but a rule is mined only when nearly all matching pages agree, and it then saves further fetches.
    """
    words_pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        F.col("html").rlike(rf"(?iu)\b(?:{words_pattern})\b")
        if words_pattern and "html" in pages.columns
        else F.lit(False)
    )
    verdict = F.when((F.col("verdict") == BLOCK) | has_blocked_word, BLOCK).otherwise(
        ALLOW
    )
    return apply_listed_rules(pages, listed_rules).select(
        "url", verdict.alias("verdict")
    )


def apply_listed_rules(pages: DataFrame, rules: Iterable[ListedRule]) -> DataFrame:
    """Add `host`, `path`, and the `rule` (host plus path) and `verdict` of the longest matching rule, null if none.

    Among rules of equal length, the longer host takes precedence, then block over allow.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_array = _json_literal(
        [vars(rule) for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        in_domain = F.endswith(
            F.concat(F.lit("."), "host"), F.concat(F.lit("."), F.lower(rule["host"]))
        )
        return in_domain & F.startswith("path", rule["path"])

    parsed = pages.withColumns(
        {"host": url_host("url"), "path": extract_url_path("url")}
    )
    with_rule = parsed.withColumn("rule", F.get(F.filter(rules_array, matches_url), 0))
    return with_rule.withColumns(
        {"rule": F.concat("rule.host", "rule.path"), "verdict": F.col("rule.verdict")}
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Iterable[ListedRule],
    mined_rules: Sequence[MinedRule],
    default: str = ALLOW,
) -> DataFrame:
    """Add a `verdict` for each `url` from a listed rule, else the first matching mined rule, else `default`.

    Adds the columns of `apply_listed_rules`, plus `mined_rule` and `confidence`, which are set when a mined rule gave
    the verdict. Existing columns with these names are replaced. A null URL, or one without `://`, matches no rule.
    Rows are classified independently on the full URL, regardless of length, and empty input gives empty output.
    """
    rule_records = [
        {**vars(rule), "tokens": " & ".join(rule.tokens)} for rule in mined_rules
    ]
    rules_array = _json_literal(
        rule_records,
        "array<struct<verdict: string, tokens: string, confidence: double>>",
    )
    with_rule = apply_listed_rules(pages, listed_rules).withColumn(
        "mined_rule", F.when(F.isnull("rule"), tokenize_url("url"))
    )
    first_match_index = F.array_min(
        _match_rules(F.col("mined_rule"), mined_rules)["number"]
    )
    return with_rule.withColumn(
        "mined_rule", F.get(rules_array, first_match_index)
    ).withColumns(
        {
            "verdict": F.coalesce("verdict", "mined_rule.verdict", F.lit(default)),
            "mined_rule": F.col("mined_rule.tokens"),
            "confidence": F.col("mined_rule.confidence"),
        }
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_count: int = 3,
    rule_tokens: int = 3,
    basket_tokens: int = 10,
) -> list[MinedRule]:
    """Mine rules of up to `rule_tokens` tokens from all `url` and `verdict` rows, by descending confidence and support.

    A rule must be supported by a `min_support` fraction of the labelled rows and by at least `min_count` rows. Rows
    with a verdict other than allow or block are ignored, and duplicate rows are counted separately. Because the support
    threshold is relative, the number of rules does not grow with the number of rows.

    FP-growth enumerates every subset of a frequent basket, so URLs with more than `basket_tokens` frequent tokens
    generate candidate rules level-wise instead, one token at a time. This split does not affect the result: a rule that
    is too rare among the short URLs must have the rest of its support among the long ones, and all candidates are
    counted over all rows.
    """
    tokenized = labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        tokenize_url("url").alias("tokens"), "verdict"
    )
    with scratch(labelled_urls.sparkSession):
        urls, url_metrics = materialize_with_metrics(tokenized, rows=F.count("*"))
        support_threshold = max(
            math.ceil(min_support * url_metrics["rows"]), min_count, 1
        )
        if support_threshold > url_metrics["rows"]:
            return []
        frequent_tokens = F.array_intersect(
            _json_literal(
                _find_frequent_tokens(urls, support_threshold), "array<string>"
            ),
            "tokens",
        )
        is_long = F.size("tokens") > basket_tokens
        baskets, basket_metrics = materialize_with_metrics(
            urls.withColumn("tokens", frequent_tokens), long=F.count_if(is_long)
        )

        short_threshold = max(
            support_threshold - basket_metrics["long"], (support_threshold + 1) // 2
        )
        # A rule below this confidence on the short URLs cannot reach `min_confidence` even if all long URLs agree.
        relaxed_confidence = min_confidence / (
            1 + 1e-9 + basket_metrics["long"] * (1 - min_confidence) / short_threshold
        )
        fp_growth = FPGrowth(
            minSupport=(short_threshold - 0.5) / url_metrics["rows"],
            minConfidence=relaxed_confidence,
        )
        items = F.when(is_long, F.array()).otherwise(
            F.array_append("tokens", F.col("verdict"))
        )
        association_rules = fp_growth.fit(
            baskets.select(items.alias("items"))
        ).associationRules.filter(
            F.col("consequent")[0].isin(ALLOW, BLOCK)
            & (F.size("antecedent") <= rule_tokens)
        )
        candidate_rules = [
            MinedRule(row.consequent[0], tuple(sorted(row.antecedent)))
            for row in association_rules.collect()
        ]
        scored_rules = set(_counted(baskets, candidate_rules))
        if (
            long_threshold := support_threshold - short_threshold + 1
        ) <= basket_metrics["long"]:
            scored_rules.update(
                _grow_rules(baskets, is_long, long_threshold, rule_tokens)
            )
    rules = [
        rule
        for rule in scored_rules
        if rule.support >= support_threshold and rule.confidence >= min_confidence
    ]
    return sorted(
        _prune_redundant_rules(rules),
        key=lambda rule: (-rule.confidence, -rule.support, rule.tokens, rule.verdict),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _json_literal(value: list | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _count_blocked() -> Column:
    return F.count_if(F.col("verdict") == BLOCK)


def _find_frequent_tokens(urls: DataFrame, min_count: int) -> list[str]:
    counts = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    return sorted(
        row.token for row in counts.filter(F.col("count") >= min_count).collect()
    )


def _grow_rules(
    baskets: DataFrame, basket_filter: Column, min_count: int, rule_tokens: int
) -> Iterable[MinedRule]:
    """Find rules supported by at least `min_count` filtered baskets, extending prefixes one token at a time.

    Tokens are appended in sort order. A rule is not extended if its confidence is 1 or it matches the same URLs as its
    own prefix, since all its extensions would be redundant.
    """
    rules_by_key = {}
    matching_prefixes = _json_literal([[]], _TOKEN_LISTS_SCHEMA)
    for _ in range(rule_tokens):
        with_prefix = baskets.filter(basket_filter).withColumn(
            "stem", F.explode(matching_prefixes)
        )
        extensions = with_prefix.withColumn("token", F.explode("tokens")).filter(
            "token > coalesce(array_max(stem), '')"
        )
        frequent_extensions = (
            extensions.groupBy("verdict", "stem", "token")
            .count()
            .filter(F.col("count") >= min_count)
        )
        prefixes = {}
        for rule in _counted(
            baskets,
            [
                MinedRule(row.verdict, (*row.stem, row.token))
                for row in frequent_extensions.collect()
            ],
        ):
            rules_by_key[rule.verdict, rule.tokens] = rule
            truncated_rule = replace(rule, tokens=rule.tokens[:-1])
            if (
                rule.confidence < 1
                and rules_by_key.get((rule.verdict, truncated_rule.tokens))
                != truncated_rule
            ):
                prefixes[rule.tokens] = rule
        if not prefixes:
            break
        matching_prefixes = _match_rules(F.col("tokens"), list(prefixes.values()))[
            "tokens"
        ]
    return rules_by_key.values()


def _match_rules(tokens: Column, rules: Sequence[MinedRule]) -> Column:
    """Return the index (`number`) and `tokens` of each rule whose tokens are a subset of the given tokens.

    An inverted index stores each rule under its least frequent token across all rules, so a URL is compared only with
    the rules indexed under its own tokens.
    """
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    postings = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        postings[min(rule.tokens, key=token_counts.__getitem__)].append(
            {"number": rule_index, "tokens": rule.tokens}
        )
    inverted_index = _json_literal(
        postings, "map<string, array<struct<number: int, tokens: array<string>>>>"
    )
    candidate_rules = F.flatten(
        F.array_compact(
            F.transform(tokens, lambda token: F.try_element_at(inverted_index, token))
        )
    )
    return F.filter(
        candidate_rules,
        lambda rule: F.size(F.array_except(rule["tokens"], tokens)) == 0,
    )


def _counted(baskets: DataFrame, rules: Sequence[MinedRule]) -> Iterable[MinedRule]:
    matches = baskets.select(
        F.explode(_match_rules(F.col("tokens"), rules)["number"]).alias("number"),
        "verdict",
    )
    for rule_index, url_count, blocked_count in (
        matches.groupBy("number").agg(F.count("*"), _count_blocked()).collect()
    ):
        support = (
            blocked_count
            if rules[rule_index].verdict == BLOCK
            else url_count - blocked_count
        )
        yield replace(
            rules[rule_index], support=support, confidence=support / url_count
        )


def _prune_redundant_rules(rules: Sequence[MinedRule]) -> Iterable[MinedRule]:
    """Drop each rule that is no more confident than one with the same verdict and a proper subset of its tokens."""
    confidences = {(rule.verdict, rule.tokens): rule.confidence for rule in rules}
    for rule in rules:
        subsets = (
            tokens
            for size in range(1, len(rule.tokens))
            for tokens in combinations(rule.tokens, size)
        )
        if all(
            confidences.get((rule.verdict, tokens), 0) < rule.confidence
            for tokens in subsets
        ):
            yield rule
