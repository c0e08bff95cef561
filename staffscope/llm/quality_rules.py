"""Rule-based quality filtering using thresholds on document length and on symbol, stop word and line ratios.

The threshold table compiles to a single expression of built-in functions, so evaluation is one projection over the
scan, with no shuffle or Python UDF. Thresholds are compared using integer arithmetic, so a text exactly on a bound
passes on every platform.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are ignored. Both are
compared exactly and case-sensitively. Null text is treated as empty, with all counts 0, and a 0/0 ratio never violates
a rule. Texts of any length are evaluated in full, in O(n log n) time and on the order of a hundred bytes of memory per
word. Rows are evaluated independently, so IDs and duplicates have no effect. Empty input returns no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.batches import sanitize_text
from staffscope.llm.words import WORD_CHARACTER, WORD_PATTERN

WINDOW_WORDS = 5
MAX_THRESHOLDS = 1000

# Patterns for markup symbols that are rare in prose, list bullets, and the trailing ellipses of truncated previews.
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"\A\s*+[-*•‣◦▪]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"
_WORD_WITHOUT_LETTERS = (
    rf"(?<!{WORD_CHARACTER})[^\p{{L}}\x20\x09-\x0D]++(?!{WORD_CHARACTER})"
)

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

# Maps each measure to its (numerator, denominator) count fields. The denominator is None for absolute counts.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "stop_words_per_word": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "duplicate_character_share": ("dup_line_chars", "line_chars"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """One row of a threshold table. The `rule` is violated when its `measure` falls outside the inclusive bounds.

    Texts with fewer than `from_words` words are exempt, since some ratios are unreliable for short texts. A threshold
    with `lang` set overrides the rule's default threshold for documents in that language.
    """

    rule: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0
    lang: str | None = None

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"The rule {self.rule!r} names no known measure; there are: {', '.join(MEASURES)}"
            )
        if None not in (self.at_least, self.at_most) and self.at_least > self.at_most:
            raise ValueError(f"No text can meet the rule {self.rule!r}")

    def is_broken(self, counts: Column) -> Column:
        """Return a boolean column indicating whether a `compute_text_counts` struct violates this threshold."""
        numerator, denominator = (
            counts[name] if name else F.lit(1) for name in MEASURES[self.measure]
        )
        out_of_bounds = F.lit(False)
        for bound, compare in (
            (self.at_least, Column.__lt__),
            (self.at_most, Column.__gt__),
        ):
            if bound is not None:
                bound_numerator, bound_denominator = (
                    Fraction(bound).limit_denominator(1_000_000).as_integer_ratio()
                )
                out_of_bounds |= compare(
                    numerator * bound_denominator, denominator * bound_numerator
                )
        return out_of_bounds & (counts["n_words"] >= self.from_words)


# Bounds follow Rae et al., "Scaling language models" (2021), appendix A, where the paper defines one.
STANDARD_THRESHOLDS = (
    Threshold("too_short", "words", at_least=10),
    Threshold("odd_word_length", "mean_word_length", 3, 10, from_words=20),
    Threshold("odd_word_length", "mean_word_length", 3, 12, from_words=20, lang="de"),
    Threshold("many_symbols", "symbols_per_word", at_most=0.1),
    Threshold("shouting", "capital_share", at_most=0.3),
    Threshold("few_letters", "letterless_word_share", at_most=0.2),
    Threshold("few_stop_words", "stop_words_per_word", at_least=0.04, from_words=50),
    Threshold("repeated_phrases", "repeated_word_share", at_most=0.2),
    Threshold("choppy_lines", "words_per_line", at_least=3, from_words=50),
    Threshold("duplicate_lines", "duplicate_line_share", at_most=0.3),
    Threshold("duplicate_characters", "duplicate_character_share", at_most=0.2),
    Threshold("bullet_list", "bullet_line_share", at_most=0.9),
    Threshold("teasers", "ellipsis_line_share", at_most=0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """A threshold table plus the lowercase stop words for every language expected in the corpus."""

    thresholds: Sequence[Threshold] = STANDARD_THRESHOLDS
    stop_words: Sequence[str] = tuple(
        sorted(set(" ".join(STOP_WORDS.values()).split()))
    )

    def __post_init__(self) -> None:
        if len(self.thresholds) > MAX_THRESHOLDS:
            raise ValueError(f"A threshold table has {MAX_THRESHOLDS} rows at most.")
        for (rule, lang), num_rows in Counter(
            (row.rule, row.lang) for row in self.thresholds
        ).items():
            if num_rows > 1:
                raise ValueError(
                    f"The rule {rule!r} has {num_rows} rows for {lang or 'all languages'}"
                )

    @classmethod
    def from_table(cls, table: DataFrame, **kwargs) -> QualityRules:
        """Load rules from a small DataFrame whose columns are `Threshold` fields. Nulls use the field's default."""
        rows = [row.asDict() for row in table.take(MAX_THRESHOLDS + 1)]
        threshold_kwargs = [
            {field: value for field, value in row.items() if value is not None}
            for row in rows
        ]
        return cls([Threshold(**fields) for fields in threshold_kwargs], **kwargs)

    def verdict(
        self, text: Column | str = "text", lang: Column | None = None
    ) -> Column:
        """Compile the rules into a struct column of `counts`, `broken_rules` (in table order) and `kept`."""
        language = (F.lit(None) if lang is None else lang).cast("string")

        def evaluate_rules(counts: Column) -> Column:
            rule_names = dict.fromkeys(row.rule for row in self.thresholds)
            checks = [
                F.when(self._is_broken(rule, counts, language), rule)
                for rule in rule_names
            ]
            return _let(
                F.array_compact(F.array(*checks).cast("array<string>")),
                lambda violations: _named_struct(
                    counts=counts, broken_rules=violations, kept=F.size(violations) == 0
                ),
            )

        return _let(compute_text_counts(text, self.stop_words), evaluate_rules)

    def _is_broken(self, rule: str, counts: Column, lang: Column) -> Column:
        checks_by_lang = {
            row.lang: row.is_broken(counts)
            for row in self.thresholds
            if row.rule == rule
        }
        is_violated = checks_by_lang.pop(None, F.lit(False))
        for language, check in checks_by_lang.items():
            is_violated = F.when(lang == language, check).otherwise(is_violated)
        return is_violated


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add or replace the `verdict` struct column. Default thresholds apply when `lang` is missing."""
    return docs.withColumn("verdict", _build_verdict_column(docs, rules))


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass all rules, unchanged."""
    return docs.filter(_build_verdict_column(docs, rules)["kept"])


def _build_verdict_column(docs: DataFrame, rules: QualityRules) -> Column:
    return rules.verdict("text", F.col("lang") if "lang" in docs.columns else None)


def compute_text_counts(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Return a struct column with all the counts referenced by `MEASURES`. Characters are counted as code points.

    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words covered by any repeated
    n-gram of `WINDOW_WORDS` words, including its first occurrence. Stop words are matched against lowercased runs of
    letters, so case and punctuation are ignored.
    """

    def build_counts(clean_text: Column, words: Column, lines: Column) -> Column:
        distinct_lines = F.array_distinct(lines)
        letter_runs = F.regexp_extract_all(F.lower(clean_text), F.lit(r"\p{L}+"), 0)
        counts = {
            "n_words": F.size(words),
            "word_chars": _total_length(words),
            "n_symbols": F.regexp_count(clean_text, F.lit(_SYMBOL)),
            "n_capitals": F.regexp_count(clean_text, F.lit(r"\p{Lu}")),
            "n_letterless_words": F.regexp_count(
                clean_text, F.lit(_WORD_WITHOUT_LETTERS)
            ),
            "n_stop_words": F.size(
                F.filter(letter_runs, lambda token: token.isin(*stop_words))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return _named_struct(
            **{name: value.cast("bigint") for name, value in counts.items()}
        )

    def tokenize_and_count(clean_text: Column) -> Column:
        words_expr = F.regexp_extract_all(clean_text, F.lit(WORD_PATTERN), 0)
        lines_expr = F.filter(
            F.split(clean_text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
        )
        return _let(
            words_expr,
            lambda words: _let(
                lines_expr, lambda lines: build_counts(clean_text, words, lines)
            ),
        )

    return _let(sanitize_text(text), tokenize_and_count)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams of `WINDOW_WORDS` words that occur more than once.

    Sorting makes duplicate n-grams adjacent. To avoid double-counting overlaps, each duplicate contributes only the
    words before the next duplicate starts, up to its own length.
    """

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(entries, i - 1)["window"], F.get(entries, i + 1)["window"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def sum_coverage(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeated_words(ngrams: Column) -> Column:
        entries = F.sort_array(
            F.transform(
                ngrams, lambda ngram, start: _named_struct(window=ngram, start=start)
            )
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            _let(_let(entries, find_duplicate_starts), sum_coverage)
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *[words[start + i] for i in range(WINDOW_WORDS)]
        ),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _let(ngrams, count_repeated_words)
    ).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once for all uses in `body`, even if the optimizer moves the expression."""
    return F.transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))
