"""Fit quality rule thresholds to a corpus, and report what each rule removes.

Thresholds tuned for English prose reject good text in other languages, so each language gets its own, based on the
quantiles of trusted documents. Both jobs run as a single aggregation of built-in functions over the scan: each task
shuffles one sketch or count per group, regardless of group size. As in `quality_rules`, metrics cover the full text
and null text is treated as empty. Each row is one document, other columns are ignored, and empty input adds no rows.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.names import column
from staffscope.llm.quality_rules import (
    MEASURES,
    QualityRules,
    Threshold,
    compute_text_counts,
)
from staffscope.operators.tables import evaluate_once

THRESHOLD_TABLE_SCHEMA = "rule string, measure string, at_least double, at_most double, from_words int, lang string"

# The relative rank error of a fitted bound is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def fit_thresholds(
    trusted: DataFrame,
    rules: QualityRules = QualityRules(),
    tail: float = 0.01,
    min_documents: int = 100,
) -> DataFrame:
    """Build a table for `QualityRules.from_table`: the thresholds in `rules` plus ones fitted per `lang` of `trusted`.

    Each bound of a default (language-independent) threshold is refitted to reject the fraction `tail` of the language's
    documents that the threshold applies to. Languages with fewer than `min_documents` such documents keep the default,
    and existing language-specific thresholds are preserved. Documents with a null `lang` use the defaults.
    """
    if not 0 <= tail < 0.5:
        raise ValueError("The share that a bound rejects must be from 0 to under 0.5.")
    existing_df = trusted.sparkSession.createDataFrame(
        list(map(_to_table_row, rules.thresholds)), THRESHOLD_TABLE_SCHEMA
    )
    defaults = [row for row in rules.thresholds if row.lang is None]
    if not defaults:
        return existing_df

    texts_df = trusted.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    counts_df = evaluate_once(
        texts_df, {"counts": compute_text_counts("text", rules.stop_words)}
    )
    measures_df = counts_df.select(
        "lang",
        F.posexplode(
            F.array(*[_measure_if_applicable(row, rules) for row in defaults])
        ),
    )
    quantiles_df = measures_df.groupBy("lang", "pos").agg(
        F.count("col").alias("documents"),
        F.percentile_approx("col", [float(tail), 1.0 - tail], _SKETCH_ACCURACY).alias(
            "ends"
        ),
    )

    def get_value_at_pos(values: list) -> Column:
        return F.lit(values)[F.col("pos")]

    fitted_df = quantiles_df.filter(F.col("documents") >= max(min_documents, 1)).select(
        get_value_at_pos([row.rule for row in defaults]),
        get_value_at_pos([row.measure for row in defaults]),
        F.when(
            get_value_at_pos([row.at_least is not None for row in defaults]),
            F.col("ends")[0],
        ),
        F.when(
            get_value_at_pos([row.at_most is not None for row in defaults]),
            F.col("ends")[1],
        ),
        get_value_at_pos([row.from_words for row in defaults]).cast("int"),
        "lang",
    )
    return existing_df.union(fitted_df)


def _to_table_row(row: Threshold) -> tuple:
    rule, measure, *bounds, from_words, lang = astuple(row)
    return (
        rule,
        measure,
        *[None if bound is None else float(bound) for bound in bounds],
        from_words,
        lang,
    )


def _measure_if_applicable(row: Threshold, rules: QualityRules) -> Column:
    """Compute a default threshold's measure, or null for documents that the threshold doesn't apply to."""
    numerator, denominator = (
        F.col("counts")[name] if name else F.lit(1) for name in MEASURES[row.measure]
    )
    overridden_langs = [
        other.lang
        for other in rules.thresholds
        if other.rule == row.rule and other.lang is not None
    ]
    is_applicable = (F.col("counts.n_words") >= row.from_words) & ~F.col("lang").isin(
        overridden_langs
    )
    return F.when(is_applicable, F.try_divide(numerator, denominator))


def rule_report(
    docs: DataFrame, rules: QualityRules = QualityRules(), part: str = "source"
) -> DataFrame:
    """Count rule violations per `part` and `rule`, including zero counts. A null `part` becomes the empty string.

    `documents` is the group's total, `broken` counts the documents that fail the rule, and `broken_words` their words.
    `alone` and `alone_words` cover documents that fail only this rule, and so would be recovered by removing it.
    """
    rule_names = F.lit(list(dict.fromkeys(row.rule for row in rules.thresholds))).cast(
        "array<string>"
    )
    verdicts_df = docs.select(
        F.coalesce(column(part).cast("string"), F.lit("")).alias("part"),
        rules.verdict("text", F.col("lang") if "lang" in docs.columns else None).alias(
            "verdict"
        ),
    )
    counts_df = (
        evaluate_once(verdicts_df, {"verdict": F.col("verdict")})
        .groupBy("part", "verdict.broken_rules")
        .agg(
            F.count("*").alias("texts"), F.sum("verdict.counts.n_words").alias("words")
        )
    )
    is_broken = F.array_contains("broken_rules", F.col("rule"))
    agg_exprs = [
        F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name + suffix)
        for name, condition in {
            "broken": is_broken,
            "alone": is_broken & (F.size("broken_rules") == 1),
        }.items()
        for count_col, suffix in {"texts": "", "words": "_words"}.items()
    ]
    grouped_by_rule = counts_df.withColumn("rule", F.explode(rule_names)).groupBy(
        "part", "rule"
    )
    return grouped_by_rule.agg(F.sum("texts").alias("documents"), *agg_exprs)
