"""Predefined corpus queries. Each applies one operator, with its production settings, to a table in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.llm import (
    bpe,
    filter_audit,
    importance,
    language_model,
    quality,
    token_files,
    top_k,
    url_filter,
)
from staffscope.llm.decontamination import find_leaks
from staffscope.llm.jaccard_join import find_groups_with_evidence
from staffscope.llm.license_scan import STANDARD_TEMPLATES, Template, scan_licenses
from staffscope.llm.quality_rules import apply_rules
from staffscope.llm.substring_dedup import remove_duplicate_substrings
from staffscope.llm.tokenizing import TextTokenizer
from staffscope.llm.url_filter import ALLOW, BLOCK, ListedRule
from staffscope.sources.tables import table_path
from staffscope.workspace import new_folder_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Literal phrases that identify a license anywhere in the text.
BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Quality rules that apply to any kind of text.
BASE_RULES = ["too_short", "repeated_phrases"]

LISTED_URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path of a tokenizer file."""
    if not (base_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(
            f"Name the folder that holds {name}, as tokenizer_dir or in TOKENIZER_DIR"
        )
    return os.path.join(base_dir, name)


def quality_model(docs_df: DataFrame, labels_df: DataFrame) -> quality.QualityModel:
    """Train the quality classifier, holding out a quarter of the labels."""
    return quality.fit_quality_model(docs_df, labels_df.filter(~_in_fold(2, 4)))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null if the ID is null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document, and report the removed spans."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc.doc_id",
        "size(removed) > 0 AS has_repeats",
        "array_contains(removed.kind, 'passage') AS has_repeated_passage",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "removed AS removed_spans",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality. Labels of `held_out` documents aren't used in training."""
    docs_df = read_corpus_table(spark, data_dir)
    scored_df = quality.classify_quality(
        docs_df, quality_model(docs_df, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    output_dir = output or new_folder_path(spark, "tokens")
    tokenizer = TextTokenizer(
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), output_dir, tokenizer
    )
    return token_files.read_token_files(spark, output_dir).drop("token_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th vector by quantized inner product, excluding self-matches."""
    vectors_df = top_k.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    return top_k.top_k_search(
        vectors_df.filter("id % 50 = 0"), vectors_df, 5
    ).withColumnRenamed("id", "vec_id")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of its first and last `BASE_PHRASES` matches."""
    scanned_df = scan_licenses(
        read_corpus_table(spark, data_dir), BASE_PHRASES + STANDARD_TEMPLATES
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned_df.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and linking pairs (Jaccard >= 0.8 on five-word shingles)."""
    return find_groups_with_evidence(read_corpus_table(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching benchmark items."""
    leaks_df = find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(array_distinct(leaks.item_id)) AS n_items",
        "leaks",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token IDs and decoded bytes."""
    vocabulary = bpe.ByteBpe.from_file(tokenizer_file(BPE_RANKS_FILE, tokenizer_dir))
    digests_df = bpe.compute_round_trip_digests(
        read_corpus_table(spark, data_dir), vocabulary
    )
    return digests_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from the list and page content.

    Pages flagged by neither the list nor their content are labeled as allowed. Without those examples, a block on one
    site's English pages would generalize to the English pages of every site.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages")
    mined_rules = url_filter.mine_rules(
        url_filter.label_pages(pages_df, LISTED_URL_RULES)
    )
    return url_filter.classify_urls(
        pages_df.select("page_id", "url"), LISTED_URL_RULES, mined_rules
    ).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on the 90% that aren't `held_out`."""
    docs_df = read_corpus_table(spark, data_dir)
    model = language_model.train_language_model(docs_df.filter(~_in_fold(0, 10)))
    return language_model.score_documents(docs_df, model).select(
        "doc_id",
        _in_fold(0, 10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.training_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and labeled documents removed at each step of every ordering of five filters, per language.

    A: under 100 words. B: under 80% distinct words. C: over 10% uppercase. D: contains a symbol. E: exact duplicate of
    an earlier document.
    """
    filters = {
        "A": filter_audit.has_too_few_words(100),
        "B": filter_audit.has_low_distinct_word_ratio(80),
        "C": filter_audit.has_high_uppercase_ratio(10),
        "D": filter_audit.contains_any_char("#$%&*|"),
        "E": filter_audit.ExactDuplicateFilter(),
    }
    tracked_labels = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    docs_df = read_corpus_table(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return (
        filter_audit.audit_filters(docs_df, filters, "lang", labels_df, tracked_labels)
        .steps(separator="")
        .drop("filter")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text counts, whether it fails any of `BASE_RULES`, and its overall verdict."""
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[f"verdict.counts.{name}" for name in count_fields],
        F.arrays_overlap("verdict.broken_rules", F.lit(BASE_RULES)).alias(
            "base_failed"
        ),
        "verdict.kept",
        F.array_join("verdict.broken_rules", ",").alias("broken_rules"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's word-level similarity to the benchmark, and rank a 10% sample drawn by that score."""
    docs_df = read_corpus_table(spark, data_dir)
    model = importance.fit_importance_model(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    )
    return importance.score_and_sample(docs_df, model).drop("n_words")
