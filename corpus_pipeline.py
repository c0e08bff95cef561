"""Corpus preprocessing pipeline: quality filtering, document and substring deduplication, decontamination, tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory that also contains `labels` and `benchmark`.
Every stage except the last preserves its input columns. See each operator's documentation for how it handles null and
duplicate ids, null texts and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm.bpe import ByteBpe, encode_documents
from staffscope.llm.decontamination import drop_contaminated
from staffscope.llm.jaccard_join import drop_near_duplicates
from staffscope.llm.quality import DEFAULT_QUALITY_THRESHOLD
from staffscope.llm.queries import (
    BPE_RANKS_FILE,
    quality_model,
    read_corpus_table,
    tokenizer_file,
)
from staffscope.llm.substring_dedup import remove_duplicate_substrings
from staffscope.session import build_session
from staffscope.workspace import materialize, scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop documents scoring below the threshold. Without labels, nothing is dropped."""
    model = quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() >= DEFAULT_QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and substrings, keeping the first occurrence. Update `n_chars` and drop emptied documents."""
    updated_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", F.length("text").cast("bigint"))
    deduped = remove_duplicate_substrings(docs).filter(
        "size(removed) = 0 OR text != ''"
    )
    return deduped.select(
        F.when(F.size("removed") > 0, updated_doc).otherwise(F.col("doc")).alias("doc")
    ).select("doc.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE, returning `doc_id`, `token_ids` and `n_tokens`."""
    encoded = encode_documents(docs, ByteBpe.from_file(tokenizer_file(BPE_RANKS_FILE)))
    return encoded.selectExpr(
        "doc_id", "token_ids", "bigint(size(token_ids)) AS n_tokens"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
