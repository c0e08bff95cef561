"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string

import duckdb

from staffscope.sources.tables import table_path
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "nul\x00inside \x1c separators\x85and\xa0no-break\u2028spaces",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ﬁn e\u0301 \u0301x",
    "漢字だけの文章 😀👩‍👩‍👧 \U0010ffff",
    "it's  they'll   12345 3.14 <|endoftext|> \r\n\r\n end  ",
    "x" * 3000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def prose(seed, length, vocabulary=5000):
    """Generate `length` random words, so that texts with different seeds share no passage."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "su", "ten", "vor", "an", "di", "ßu"]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(length)
    )


def create_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(
        partitions
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = "score leaks shard rank doc row key digest size matches labels token_ids start count host rule a.b"
    column_names += (
        " part mask kept verdict counts weight n_words place eligible found step"
    )
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in column_names.split()]
    )


def write_tables(output_dir, **tables):
    for name, df in tables.items():
        df.coalesce(2).write.parquet(table_path(str(output_dir), name))
    return str(output_dir)


def assert_matches_corpus_sql(df, sql, data_dir, *tables):
    """Assert that `df` matches a DuckDB query over `tables`, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.register(
                table,
                df.sparkSession.read.parquet(table_path(data_dir, table)).toArrow(),
            )
        cursor = connection.execute(sql)
        assert_same_rows(
            df.select(*[column[0] for column in cursor.description]), cursor.fetchall()
        )
