"""Test byte-level BPE against tiktoken as the reference implementation."""

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staffscope.llm import queries
from staffscope.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows

property_test_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(queries.tokenizer_file(queries.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(queries.tokenizer_file(queries.BPE_RANKS_FILE)).read_bytes().splitlines(),
    )
    return build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@property_test_settings
@given(st.lists(st.text() | st.text("aab '\n1é"), min_size=1, max_size=5))
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_encodes_varied_piece_lengths_and_recent_unicode_letters(
    vocabulary, expected_ids
):
    rng = random.Random(0)
    lengths = [*range(1, 20), 255, 256, 257, 511, 512, 513, 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "=-", " ", "thé漢")
        for length in lengths
    ]
    texts += ["a\U000323b0b'\u088fs 1\U00011de02"]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_handles_shuffled_ranks_and_tokens_unreachable_by_merges(seed):
    rng = random.Random(seed)
    tokens = (
        sorted(
            {
                "".join(rng.choices("ab", k=rng.randint(2, 6))).encode()
                for _ in range(25)
            }
        )
        + SINGLE_BYTES
    )
    rng.shuffle(tokens)
    ranks = {token: 2 * rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab", k=rng.choice([2, 4, 6, 30, 600]))) for _ in range(200)
    ]
    assert ByteBpe(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


def test_rejects_invalid_vocabulary_and_unknown_token_ids():
    with pytest.raises(ValueError, match="single bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        ByteBpe({token: 2 * rank for rank, token in enumerate(SINGLE_BYTES)}).decode(
            pa.array([[1]])
        )


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(0, 200_000)), (3, "one")]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    result_df = decode_documents(
        encode_documents(docs_df, vocabulary), vocabulary
    ).select("doc_id", "token_ids", "decoded")
    assert_same_rows(
        result_df,
        [
            (doc_id, expected_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert encode_documents(create_documents_df(spark, []), vocabulary).collect() == []
    null_tokens_df = spark.createDataFrame([(None,)], "token_ids array<int>")
    assert decode_documents(null_tokens_df, vocabulary).first().decoded == b""


def test_round_trip_query_on_sample_edge_case_and_empty_corpora(
    spark, data_dir, tmp_path, expected_ids
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    edge_case_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'extra' AS n_tokens", "7 AS ids_sha256"
    )
    tables = {"odd": edge_case_df, "empty": edge_case_df.limit(0)}
    for corpus_dir in (
        data_dir,
        *[write_tables(tmp_path / name, documents=df) for name, df in tables.items()],
    ):
        docs = [
            (doc.doc_id, doc.text or "")
            for doc in queries.read_corpus_table(spark, corpus_dir).collect()
        ]
        expected = [
            (
                doc_id,
                len(token_ids := expected_ids(text)),
                sha256_hex(",".join(map(str, token_ids))),
                sha256_hex(text),
            )
            for doc_id, text in docs
        ]
        assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)
