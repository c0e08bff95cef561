"""Tests for Huffman codes against exhaustive search and known bit strings, and token files against the tokenizer."""

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staffscope import session
from staffscope.errors import InputError
from staffscope.llm import queries
from staffscope.llm.huffman import HuffmanCode, compute_code_lengths
from staffscope.llm.ragged import lengths_to_bounds
from staffscope.llm.token_files import read_token_files, write_token_files
from staffscope.llm.tokenizing import TextTokenizer
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

property_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


def expected_rows(rows, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in rows
    ]
    return [
        (
            doc_id,
            offset,
            len(token_ids),
            token_ids,
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for (doc_id, _), token_ids, offset in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]


@property_settings
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    feasible_lengths = (
        lengths
        for lengths in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**length for length in lengths) <= 1
    )
    actual = compute_code_lengths(np.array(counts), max_bits).astype(int)
    assert actual.max() <= max_bits and (0.5**actual).sum() == 1
    assert actual @ counts == min(
        np.dot(lengths, counts) for lengths in feasible_lengths
    )


def test_codes_are_canonical_and_checkpoints_are_bit_offsets():
    code = HuffmanCode(
        compute_code_lengths(np.array([1, 0, 8, 1, 4]), 8), block_tokens=2
    )
    assert code.lengths.tolist() == [3, 0, 1, 3, 2]
    payloads, checkpoints = code.encode(
        np.array([0, 2, 3, 4, 2, 4]), np.array([0, 5, 5, 6])
    )
    assert payloads.to_pylist() == [
        bytes([0b110_0_111_1, 0b0_0_000000]),
        b"",
        bytes([0b10_000000]),
    ]
    assert checkpoints.to_pylist() == [[4, 9], [], []]

    # Corrupt the first block's bits; later blocks must still decode correctly.
    corrupted_payloads = pa.array([bytes([0b000_0_111_1, 0])])
    assert code.decode(corrupted_payloads, checkpoints[:1], np.array([5])).tolist()[
        2:
    ] == [3, 4, 2]
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([1]), np.array([0, 1]))
    with pytest.raises(ValueError, match="enough for 5 ids"):
        compute_code_lengths(np.ones(5, int), 2)


@property_settings
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=70), max_size=6),
    st.sampled_from([6, 25]),
    st.integers(1, 20),
)
def test_huffman_encode_decode_round_trip(rows, max_bits, block_tokens):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits), block_tokens)
    ids = np.array([token for row in rows for token in row], int)
    counts = np.array([len(row) for row in rows], int)
    assert (
        code.decode(*code.encode(ids, lengths_to_bounds(counts)), counts).tolist()
        == ids.tolist()
    )


def test_per_word_encoding_matches_full_text_encoding():
    path = queries.tokenizer_file("word_bpe_49k.json")
    rng = random.Random(0)
    fragments = [
        *"aJsΣςİßǅé漢한ᄒ ᅡ\u030c\u212b1²'.<|>_ \n\x1c\x85\xa0",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(20_000)]
    texts += [
        f"A{chr(code_point)}. {chr(code_point)}"
        for code_point in (*range(0x3400), *range(0xF900, 0x11000))
    ]
    tokenizer = TextTokenizer(path, 1)
    reference_tokenizer = Tokenizer.from_file(path)
    assert tokenizer.is_wordwise
    actual = [
        np.frombuffer(packed, tokenizer.dtype).tolist()
        for packed in tokenizer.encode(pa.array(texts)).tolist()
    ]
    assert actual == [
        [*encoding.ids, 1] for encoding in reference_tokenizer.encode_batch(texts)
    ]
    for text in ("", " ", "new", "new"):
        packed = tokenizer.encode(pa.array([text]))[0].as_py()
        assert np.frombuffer(packed, tokenizer.dtype).tolist() == [
            *reference_tokenizer.encode(text).ids,
            1,
        ]


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70000)]
)
def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tmp_path, name, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 50_000),
        *(prose(seed, seed) for seed in range(40)),
    ]
    rows = [
        (-5, "twice"),
        (-5, "twice"),
        *[(3 * i, text) for i, text in enumerate(texts)],
        (None, "last"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], DOCUMENT_SCHEMA)
    )
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df, str(tmp_path), TextTokenizer(queries.tokenizer_file(name), end_id)
        )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), expected_rows(rows, name, end_id)
    )

    files = sorted((tmp_path / "documents").glob("part-*"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]


def test_query_matches_tokenizer_and_compresses_near_entropy_bound(
    spark, data_dir, tmp_path
):
    rows = (
        queries.read_corpus_table(spark, data_dir)
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    expected = expected_rows(rows, "word_bpe_49k.json", 1)
    assert_same_rows(
        queries.token_file_index(spark, data_dir, str(tmp_path)),
        [row[:3] + row[4:] for row in expected],
    )

    _, counts = np.unique(
        np.concatenate([row[3] for row in expected]), return_counts=True
    )
    stored_bits = 8 * sum(
        map(len, pq.read_table(tmp_path / "documents")["payload"].to_pylist())
    )
    assert stored_bits < 1.02 * -(counts * np.log2(counts / counts.sum())).sum()


def test_rejects_incomplete_output_but_reads_empty_corpus(spark, tmp_path):
    with pytest.raises(InputError, match="not a finished"):
        read_token_files(spark, str(tmp_path))
    tokenizer = TextTokenizer(queries.tokenizer_file("word_bpe_49k.json"), 1)
    write_token_files(create_documents_df(spark, []), str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).collect() == []
