"""End-to-end pipeline tests on synthetic documents, with one injected test case per stage."""

import pytest

import corpus_pipeline
from staffscope.llm import queries
from staffscope.llm.bpe import ByteBpe, decode_documents
from staffscope.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    write_tables,
)

CLEAN_TEXTS = [prose(seed, 100 + 3 * seed) for seed in range(60)]
LOW_QUALITY_TEXTS = [
    prose(seed, 150).upper().replace(" ", "!! ") for seed in range(60, 80)
]
PASSAGE, ITEM = prose(100, 55), prose(101, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    injected_texts = [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1] + " one more",
        f"{prose(80, 60)} {PASSAGE} {prose(81, 60)}",
        f"{prose(82, 60)} {PASSAGE} {prose(83, 60)}",
        f"{prose(84, 60)} {ITEM} {prose(85, 60)}",
    ]
    labels = [
        (doc_id, int(doc_id < len(CLEAN_TEXTS)))
        for doc_id in range(len(CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=create_documents_df(
            spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS + injected_texts
        ),
        labels=spark.createDataFrame(labels, "doc_id bigint, quality int"),
        benchmark=spark.createDataFrame([(0, ITEM)], "item_id bigint, text string"),
    )


def test_pipeline_removes_injected_cases_and_preserves_clean_documents(spark, folder):
    bpe = ByteBpe.from_file(queries.tokenizer_file(queries.BPE_RANKS_FILE))
    result = decode_documents(corpus_pipeline.run(spark, folder), bpe).collect()
    assert {row.doc_id: row.decoded.decode() for row in result} == {
        **dict(enumerate(CLEAN_TEXTS)),
        82: f"{prose(80, 60)} {PASSAGE} {prose(81, 60)}",
        83: f"{prose(82, 60)} {prose(83, 60)}",
    }
    assert all(row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_TEXTS[0]),
        (20, CLEAN_TEXTS[1]),
        (20, CLEAN_TEXTS[1]),
        (21, f"{CLEAN_TEXTS[1]} {CLEAN_TEXTS[2]}"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
            "*", "bigint(len(text)) AS n_chars"
        )
    )
    result_df = materialize(stage(spark, docs_df, folder))
    assert {None, 20, 21} <= {row.doc_id for row in result_df.collect()}
    if stage is not corpus_pipeline.encode_as_tokens:
        assert result_df.dtypes == docs_df.dtypes
        assert (
            result_df.filter(
                "NOT n_chars <=> len(text) OR score != 'extra' OR `a.b` != 'extra'"
            ).collect()
            == []
        )
    assert stage(spark, docs_df.filter("doc_id < 0"), folder).collect() == []
