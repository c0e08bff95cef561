"""Test the broadcast and shuffle plans for dropping near-duplicates from a corpus. All texts are synthetic."""

import pytest

from staffscope.llm import jaccard_join
from staffscope.session import settings
from tests.llm.corpus import DOCUMENT_SCHEMA, prose
from tests.support import assert_same_rows

RETAINED_DOCS = [
    (1, prose(1, 100)),
    (4, prose(2, 100)),
    (5, None),
    (None, prose(3, 100)),
]
DUPLICATE_DOCS = [(2, prose(1, 100)), (3, prose(1, 101)), (None, prose(2, 100))]


@pytest.mark.parametrize(
    ("bound", "shuffles"),
    [(len(DUPLICATE_DOCS), False), (len(DUPLICATE_DOCS) - 1, True)],
)
def test_shuffles_texts_only_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch, capsys, bound, shuffles
):
    monkeypatch.setattr(jaccard_join, "_BROADCAST_KEYS", bound)
    deduplicated_df = jaccard_join.drop_near_duplicates(
        spark.createDataFrame(RETAINED_DOCS + DUPLICATE_DOCS, DOCUMENT_SCHEMA).coalesce(
            2
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df.explain()
        assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffles
        assert_same_rows(deduplicated_df, RETAINED_DOCS)
