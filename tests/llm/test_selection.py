"""Test that document exclusion returns the same rows for every join strategy."""

import pytest

from ledgersieve.llm.selection import select_keyed_texts, exclude_documents
from tests.llm.texts import EDGE_CASE_ROWS, documents, get_executed_plan
from tests.support import collect_tuples

UNWANTED = [
    (None, "unwanted"),
    (-9, "unwanted"),
    *((doc_id, "x") for doc_id in range(100)),
]
WANTED = [*EDGE_CASE_ROWS, *((doc_id, "x") for doc_id in range(100, 300))]


@pytest.mark.parametrize(
    ("broadcast_rows", "joins"),
    [
        (1000, {"BroadcastHashJoin"}),
        (4, {"BroadcastHashJoin", "SortMergeJoin"}),
        (1, {"SortMergeJoin"}),
    ],
)
def test_removes_only_excluded_rows(spark, as_if_large, broadcast_rows, joins):
    exclusions_df = select_keyed_texts(documents(spark, UNWANTED))
    filtered_df = exclude_documents(
        documents(spark, WANTED + UNWANTED), exclusions_df, broadcast_rows
    )
    assert {
        name for name in get_executed_plan(filtered_df).split() if name.endswith("Join")
    } == joins
    assert collect_tuples(filtered_df) == collect_tuples(documents(spark, WANTED))
