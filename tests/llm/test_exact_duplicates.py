"""Test exact deduplication against reference implementations in Python and SQL."""

import re
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from ledgersieve.llm import exact_duplicates, queries
from ledgersieve.llm.exact_duplicates import (
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, get_executed_plan
from tests.support import assert_matches_sql, group_rows, collect_tuples

ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        ["a b", "a\tb", "a \r\n\x0b\x0c b", " a b", "a b ", "A b", "a\u00a0b", "a c"]
    ),
    (10, LONG_TEXT),
    (11, LONG_TEXT[:-1] + "#"),
    (None, "a b"),
    *((doc_id, "a hot copy") for doc_id in range(100, 130)),
]


def expected_groups() -> list[tuple]:
    expected = []
    for members in group_rows(
        ROWS, lambda row: re.sub("[ \t-\r]+", " ", row[1] or "")
    ).values():
        ids = sorted(
            (row[0] for row in members), key=lambda doc_id: (doc_id is None, doc_id)
        )
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    return expected


def test_groups_by_normalised_text(spark, as_if_large):
    groups_df = group_exact_duplicates(documents(spark, ROWS))
    assert Counter(collect_tuples(groups_df)) == Counter(expected_groups())
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(groups_df))


def test_heavily_duplicated_row_is_spread_across_partitions_and_kept_once(
    spark, as_if_large
):
    groups_df = group_exact_duplicates(
        spark.range(4000).selectExpr("7 AS doc_id", "'again' AS text")
    )
    rows = groups_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:4] for row in rows) == {
        (7, 7, 4000, True): 1,
        (7, 7, 4000, False): 3999,
    }
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (doc_id,) for doc_id, *_, is_canonical in expected_groups() if is_canonical
    ]
    assert Counter(collect_tuples(deduplicated_df, "doc_id")) == Counter(expected)


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    docs_df = documents(spark, enumerate(["abcX", "abcY", "zbcX", "abcXX"]))
    candidate_filter = exact_duplicates._build_candidate_filter(
        exact_duplicates._compute_text_signatures(docs_df, prefix_chars=3)
    )
    assert collect_tuples(candidate_filter.passed(docs_df), "doc_id") == [(0,), (1,)]


def test_empty_input_returns_no_groups(spark):
    assert group_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, warehouse):
    result_df = queries.exact_duplicates(spark, warehouse)
    assert_matches_sql(result_df, warehouse, queries.EXACT_GROUPS_SQL)
