"""Property-based tests for duplicate counts, deduplication and version history."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve import Feed
from ledgersieve.operators.duplicates import duplicate_rows
from ledgersieve.operators.history import version_history
from ledgersieve.operators.report import build_duplicate_report
from ledgersieve.operators.versions import keep_latest
from tests import support
from tests.support import (
    LARGE_DATA_SETTINGS,
    date_of,
    create_deliveries_df,
    group_rows,
    collect_tuples,
)

FEED = Feed("entry_id", line="line_no")
SCHEMA = "entry_id int, amount int"
DATED = ["2024-01-01", "2024-01-01/late", "2024-01-02", "2024-02-29"]

lines = st.lists(
    st.tuples(st.none() | st.integers(0, 4), st.sampled_from([None, 1])), max_size=9
)
deliveries = st.fixed_dictionaries(
    dict.fromkeys([*DATED, "2023-02-29", "undated"], lines)
)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@few_examples
@given(files=deliveries, partitions=st.integers(1, 4))
def test_report_accounts_for_every_row(spark, files, partitions):
    df = create_deliveries_df(spark, SCHEMA, files).repartition(partitions)
    key_counts = Counter(key for file_rows in files.values() for key, _ in file_rows)
    duplicate_key_count = sum(
        count > 1 for key, count in key_counts.items() if key is not None
    )
    report = build_duplicate_report(df, FEED).first()
    assert (
        sum(n * id_count for n, id_count in report.appearances_distribution)
        == key_counts.total()
    )
    total_duplicates = sum(count for _, count in report.duplicates_per_date)
    assert total_duplicates == duplicate_rows(df, FEED.key).count()
    assert (
        total_duplicates
        == report.exact_copies + report.copies_with_changes + duplicate_key_count
    )


@few_examples
@given(files=deliveries)
def test_deduplication_keeps_one_latest_row_per_key_and_is_idempotent(spark, files):
    df = create_deliveries_df(spark, SCHEMA, files)
    versions = group_rows(df.collect(), lambda row: row.entry_id)
    latest_df = keep_latest(df, FEED)
    latest_rows = latest_df.collect()
    assert Counter(row.entry_id for row in latest_rows) == Counter(versions.keys())
    for row in latest_rows:
        assert row in versions[row.entry_id]
        assert date_of(row) == max(
            filter(None, map(date_of, versions[row.entry_id])), default=None
        )
    assert collect_tuples(keep_latest(latest_df, FEED)) == collect_tuples(latest_df)


@few_examples
@given(
    amounts=st.lists(st.lists(st.sampled_from([1, 1, 1, None])), min_size=4, max_size=4)
)
def test_version_history_is_unaffected_by_key_chunking(spark, amounts):
    files = {
        folder: [(1, amount) for amount in values]
        for folder, values in zip(DATED, amounts)
    }
    df = create_deliveries_df(spark, SCHEMA, files)
    expected = collect_tuples(version_history(df, FEED))
    with support.settings(spark, LARGE_DATA_SETTINGS):
        assert collect_tuples(version_history(df, FEED)) == expected
