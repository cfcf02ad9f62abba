"""Tests for duplicate analysis and deduplication on ledgers small enough to check by hand."""

import unicodedata
from collections import Counter
from datetime import date

import pytest

from ledgersieve import Feed, resolve_key
from ledgersieve.operators import copies, duplicates, removal, volume
from ledgersieve.operators.report import build_duplicate_report
from ledgersieve.operators.versions import keep_latest
from ledgersieve.queries.common_sql import PAYLOAD_COLUMNS
from ledgersieve.queries.duplicates import cosmetic_resends, duplicate_review_sample
from ledgersieve.sources.tables import ledger
from tests.support import (
    date_of,
    create_deliveries_df,
    group_rows,
    read_rows,
    collect_tuples,
)

KEY = "entry_id"
FEED = Feed(KEY, line="line_no")


def test_resolve_key_prefers_requested_key_and_warns_on_fallback(caplog):
    assert resolve_key(["entry_id", "transaction_id"]) == "transaction_id"
    assert not caplog.records
    assert resolve_key(["transaction_id", "entry_id"], "own_id") == "entry_id"
    assert resolve_key(["transaction_id"], "own_id") == "transaction_id"
    assert [record.levelname for record in caplog.records] == ["WARNING", "WARNING"]


def test_missing_key_error_lists_available_columns():
    with pytest.raises(ValueError, match=r"\['ENTRY_ID', 'amount'\]"):
        resolve_key(["amount", "ENTRY_ID"])


@pytest.mark.parametrize("tallied", [False, True])
def test_counts_match_for_raw_and_preaggregated_input(small_ledger, tallied):
    df = (
        duplicates.count_by_key_and_date(small_ledger, KEY) if tallied else small_ledger
    )
    assert collect_tuples(volume.summarize_ingest(df)) == [(15, 4)]
    assert duplicates.duplicate_summary(df, KEY).first().asDict() == {
        "total_rows": 15,
        "date_folders": 4,
        "unique_ids": 9,
        "null_key_rows": 2,
        "duplicate_rows": 6,
        "duplicate_rate_pct": 40.0,
        "repeated_id_rows": 7,
        "removable_rows": 5,
    }
    assert collect_tuples(duplicates.appearances_distribution(df, KEY)) == [
        (1, 6),
        (2, 3),
        (3, 1),
    ]
    expected_per_date = [("2024-03-18", 4), ("2024-03-19", 1), ("2024-03-25", 2)]
    assert collect_tuples(duplicates.duplicates_per_date(df, KEY)) == expected_per_date
    assert collect_tuples(duplicates.most_affected_date(df, KEY)) == [("2024-03-18",)]
    assert duplicates.lag_distribution(df, KEY).collect() == [(7, 2), (0, 1)]
    assert duplicates.average_lag(df, KEY).first()[0] == pytest.approx(14 / 3)


def test_top_ids_break_ties_by_key_and_pad_with_non_duplicates(small_ledger):
    top_ids = duplicates.top_duplicate_ids(small_ledger, KEY).collect()
    assert top_ids == [
        ("B", 3),
        ("A", 2),
        ("D", 2),
        (None, 2),
        *((key, 1) for key in "CEFGHI"),
    ]


def test_duplicate_rows_include_originals_but_no_null_keys(small_ledger):
    assert collect_tuples(duplicates.duplicate_rows(small_ledger, KEY), KEY) == [
        (k,) for k in "AABBBDD"
    ]


def test_lag_spans_first_to_last_valid_date(spark):
    valid_dates = ["2024-01-01", "2024-01-02", "2024-01-09"]
    rows_by_folder = dict.fromkeys(valid_dates, [(1,)]) | dict.fromkeys(
        ["nodate", "2024-13-45"], [(1,), (2,)]
    )
    assert collect_tuples(
        duplicates.duplicate_timeline(
            create_deliveries_df(spark, "entry_id int", rows_by_folder), KEY
        )
    ) == [
        (1, 5, date(2024, 1, 1), date(2024, 1, 9), 8),
        (2, 2, None, None, None),
    ]


def test_report_without_duplicates(spark):
    df = create_deliveries_df(spark, "entry_id int", {"2024-01-01": [(2,), (1,)]})
    report = build_duplicate_report(df, FEED).first()
    assert report.top_duplicate_ids == [(1, 1), (2, 1)]
    assert (report.duplicates_per_date, report.lag_distribution) == ([], {})
    assert (
        report.duplicate_rate_pct,
        report.average_lag_days,
        report.exact_copies,
    ) == (0, 0, 0)
    assert collect_tuples(duplicates.most_affected_date(df, KEY)) == [("none",)]


def test_null_key_rows_count_as_duplicates_but_not_as_copies(spark):
    df = create_deliveries_df(
        spark, "entry_id int, amount int", {"2024-01-01": [(None, 1), (None, 2)]}
    )
    report = build_duplicate_report(df, FEED).first()
    assert (report.duplicate_rate_pct, report.duplicates_per_date) == (100, [])
    assert (report.copies_with_changes, report.columns_that_changed) == (0, {})
    assert collect_tuples(keep_latest(df, FEED), "amount") == [(2,)]


def test_report_rounds_half_to_even(spark):
    rows_by_folder = {
        "2024-01-01": [(n,) for n in [*range(124), 1, 2, 3]],
        "2024-01-02": [(0,)],
    }
    report = build_duplicate_report(
        create_deliveries_df(spark, "entry_id int", rows_by_folder), FEED
    ).first()
    assert (report.duplicate_rows, report.total_rows, report.duplicate_rate_pct) == (
        4,
        128,
        3.12,
    )
    assert (report.lag_distribution, report.average_lag_days) == ({"0": 3, "1": 1}, 0.2)


def test_copies_are_compared_to_original_with_null_safe_equality(spark):
    rows = [(1, "x", None), (1, None, "x"), (1, "x", None), (1, "X", None)]
    df = create_deliveries_df(
        spark, "entry_id int, a string, b string", {"2024-01-01": rows}
    )
    classified_df = copies.classify_duplicates(df, FEED)
    assert collect_tuples(
        classified_df, "line_no", "original_line_no", "is_exact", "changed_columns"
    ) == [
        (2, 1, False, "a,b"),
        (3, 1, True, ""),
        (4, 1, False, "a"),
    ]


def test_map_comparison_ignores_entry_order(spark):
    maps = [{"a": 1, "b": 2}, {"b": 2, "a": 1}, {"a": 2, "b": 1}]
    rows_by_folder = {"2024-01-01": [(1, entries, ([entries],)) for entries in maps]}
    schema = (
        "entry_id int, flat map<string,int>, deep struct<all:array<map<string,int>>>"
    )
    classified_df = copies.classify_duplicates(
        create_deliveries_df(spark, schema, rows_by_folder), FEED
    )
    assert collect_tuples(classified_df, "line_no", "changed_columns") == [
        (2, ""),
        (3, "flat,deep"),
    ]


def test_distinguishes_cosmetic_from_material_changes(spark, any_warehouse):
    def normalize(value):
        if isinstance(value, str):
            return unicodedata.normalize("NFKC", value).upper().split()
        return Counter(value) if isinstance(value, list) else value

    rows = [
        row
        for row in read_rows(any_warehouse, "ledger_entries")
        if row[KEY] is not None
    ]
    rows.sort(
        key=lambda row: (date_of(row) or date.max, row["filename"], row["line_no"])
    )
    change_counts = Counter(
        (column, normalize(copy[column]) == normalize(original[column]))
        for original, *later_copies in group_rows(rows, lambda row: row[KEY]).values()
        for copy in later_copies
        for column in PAYLOAD_COLUMNS
        if copy[column] != original[column]
    )
    assert change_counts["narrative", True] and change_counts["tags", True]
    assert collect_tuples(cosmetic_resends(spark, any_warehouse)) == [
        (column, cosmetic + material, cosmetic, material)
        for column in sorted({column for column, _ in change_counts})
        for cosmetic, material in [
            (change_counts[column, True], change_counts[column, False])
        ]
    ]


def test_deduplication_is_disabled_by_default(small_ledger):
    assert removal.handle_duplicates(small_ledger, FEED).working is small_ledger
    assert (
        removal.handle_duplicates(small_ledger, FEED, remove=True).working.count() == 10
    )


@pytest.mark.parametrize(
    ("null_keys", "keyless"), [("collapse", [3]), ("keep", [1, 3])]
)
def test_deduplication_keeps_latest_record(small_ledger, null_keys, keyless):
    latest_df = keep_latest(small_ledger, FEED, null_keys)
    amounts = [amount for _, amount in collect_tuples(latest_df, KEY, "amount")]
    assert amounts == [11, 20, 30, 40, 50, 60, 70, 80, 90, *keyless]
    removed_df = removal.removed_rows(small_ledger, FEED, null_keys).select(
        latest_df.columns
    )
    assert collect_tuples(latest_df.union(removed_df)) == collect_tuples(small_ledger)


def test_unknown_null_key_policy_raises(small_ledger):
    with pytest.raises(ValueError, match="collapse"):
        keep_latest(small_ledger, FEED, "drop")


def test_tiebreaker_takes_precedence_over_file_order_but_not_date(spark):
    rows_by_folder = {
        "2024-01-01": [(1, 9)],
        "2024-01-02/a": [(1, 5)],
        "2024-01-02/b": [(1, 4), (1, None)],
        "undated": [(1, 99)],
    }
    df = create_deliveries_df(spark, "entry_id int, version int", rows_by_folder)
    assert collect_tuples(
        keep_latest(df, Feed(KEY, "line_no", ("version",))), "version"
    ) == [(5,)]


def test_full_tie_resolution_is_independent_of_partitioning(spark):
    rows_by_folder = {"2024-01-01": [(1, amount) for amount in (3, 9, 1, 7)]}
    df = create_deliveries_df(spark, "entry_id int, amount int", rows_by_folder).drop(
        "line_no"
    )
    for num_partitions in (1, 3):
        assert collect_tuples(
            keep_latest(df.repartition(num_partitions), Feed(KEY)), "amount"
        ) == [(9,)]


def test_stratified_sample_has_up_to_ten_duplicate_keys_per_first_seen_date(
    spark, any_warehouse
):
    rows_by_key = group_rows(
        read_rows(any_warehouse, "ledger_entries"), lambda row: row[KEY]
    )
    duplicate_keys = [
        key for key, rows in rows_by_key.items() if key is not None and len(rows) > 1
    ]
    strata = group_rows(
        duplicate_keys,
        lambda key: min(filter(None, map(date_of, rows_by_key[key])), default=None),
    )
    sample = duplicate_review_sample(spark, any_warehouse).collect()
    sample_by_date = group_rows(sample, lambda row: row.first_seen)
    assert len({row.entry_id for row in sample}) == len(sample)
    assert {day: len(rows) for day, rows in sample_by_date.items()} == {
        day: min(len(keys), 10) for day, keys in strata.items()
    }
    for key, first_seen, appearances, stratum_size in sample:
        assert key in strata[first_seen]
        assert (appearances, stratum_size) == (
            len(rows_by_key[key]),
            len(strata[first_seen]),
        )


def test_sample_depends_on_the_seed_and_not_on_row_order(spark, warehouse):
    df = ledger(spark, warehouse)
    sample = collect_tuples(duplicates.sample_duplicate_keys(df, KEY, seed=1))
    assert sample == collect_tuples(
        duplicates.sample_duplicate_keys(df.repartition(5, "amount"), KEY, seed=1)
    )
    assert sample != collect_tuples(duplicates.sample_duplicate_keys(df, KEY, seed=2))
