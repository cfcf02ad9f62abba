"""Small tests with hand-computed results for reports otherwise validated against reference SQL."""

import logging
from datetime import date, datetime

import pytest

from ledgersieve import Feed
from ledgersieve.operators import history
from ledgersieve.operators.duplicates import resend_matrix
from ledgersieve.operators.refresh import control_totals, file_changes
from ledgersieve.operators.volume import compute_landing_delays
from ledgersieve.plans.detection import run_duplicate_detection
from ledgersieve.sources.footers import FOOTER_SCHEMA
from tests.support import create_deliveries_df, create_df, collect_tuples

FEED = Feed("entry_id", line="line_no")


@pytest.fixture(scope="module")
def footers(spark):
    common_schema = [("amount", "double"), ("id", "int"), ("extra", "string")]
    schemas = {
        ("2024-01-01", 1): [("id", "int"), ("amount", "int"), ("note", "string")],
        ("2024-01-02", 2): common_schema,
        ("2024-01-03", 13): common_schema,
        ("undated", 4): None,
    }
    rows = [
        (f"f/{date_dir}/a", "f", datetime(2024, 1, landing_day), schema)
        for (date_dir, landing_day), schema in schemas.items()
    ]
    return create_df(spark, FOOTER_SCHEMA, rows)


def test_detection_reports_total_and_daily_counts_and_preserves_all_rows(small_ledger):
    result_df, findings = run_duplicate_detection(small_ledger, FEED)
    assert collect_tuples(result_df) == collect_tuples(small_ledger)
    assert findings == [
        ("unique_ids", "", 9, False),
        ("duplicate_rows", "", 6, False),
        ("duplicates_on_date", "2024-03-18", 4, True),
        ("duplicates_on_date", "2024-03-25", 2, True),
        ("duplicates_on_date", "2024-03-19", 1, True),
    ]


def test_detection_logs_when_there_are_no_duplicates(small_ledger, caplog):
    caplog.set_level(logging.INFO, "ledgersieve")
    findings = run_duplicate_detection(
        small_ledger.filter("source_date = '2024-03-19'"), FEED
    ).findings
    assert findings == [("unique_ids", "", 4, False), ("duplicate_rows", "", 0, False)]
    assert "No key was delivered more than once" in caplog.text


def test_resends_are_traced_to_the_first_delivery(small_ledger):
    matrix_df = resend_matrix(small_ledger, FEED.key)
    assert collect_tuples(
        matrix_df, "first_date", "lag_days", "resent_rows", "resent_share"
    ) == [
        (date(2024, 3, 18), lag, count, count / 4)
        for lag, count in [(0, 1), (1, 1), (7, 2)]
    ]


def test_landing_delays_count_late_files_and_exclude_undated_files(footers):
    assert collect_tuples(compute_landing_delays(footers)) == [
        ("f", 3, 1, pytest.approx(9), 10)
    ]


def test_status_changes_and_restatements(spark):
    before_close = date(2024, 1, 1)
    after_close = date(2024, 2, 2)
    files = {
        "2024-01-30": [
            (1, "pending", before_close),
            (2, "pending", before_close),
            (3, "posted", before_close),
        ],
        "2024-01-31": [(1, "posted", before_close)],
        "2024-02-04": [(2, "posted", before_close), (3, "posted", before_close)],
        "2024-02-05": [(4, "posted", before_close), (5, "posted", after_close)],
    }
    df = create_deliveries_df(
        spark, "entry_id int, status string, posted_on date", files
    )
    transitions_df = history.value_transitions(df, FEED, "status")
    assert collect_tuples(transitions_df) == [("pending", "posted", 2, 3.0, 5)]
    restatements_df = history.find_restatements(
        df, FEED, date(2024, 1, 31), "posted_on", ["status"]
    )
    assert collect_tuples(restatements_df, "entry_id", "change") == [
        (2, "restated"),
        (4, "late_addition"),
    ]


def test_file_refresh_reports_inserts_deletes_and_updates(spark):
    schema = "entry_id int, amount int"
    existing_df = create_deliveries_df(
        spark, schema, {"a": [(1, 1), (2, 2), (3, 3), (None, 0)], "b": [(9, 9)]}
    )
    incoming_df = create_deliveries_df(
        spark, schema, {"a": [(4, 4), (3, 3), (2, 20)], "c": [(1, None)]}
    )
    assert collect_tuples(file_changes(existing_df, incoming_df, FEED)) == [
        ("a/part.parquet", 4, 3, 1, 1, 1, 1),
        ("c/part.parquet", 0, 1, 1, 0, 0, 0),
    ]
    assert collect_tuples(control_totals(incoming_df, FEED.key, "amount")) == [
        ("", 2, 4, 4, 27)
    ]
