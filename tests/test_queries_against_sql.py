"""Tests that queries match their reference SQL exactly and avoid unscalable plan operators."""

import re

import pytest

from ledgersieve.queries import (
    bookkeeping,
    duplicates,
    exports,
    files,
    history,
    keys,
    removal,
    runs,
    validation,
    volume,
)
from tests.awkward import write_warehouse
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    volume.source_dates: volume.SOURCE_DATES_SQL,
    volume.ingest_summary: volume.INGEST_SUMMARY_SQL,
    volume.rows_per_date: volume.ROWS_PER_DATE_SQL,
    volume.low_volume_dates: volume.LOW_VOLUME_DATES_SQL,
    volume.missing_deliveries: volume.MISSING_DELIVERIES_SQL,
    volume.branch_volume_anomalies: volume.BRANCH_VOLUME_ANOMALIES_SQL,
    volume.late_arrivals: volume.ARRIVAL_DELAYS_SQL,
    volume.late_files: volume.LANDING_DELAYS_SQL,
    duplicates.duplicate_summary: duplicates.DUPLICATE_SUMMARY_SQL,
    duplicates.appearances_distribution: duplicates.APPEARANCES_DISTRIBUTION_SQL,
    duplicates.top_duplicate_ids: duplicates.TOP_DUPLICATE_IDS_SQL,
    duplicates.duplicate_rows: duplicates.DUPLICATE_ROWS_SQL,
    duplicates.duplicates_per_date: duplicates.DUPLICATES_PER_DATE_SQL,
    duplicates.most_affected_date: duplicates.MOST_AFFECTED_DATE_SQL,
    duplicates.duplicate_timeline: duplicates.DUPLICATE_TIMELINE_SQL,
    duplicates.lag_distribution: duplicates.LAG_DISTRIBUTION_SQL,
    duplicates.average_lag: duplicates.AVERAGE_LAG_SQL,
    duplicates.copy_classification: duplicates.COPY_CLASSIFICATION_SQL,
    duplicates.changed_columns: duplicates.CHANGED_COLUMNS_SQL,
    duplicates.duplicate_report: duplicates.DUPLICATE_REPORT_SQL,
    duplicates.resend_matrix: duplicates.RESEND_MATRIX_SQL,
    duplicates.resend_rate_by_source: duplicates.RESEND_RATE_BY_SOURCE_SQL,
    removal.detect_duplicates: removal.ALL_LEDGER_ROWS_SQL,
    removal.latest_entries: removal.LATEST_LEDGER_ROWS_SQL,
    removal.dedupe_keep_latest: removal.LATEST_PAYMENTS_SQL,
    removal.dedupe_summary: removal.REMOVAL_SUMMARY_SQL,
    removal.removed_rows_audit: removal.REMOVED_ROWS_SQL,
    removal.latest_date_conflicts: removal.LATEST_DATE_CONFLICTS_SQL,
    removal.duplicate_amount_impact: removal.AMOUNT_IMPACT_SQL,
    removal.unbalanced_journals: removal.UNBALANCED_JOURNALS_SQL,
    history.delivery_change_summary: history.DELIVERY_CHANGES_SQL,
    history.entry_version_history: history.VERSION_HISTORY_SQL,
    history.restatements_since_close: history.RESTATEMENTS_SQL,
    history.status_transitions: history.STATUS_TRANSITIONS_SQL,
    validation.mandatory_nulls: validation.MANDATORY_NULLS_SQL,
    validation.quality_rule_results: validation.RULE_RESULTS_SQL,
    validation.quarantine_bad_rows: validation.QUARANTINED_ROWS_SQL,
    validation.column_profile: validation.COLUMN_PROFILE_SQL,
    validation.null_rate_shifts: validation.NULL_RATE_SHIFTS_SQL,
    validation.candidate_keys: validation.CANDIDATE_KEYS_SQL,
    files.file_inventory: files.FILE_INVENTORY_SQL,
    files.redelivered_files: files.REDELIVERED_FILES_SQL,
    files.similar_files: files.SIMILAR_FILES_SQL,
    keys.null_key_recovery: keys.NULL_KEY_RECOVERY_SQL,
    keys.entry_id_gaps: keys.ENTRY_ID_GAPS_SQL,
    keys.replacement_chains: keys.REPLACEMENT_CHAINS_SQL,
    bookkeeping.double_posted_entries: bookkeeping.DOUBLE_POSTINGS_SQL,
    bookkeeping.payment_ledger_reconciliation: bookkeeping.PAYMENT_RECONCILIATION_SQL,
    bookkeeping.account_reference_check: bookkeeping.ACCOUNT_PROBLEMS_SQL,
    exports.parquet_export: removal.ALL_LEDGER_ROWS_SQL,
    exports.export_verification: exports.EXPORT_VERIFICATION_SQL,
    exports.export_replace_dates: exports.REFRESHED_EXPORT_SQL,
    exports.ledger_upsert: exports.MERGED_LEDGER_SQL,
    exports.delivery_retraction: exports.RETRACTED_LEDGER_SQL,
    runs.findings_since_last_run: runs.WARNING_CHANGES_SQL,
    exports.duplicate_stats_incremental: exports.APPEARANCES_CHANGE_SQL,
    exports.refresh_file_changes: exports.FILE_CHANGES_SQL,
    exports.refreshed_control_totals: exports.REFRESHED_CONTROL_TOTALS_SQL,
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, any_warehouse, query):
    result = query(spark, any_warehouse)
    assert_matches_sql(result, any_warehouse, SQL_BY_QUERY[query])
    assert not UNSCALABLE_OPERATORS.search(
        result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "query",
    [
        duplicates.duplicate_summary,
        duplicates.duplicate_report,
        duplicates.most_affected_date,
        exports.ledger_upsert,
        exports.duplicate_stats_incremental,
        keys.replacement_chains,
        validation.candidate_keys,
        validation.column_profile,
        validation.quality_rule_results,
        volume.missing_deliveries,
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, query):
    empty_warehouse = write_warehouse(tmp_path, {})
    assert_matches_sql(
        query(spark, empty_warehouse), empty_warehouse, SQL_BY_QUERY[query]
    )
