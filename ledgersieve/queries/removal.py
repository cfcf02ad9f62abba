"""Queries that deduplicate records and measure the impact of deduplication."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import removal
from ledgersieve.operators.versions import keep_latest
from ledgersieve.plans.detection import run_duplicate_detection
from ledgersieve.queries.common_sql import (
    LEDGER_COLUMNS,
    PAYMENT_COLUMNS,
    WITH_DELIVERIES,
)
from ledgersieve.sinks.export import export_parquet
from ledgersieve.sources.tables import LEDGER, PAYMENTS, ledger, payments
from ledgersieve.storage import new_scratch_path


def detect_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Log the ledger's overall and per-date duplicate counts and return all rows."""
    return run_duplicate_detection(ledger(spark, warehouse), LEDGER).rows


ALL_LEDGER_ROWS_SQL = (
    f"{WITH_DELIVERIES} SELECT {LEDGER_COLUMNS}, source_date FROM ledger"
)
LATEST_LEDGER_ROWS_SQL = (
    f"{WITH_DELIVERIES} SELECT {LEDGER_COLUMNS}, source_date FROM latest"
)


def latest_entries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the most recently delivered row per entry, treating all null IDs as one key."""
    return keep_latest(ledger(spark, warehouse), LEDGER)


def dedupe_keep_latest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate payments, keeping the latest row per key and all null-key rows."""
    return keep_latest(payments(spark, warehouse), PAYMENTS, null_keys="keep")


LATEST_PAYMENTS_SQL = f"""{WITH_DELIVERIES}
SELECT {PAYMENT_COLUMNS}, filename, source_date FROM payments
QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY delivered DESC, updated_at DESC, filename DESC, entry_id DESC, account_id DESC,
             amount DESC, currency DESC, status DESC, payee DESC) = 1
"""


def dedupe_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count kept and removed rows per date, flagging low volume before and after deduplication."""
    return removal.summarize_removal(ledger(spark, warehouse), LEDGER)


REMOVAL_SUMMARY_SQL = f"""{WITH_DELIVERIES}
SELECT source_date, total_rows, coalesce(kept, 0) AS kept_rows,
       total_rows - kept_rows AS removed_rows,
       total_rows < median(total_rows) OVER () / 2 AS low_before,
       coalesce(kept < median(kept) OVER () / 2, false) AS low_after
FROM (SELECT source_date, count(*) AS total_rows FROM ledger GROUP BY source_date)
LEFT JOIN (SELECT source_date, count(*) AS kept FROM latest GROUP BY source_date)
USING (source_date)
"""


def removed_rows_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export removed duplicates for audit and list each with its surviving row and the reason."""
    removed_df = removal.removed_rows(ledger(spark, warehouse), LEDGER)
    audit_df = export_parquet(removed_df, new_scratch_path(spark, "removal_audit")).rows
    return audit_df.select(
        *LEDGER.locator, LEDGER.key, "kept_filename", "kept_line_no", "reason"
    )


REMOVED_ROWS_SQL = f"""{WITH_DELIVERIES}
SELECT l.filename, l.line_no, l.entry_id, k.filename AS kept_filename, k.line_no AS kept_line_no,
       CASE WHEN l.entry_id IS NULL THEN 'null_key'
            WHEN l.payload IS NOT DISTINCT FROM k.payload THEN 'exact_copy'
            ELSE 'superseded' END AS reason
FROM ledger l JOIN latest k ON l.entry_id IS NOT DISTINCT FROM k.entry_id
WHERE l.filename <> k.filename OR l.line_no <> k.line_no
"""


def latest_date_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find entries whose latest date has conflicting versions, making deduplication ambiguous."""
    return removal.find_latest_date_conflicts(
        ledger(spark, warehouse), LEDGER, "amount"
    )


LATEST_DATE_CONFLICTS_SQL = f"""{WITH_DELIVERIES}
SELECT entry_id, l.delivered AS latest_date, count(*) AS tied_rows,
       count(DISTINCT l.payload) AS distinct_payloads, count(DISTINCT l.filename) AS file_count,
       min(l.amount) AS min_amount, max(l.amount) AS max_amount
FROM ledger l JOIN latest k USING (entry_id) WHERE l.delivered IS NOT DISTINCT FROM k.delivered
GROUP BY entry_id, l.delivered HAVING distinct_payloads > 1
"""


def duplicate_amount_impact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute how much duplicate rows overstate the total per account and currency."""
    group_columns = ["account_id", "currency"]
    return removal.compute_amount_impact(
        ledger(spark, warehouse), LEDGER, group_columns, "amount"
    )


AMOUNT_IMPACT_SQL = f"""{WITH_DELIVERIES}
SELECT l.account_id, l.currency, count(*) AS raw_rows, coalesce(sum(l.amount), 0) AS raw_amount,
       count(k.filename) AS kept_rows, coalesce(sum(k.amount), 0) AS kept_amount,
       raw_amount - kept_amount AS overstated_amount
FROM ledger l LEFT JOIN latest k USING (filename, line_no) GROUP BY l.account_id, l.currency
"""


def unbalanced_journals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find journals that deduplication repairs, breaks or leaves unbalanced."""
    return removal.find_unbalanced_journals(
        ledger(spark, warehouse), LEDGER, "journal_id", "amount"
    )


UNBALANCED_JOURNALS_SQL = f"""{WITH_DELIVERIES}
SELECT l.journal_id, coalesce(sum(l.amount), 0) AS raw_total,
       coalesce(sum(k.amount), 0) AS kept_total, count(k.filename) AS kept_rows,
       CASE WHEN kept_total = 0 THEN 'repaired' WHEN raw_total = 0 THEN 'broken'
            ELSE 'unbalanced' END AS verdict
FROM ledger l LEFT JOIN latest k USING (filename, line_no) WHERE l.journal_id IS NOT NULL
GROUP BY l.journal_id HAVING raw_total <> 0 OR kept_total <> 0
"""
