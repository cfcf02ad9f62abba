"""Ledger consistency checks and reconciliation against payments and the account master."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import bookkeeping
from ledgersieve.queries.common_sql import WITH_DELIVERIES
from ledgersieve.sources.tables import LEDGER, ledger, payments, table


def double_posted_entries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find amounts posted again to the same account within ten minutes under a different ID."""
    return bookkeeping.find_double_postings(ledger(spark, warehouse), LEDGER)


DOUBLE_POSTINGS_SQL = f"""{WITH_DELIVERIES}
SELECT entry_id, lag(entry_id) OVER alike AS previous_entry_id, account_id, amount,
       (epoch_us(posted_at) - lag(epoch_us(posted_at)) OVER alike) / 1e6 AS gap_seconds,
       narrative IS NOT DISTINCT FROM lag(narrative) OVER alike AS same_narrative
FROM latest
WHERE entry_id IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL
  AND currency IS NOT NULL AND posted_at IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, amount, currency ORDER BY posted_at, entry_id)
QUALIFY gap_seconds <= 600
"""


def payment_ledger_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile each distinct payment against the latest version of its ledger entry."""
    entries_df = ledger(spark, warehouse)
    return bookkeeping.reconcile_payments(
        payments(spark, warehouse), entries_df, LEDGER
    )


PAYMENT_RECONCILIATION_SQL = f"""{WITH_DELIVERIES}
SELECT p.transaction_id, p.entry_id, p.amount, p.currency, count(*) AS payment_rows,
       l.amount AS ledger_amount, l.currency AS ledger_currency,
       CASE WHEN p.entry_id IS NULL THEN 'unbooked' WHEN l.entry_id IS NULL THEN 'missing_entry'
            WHEN p.amount = l.amount AND p.currency = l.currency THEN 'matched'
            ELSE 'differs' END AS outcome
FROM payments p LEFT JOIN latest l ON p.entry_id = l.entry_id GROUP BY ALL
"""


def account_reference_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find ledger rows whose account is null, unknown, not yet opened or already closed."""
    accounts_df = table(spark, warehouse, "ledger_accounts")
    return bookkeeping.find_account_violations(
        ledger(spark, warehouse), accounts_df, LEDGER
    )


ACCOUNT_PROBLEMS_SQL = """
SELECT filename, line_no, entry_id, e.account_id,
       CASE WHEN e.account_id IS NULL THEN 'no_account'
            WHEN a.account_id IS NULL THEN 'unknown_account'
            WHEN posted_at::DATE < opened_on THEN 'before_opening'
            WHEN posted_at::DATE > closed_on THEN 'after_closing' END AS problem
FROM ledger_entries e LEFT JOIN ledger_accounts a ON e.account_id = a.account_id
WHERE problem IS NOT NULL
"""
