"""Queries that track ledger changes across deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import history
from ledgersieve.queries.common_sql import WITH_DELIVERIES
from ledgersieve.sinks.export import export_parquet
from ledgersieve.sources.tables import LEDGER, ledger
from ledgersieve.storage import new_scratch_path

CLOSING_DATE = date(2025, 2, 28)

WITH_DAILY_STATES = f"""{WITH_DELIVERIES}, states AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY entry_id, delivered ORDER BY filename DESC, line_no DESC) = 1
)"""


def delivery_change_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count new, changed and unchanged entries per delivery date."""
    return history.delivery_changes(ledger(spark, warehouse), LEDGER)


DELIVERY_CHANGES_SQL = f"""{WITH_DAILY_STATES}, steps AS (
    SELECT *, lag(payload) OVER (PARTITION BY entry_id ORDER BY delivered) AS earlier FROM states
)
SELECT delivered AS delivery_date, count(*) - count(earlier) AS new_ids,
       count(earlier) FILTER (earlier IS NOT DISTINCT FROM payload) AS unchanged_ids,
       count(earlier) FILTER (earlier IS DISTINCT FROM payload) AS changed_ids,
       (sum(count(*) - count(earlier)) OVER (ORDER BY delivered))::BIGINT AS known_ids
FROM steps GROUP BY delivered
"""


def entry_version_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write each entry's SCD Type 2 version history and return the main columns."""
    versions_df = history.version_history(ledger(spark, warehouse), LEDGER)
    stored_df = export_parquet(
        versions_df, new_scratch_path(spark, "version_history")
    ).rows
    version_columns = ["entry_id", "version_no", "valid_from", "valid_to", "sends"]
    return stored_df.select(*version_columns, "filename", "line_no", "amount", "status")


VERSION_HISTORY_SQL = f"""{WITH_DELIVERIES}, marked AS (
    SELECT *, row_number() OVER entry AS turn, count(*) OVER (PARTITION BY entry_id) AS turns,
           payload IS DISTINCT FROM lag(payload) OVER entry AS starts
    FROM dated WINDOW entry AS (PARTITION BY entry_id ORDER BY delivered, filename, line_no)
)
SELECT entry_id, row_number() OVER versions AS version_no, delivered AS valid_from,
       lead(delivered) OVER versions AS valid_to,
       coalesce(lead(turn) OVER versions, turns + 1) - turn AS sends,
       filename, line_no, amount, status
FROM marked WHERE starts WINDOW versions AS (PARTITION BY entry_id ORDER BY turn)
"""


def restatements_since_close(
    spark: SparkSession, warehouse: str, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Find closed-period entries that were changed or first delivered after the closing date."""
    ledger_df = ledger(spark, warehouse)
    return history.find_restatements(
        ledger_df, LEDGER, closing_date, "posted_at", ["amount", "status"]
    )


RESTATEMENTS_SQL = f"""{WITH_DELIVERIES}, closed AS (
    SELECT * FROM dated WHERE delivered <= DATE '{CLOSING_DATE}'
    QUALIFY row_number() OVER (
        PARTITION BY entry_id ORDER BY delivered DESC, filename DESC, line_no DESC) = 1
)
SELECT entry_id, CASE WHEN c.filename IS NULL THEN 'late_addition' ELSE 'restated' END AS change,
       c.amount AS closed_amount, n.amount AS current_amount,
       c.status AS closed_status, n.status AS current_status, n.delivered AS delivered_on
FROM latest n LEFT JOIN closed c USING (entry_id)
WHERE entry_id IS NOT NULL AND n.delivered IS NOT NULL
  AND CASE WHEN c.filename IS NULL THEN n.posted_at::DATE <= DATE '{CLOSING_DATE}'
           ELSE n.payload IS DISTINCT FROM c.payload END
"""


def status_transitions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize status transitions across resends.

    A regression to pending makes it unsafe to deduplicate by keeping the latest row.
    """
    return history.value_transitions(ledger(spark, warehouse), LEDGER, "status")


STATUS_TRANSITIONS_SQL = f"""{WITH_DAILY_STATES}, steps AS (
    SELECT lag(status) OVER entry AS from_value, status AS to_value,
           delivered - lag(delivered) OVER entry AS days
    FROM states WINDOW entry AS (PARTITION BY entry_id ORDER BY delivered)
)
SELECT from_value, to_value, count(*) AS changes, avg(days) AS average_days, max(days) AS max_days
FROM steps WHERE days IS NOT NULL AND from_value IS DISTINCT FROM to_value GROUP BY ALL
"""
