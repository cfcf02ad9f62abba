"""Queries on the frequency, source, lag and content changes of duplicate records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersieve.operators import copies, duplicates, report
from ledgersieve.queries.common_sql import (
    LEDGER_COLUMNS,
    PAYLOAD_COLUMNS,
    WITH_DELIVERIES,
)
from ledgersieve.sources.tables import LEDGER, PAYMENTS, ledger, payments


def duplicate_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize row counts and duplicate counts for each feed and candidate key."""
    payments_df = payments(spark, warehouse)
    summaries = [
        duplicates.duplicate_summary(df, key).select(
            lit(feed).alias("feed"), lit(key).alias("key_column"), "*"
        )
        for feed, df, key in [
            ("ledger", ledger(spark, warehouse), LEDGER.key),
            ("payments", payments_df, PAYMENTS.key),
            ("payments", payments_df, LEDGER.key),
        ]
    ]
    return reduce(DataFrame.union, summaries)


DUPLICATE_SUMMARY_SQL = f"""{WITH_DELIVERIES}, keyed(feed, key_column, id, source_date) AS (
    SELECT 'ledger', 'entry_id', entry_id::VARCHAR, source_date FROM ledger
    UNION ALL SELECT 'payments', 'transaction_id', transaction_id, source_date FROM payments
    UNION ALL SELECT 'payments', 'entry_id', entry_id::VARCHAR, source_date FROM payments
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY feed, key_column, id) AS sends FROM keyed
)
SELECT feed, key_column, count(sends) AS total_rows, count(DISTINCT source_date) AS date_folders,
       count(DISTINCT id) AS unique_ids, count(sends) - count(id) AS null_key_rows,
       total_rows - unique_ids AS duplicate_rows,
       coalesce(100 * duplicate_rows / nullif(total_rows, 0), 0) AS duplicate_rate_pct,
       count(id) FILTER (sends > 1) AS repeated_id_rows,
       duplicate_rows - least(null_key_rows, 1) AS removable_rows
FROM (VALUES ('ledger', 'entry_id'), ('payments', 'transaction_id'), ('payments', 'entry_id'))
     AS feeds(feed, key_column)
LEFT JOIN sized USING (feed, key_column)
GROUP BY feed, key_column
"""


def appearances_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count entry IDs by their number of occurrences."""
    return duplicates.appearances_distribution(ledger(spark, warehouse), LEDGER.key)


APPEARANCES_DISTRIBUTION_SQL = """
SELECT sends AS appearances, count(*) AS number_of_ids
FROM (SELECT count(*) AS sends FROM ledger_entries GROUP BY entry_id) GROUP BY sends
"""


def top_duplicate_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ten most frequent entry IDs."""
    return duplicates.top_duplicate_ids(ledger(spark, warehouse), LEDGER.key)


TOP_DUPLICATE_IDS_SQL = """
SELECT entry_id, count(*) AS appearances FROM ledger_entries GROUP BY entry_id
QUALIFY row_number() OVER (ORDER BY count(*) DESC, entry_id NULLS LAST) <= 10
"""


def duplicate_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every row of every entry that was delivered more than once, for inspection."""
    return duplicates.duplicate_rows(ledger(spark, warehouse), LEDGER.key)


DUPLICATE_ROWS_SQL = f"""{WITH_DELIVERIES}
SELECT {LEDGER_COLUMNS}, source_date FROM ledger SEMI JOIN timeline USING (entry_id)
"""


def duplicates_per_date(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank delivery dates by the number of rows with a duplicated entry ID."""
    daily_counts_df = duplicates.duplicates_per_date(
        ledger(spark, warehouse), LEDGER.key
    )
    return duplicates.rank_dates(daily_counts_df)


DUPLICATES_PER_DATE_SQL = f"""{WITH_DELIVERIES}
SELECT source_date, count(*) AS duplicate_rows,
       row_number() OVER (ORDER BY count(*) DESC, source_date) AS date_rank,
       date_rank = 1 AS most_affected
FROM ledger SEMI JOIN timeline USING (entry_id) GROUP BY source_date
"""


def most_affected_date(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the delivery date with the most duplicate rows, or ``none`` if no duplicates exist."""
    return duplicates.most_affected_date(ledger(spark, warehouse), LEDGER.key)


MOST_AFFECTED_DATE_SQL = f"""
SELECT coalesce(min(source_date), 'none') AS most_affected_date
FROM ({DUPLICATES_PER_DATE_SQL}) WHERE most_affected
"""


def duplicate_timeline(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each duplicated entry's first and last delivery dates and the lag in days."""
    return duplicates.duplicate_timeline(ledger(spark, warehouse), LEDGER.key)


DUPLICATE_TIMELINE_SQL = f"{WITH_DELIVERIES} SELECT * FROM timeline"


def lag_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the five most common lags, in days, between an entry's first and last delivery."""
    return duplicates.lag_distribution(ledger(spark, warehouse), LEDGER.key)


LAG_DISTRIBUTION_SQL = f"""{WITH_DELIVERIES}
SELECT lag_days, count(*) AS count_ids FROM timeline WHERE lag_days IS NOT NULL GROUP BY lag_days
QUALIFY row_number() OVER (ORDER BY count(*) DESC, lag_days) <= 5
"""


def average_lag(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the mean lag, in days, between a duplicated entry's first and last delivery."""
    return duplicates.average_lag(ledger(spark, warehouse), LEDGER.key)


AVERAGE_LAG_SQL = f"""{WITH_DELIVERIES}
SELECT coalesce(avg(lag_days), 0) AS average_lag_days FROM timeline
"""


def copy_classification(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag whether each resent row exactly matches its original and list any changed columns."""
    return copies.classify_duplicates(ledger(spark, warehouse), LEDGER)


CHANGED_NAMES_SQL = ", ".join(
    f"CASE WHEN l.{column} IS DISTINCT FROM o.{column} THEN '{column}' END"
    for column in PAYLOAD_COLUMNS
)
COPY_CLASSIFICATION_SQL = f"""{WITH_DELIVERIES}
SELECT l.filename, l.line_no, entry_id, o.filename AS original_filename,
       o.line_no AS original_line_no, l.payload IS NOT DISTINCT FROM o.payload AS is_exact,
       concat_ws(',', {CHANGED_NAMES_SQL}) AS changed_columns
FROM ledger l JOIN originals o USING (entry_id)
WHERE l.filename <> o.filename OR l.line_no <> o.line_no
"""


def changed_columns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the resent rows that differ from their original in each column."""
    return copies.changed_columns(ledger(spark, warehouse), LEDGER)


CHANGED_COLUMNS_SQL = f"""
SELECT column_name, count(*) AS changed_copies
FROM (SELECT unnest(string_split(changed_columns, ',')) AS column_name
      FROM ({COPY_CLASSIFICATION_SQL}) WHERE NOT is_exact)
GROUP BY column_name
"""


def cosmetic_resends(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count changes per column that only affect case, whitespace, Unicode form or array order."""
    return copies.classify_cosmetic_changes(ledger(spark, warehouse), LEDGER)


def duplicate_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the ledger's twelve-field duplicate report, flattened to one row per metric value."""
    return report.flatten_report(
        report.build_duplicate_report(ledger(spark, warehouse), LEDGER)
    )


DUPLICATE_REPORT_SQL = f"""
WITH summary AS (SELECT * FROM ({DUPLICATE_SUMMARY_SQL}) WHERE feed = 'ledger'),
copies AS ({COPY_CLASSIFICATION_SQL})
SELECT 'total_rows' AS field, NULL::VARCHAR AS item, total_rows::DOUBLE AS value FROM summary
UNION ALL SELECT 'unique_ids', NULL, unique_ids FROM summary
UNION ALL SELECT 'duplicate_rows', NULL, duplicate_rows FROM summary
UNION ALL SELECT 'duplicate_rate_pct', NULL, round_even(duplicate_rate_pct, 2) FROM summary
UNION ALL SELECT 'appearances_distribution', appearances::VARCHAR, number_of_ids
          FROM ({APPEARANCES_DISTRIBUTION_SQL})
UNION ALL SELECT 'top_duplicate_ids', entry_id::VARCHAR, appearances FROM ({TOP_DUPLICATE_IDS_SQL})
UNION ALL SELECT 'duplicates_per_date', source_date, duplicate_rows
          FROM ({DUPLICATES_PER_DATE_SQL})
UNION ALL SELECT 'average_lag_days', NULL, round_even(average_lag_days, 1) FROM ({AVERAGE_LAG_SQL})
UNION ALL SELECT 'lag_distribution', lag_days::VARCHAR, count_ids FROM ({LAG_DISTRIBUTION_SQL})
UNION ALL SELECT 'exact_copies', NULL, count(*) FILTER (is_exact) FROM copies
UNION ALL SELECT 'copies_with_changes', NULL, count(*) FILTER (NOT is_exact) FROM copies
UNION ALL SELECT 'columns_that_changed', column_name, changed_copies FROM ({CHANGED_COLUMNS_SQL})
"""


def resend_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute resend counts and rates by first delivery date and resend date."""
    return duplicates.resend_matrix(ledger(spark, warehouse), LEDGER.key)


RESEND_MATRIX_SQL = f"""{WITH_DELIVERIES}, sends AS (
    SELECT entry_id, delivered AS resend_date, min(delivered) OVER entry AS first_date,
           row_number() OVER entry AS turn
    FROM dated WINDOW entry AS (PARTITION BY entry_id ORDER BY delivered)
), firsts AS (
    SELECT first_date, count(*) AS first_date_ids FROM sends WHERE turn = 1 GROUP BY first_date
)
SELECT first_date, resend_date, resend_date - first_date AS lag_days, count(*) AS resent_rows,
       count(DISTINCT entry_id) AS resent_ids, first_date_ids,
       resent_ids / first_date_ids AS resent_share
FROM sends JOIN firsts USING (first_date) WHERE turn > 1
GROUP BY first_date, resend_date, first_date_ids
"""


def resend_rate_by_source(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the resend rate per branch and channel, with subtotals."""
    dimensions = {"branch": "branch_code", "channel": "origin.channel"}
    return duplicates.resend_rate_by_source(
        ledger(spark, warehouse), LEDGER, dimensions
    )


RESEND_RATE_BY_SOURCE_SQL = f"""{WITH_DELIVERIES}, records AS (
    SELECT branch_code, origin.channel AS channel, appearances
    FROM originals LEFT JOIN timeline USING (entry_id)
)
SELECT ['branch_channel', 'branch', 'channel', 'all'][grouping(branch_code, channel) + 1] AS level,
       branch_code, channel, count(*) AS entries, count(appearances) AS resent_entries,
       coalesce(sum(appearances - 1), 0)::BIGINT AS extra_rows,
       100 * resent_entries / entries AS resent_pct
FROM records GROUP BY CUBE (branch_code, channel) HAVING count(*) > 0
"""


def duplicate_review_sample(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sample ten resent entries per first delivery date for manual review before deduplication."""
    return duplicates.sample_duplicate_keys(ledger(spark, warehouse), LEDGER.key)
