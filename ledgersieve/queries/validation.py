"""Data quality validation and profiling queries."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersieve.feed import Feed
from ledgersieve.operators import profiling, validation
from ledgersieve.operators.schemas import schema_drift
from ledgersieve.plans.quarantine import run_quarantine
from ledgersieve.queries.common_sql import (
    PAYLOAD_COLUMNS,
    PAYMENT_COLUMNS,
    WITH_BASELINES,
    WITH_DELIVERIES,
)
from ledgersieve.sources.tables import (
    LEDGER,
    PAYMENTS,
    footers,
    ledger,
    payments,
    table,
)
from ledgersieve.storage import new_scratch_path

DELIVERED_TABLES = ("ledger_entries", "ledger_refresh", "payment_transactions")

CONTENT_COLUMNS = ("entry_id", *PAYLOAD_COLUMNS)
TEXT_COLUMNS = (
    "branch_code",
    "entry_type",
    "currency",
    "status",
    "narrative",
    "filename",
)
NUMBER_COLUMNS = (
    "entry_id",
    "journal_id",
    "account_id",
    "amount",
    "replaces_id",
    "line_no",
)

LEDGER_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT source_date, '{column}' AS column_name, {column} IS NULL AS is_null,
               dense_rank() OVER (ORDER BY {column}) AS value_no,
               {column if column in TEXT_COLUMNS else "NULL"}::VARCHAR AS text,
               {column if column in NUMBER_COLUMNS else "NULL"}::DECIMAL(38, 2) AS number
        FROM ledger""" for column in (*CONTENT_COLUMNS, "line_no", "filename")
)


def _content_columns(df: DataFrame, feed: Feed) -> list[str]:
    return [feed.key, *feed.payload(df).names]


def mandatory_nulls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count nulls in the mandatory key columns present in each source table."""
    null_counts = [
        validation.count_mandatory_nulls(table(spark, warehouse, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in DELIVERED_TABLES
    ]
    return reduce(DataFrame.union, null_counts)


MANDATORY_NULLS_SQL = """
SELECT *, CASE WHEN null_count > 0 THEN 'warning' ELSE 'ok' END AS status
FROM (
    SELECT 'ledger_entries', 'entry_id', count(*) - count(entry_id) FROM ledger_entries
    UNION ALL SELECT 'ledger_refresh', 'entry_id', count(*) - count(entry_id) FROM ledger_refresh
    UNION ALL SELECT 'payment_transactions', 'entry_id', count(*) - count(entry_id)
              FROM payment_transactions
    UNION ALL SELECT 'payment_transactions', 'transaction_id', count(*) - count(transaction_id)
              FROM payment_transactions
) AS counts(table_name, column_name, null_count)
"""


def quality_rule_results(spark: SparkSession, warehouse: str) -> DataFrame:
    """Evaluate each configured data quality rule against the ledger."""
    rules_df = table(spark, warehouse, "quality_rules")
    return validation.evaluate_rules(
        table(spark, warehouse, "ledger_entries"), rules_df
    )


RULE_RESULTS_SQL = f"""{WITH_DELIVERIES}, cells AS ({LEDGER_CELLS_SQL}), counts AS (
    SELECT rule_id, count(is_null) FILTER (rule_kind = 'not_null' OR NOT is_null) AS checked_rows,
           count(*) FILTER (CASE rule_kind
               WHEN 'not_null' THEN is_null
               WHEN 'in_set' THEN NOT is_null AND list_contains(allowed, text) IS NOT TRUE
               WHEN 'value_range' THEN number < min_value OR number > max_value
               ELSE length(text) < min_value OR length(text) > max_value END) AS failed_rows
    FROM quality_rules LEFT JOIN cells USING (column_name)
    WHERE rule_kind = 'not_null' AND column_name IN {(*CONTENT_COLUMNS, "line_no", "filename")}
       OR rule_kind IN ('in_set', 'length_range') AND column_name IN {TEXT_COLUMNS}
       OR rule_kind = 'value_range' AND column_name IN {NUMBER_COLUMNS}
    GROUP BY rule_id
)
SELECT rule_id, checked_rows, failed_rows,
       CASE WHEN failed_rows > 0 THEN 'failed' WHEN failed_rows = 0 THEN 'passed'
            ELSE 'skipped' END AS status
FROM quality_rules LEFT JOIN counts USING (rule_id)
"""


def quarantine_bad_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export valid ledger rows and return the quarantined rows with their rejection reasons."""
    ledger_df = ledger(spark, warehouse)
    output_path = new_scratch_path(spark, "quarantine")
    drift_df = schema_drift(footers(spark, warehouse))
    quarantine_export = run_quarantine(
        ledger_df, drift_df, LEDGER.key, output_path
    ).quarantine
    return quarantine_export.rows.select("filename", "line_no", "entry_id", "reasons")


QUARANTINED_ROWS_SQL = f"""{WITH_DELIVERIES}, {WITH_BASELINES}, regular AS (
    SELECT f.filename FROM files f JOIN baselines b USING (feed)
    WHERE f.names IS NOT DISTINCT FROM b.names
)
SELECT filename, line_no, entry_id,
       concat_ws(',', CASE WHEN entry_id IS NULL THEN 'null_key' END,
                      CASE WHEN delivered IS NULL THEN 'bad_date' END,
                      CASE WHEN regular.filename IS NULL THEN 'bad_layout' END) AS reasons
FROM ledger LEFT JOIN regular USING (filename) WHERE reasons <> ''
"""


def column_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile each ledger column's nulls, cardinality, top-value frequency and string length."""
    ledger_df = ledger(spark, warehouse)
    return profiling.column_profile(ledger_df, _content_columns(ledger_df, LEDGER))


COLUMN_PROFILE_SQL = f"""{WITH_DELIVERIES}, cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, value_no) AS holders
    FROM ({LEDGER_CELLS_SQL})
)
SELECT column_name, count(*) FILTER (is_null) AS null_count,
       count(DISTINCT value_no) FILTER (NOT is_null) AS distinct_count,
       coalesce(max(holders) FILTER (NOT is_null), 0) AS top_value_rows,
       CASE WHEN column_name IN {TEXT_COLUMNS} THEN count(*) FILTER (text = '') END AS empty_count,
       max(length(text)) AS max_length
FROM (SELECT unnest({list(CONTENT_COLUMNS)}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""


def null_rate_shifts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each column's null rate per delivery date and flag spikes relative to its median."""
    ledger_df = ledger(spark, warehouse)
    return profiling.null_rate_shifts(ledger_df, _content_columns(ledger_df, LEDGER))


NULL_RATE_SHIFTS_SQL = f"""{WITH_DELIVERIES}, rates AS (
    SELECT source_date, column_name, count(*) FILTER (is_null) AS null_count,
           null_count / count(*) AS null_rate
    FROM ({LEDGER_CELLS_SQL}) WHERE column_name IN {CONTENT_COLUMNS}
    GROUP BY source_date, column_name
)
SELECT *, median(null_rate) OVER (PARTITION BY column_name) AS median_rate,
       round(null_rate - median_rate, 9) > 0.1 AS shifted
FROM rates
"""


def candidate_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Evaluate each payment column and column pair as a candidate key."""
    payments_df = payments(spark, warehouse)
    return profiling.candidate_keys(
        payments_df, _content_columns(payments_df, PAYMENTS)
    )


CANDIDATE_KEYS_SQL = (
    f"WITH records AS (SELECT DISTINCT {PAYMENT_COLUMNS} FROM payment_transactions)"
) + " UNION ALL ".join(
    f"""
    SELECT '{",".join(key_columns)}' AS candidate,
           coalesce(sum(n) FILTER (partial), 0)::BIGINT AS null_records,
           count(*) FILTER (NOT partial) AS distinct_values,
           coalesce(max(n) FILTER (NOT partial), 0) AS max_repeat,
           coalesce(distinct_values / sum(n), 0) AS uniqueness
    FROM (SELECT count(*) AS n, {key_columns[0]} IS NULL OR {key_columns[-1]} IS NULL AS partial
          FROM records GROUP BY {", ".join(key_columns)})"""
    for key_size in (1, 2)
    for key_columns in combinations(PAYMENT_COLUMNS.split(", "), key_size)
)
