"""Shared column lists and CTEs for the SQL queries in this package."""

PAYLOAD_COLUMNS = (
    "journal_id",
    "account_id",
    "branch_code",
    "entry_type",
    "amount",
    "currency",
    "status",
    "posted_at",
    "replaces_id",
    "narrative",
    "tags",
    "origin",
)
LEDGER_COLUMNS = f"entry_id, {', '.join(PAYLOAD_COLUMNS)}, line_no, filename"
PAYMENT_COLUMNS = (
    "transaction_id, entry_id, account_id, amount, currency, status, payee, updated_at"
)

DATE_COLUMNS_SQL = """
    regexp_extract(filename, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS source_date,
    CASE WHEN source_date >= '0001' THEN try_cast(source_date AS DATE) END AS delivered"""

WITH_DELIVERIES = f"""
WITH RECURSIVE ledger AS (
    SELECT *, {DATE_COLUMNS_SQL}, struct_pack({", ".join(PAYLOAD_COLUMNS)}) AS payload
    FROM ledger_entries
), refresh AS (
    SELECT *, {DATE_COLUMNS_SQL}, struct_pack({", ".join(PAYLOAD_COLUMNS)}) AS payload
    FROM ledger_refresh
), payments AS (
    SELECT *, {DATE_COLUMNS_SQL} FROM payment_transactions
), refreshed AS (
    SELECT * FROM refresh
    UNION ALL
    SELECT * FROM ledger WHERE filename NOT IN (SELECT filename FROM refresh)
), dated AS (
    SELECT * FROM ledger WHERE entry_id IS NOT NULL AND delivered IS NOT NULL
), latest AS (
    SELECT * FROM ledger
    QUALIFY row_number() OVER (
        PARTITION BY entry_id ORDER BY delivered DESC NULLS LAST, filename DESC, line_no DESC) = 1
), originals AS (
    SELECT * FROM ledger WHERE entry_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entry_id ORDER BY delivered NULLS LAST, filename, line_no) = 1
), timeline AS (
    SELECT entry_id, count(*) AS appearances, min(delivered) AS first_seen,
           max(delivered) AS last_seen, max(delivered) - min(delivered) AS lag_days
    FROM ledger WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING count(*) > 1
)"""

WITH_BASELINES = """
files AS (
    SELECT *, [c.column_name FOR c IN file_columns] AS names,
           coalesce(string_split(filename, '/')[-2], '') AS folder
    FROM file_footers
), baselines AS (
    SELECT * FROM files WHERE file_columns IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY string_split(filename, '/')) = 1
)"""
