"""File-level inventory and duplicate detection queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import files
from ledgersieve.queries.common_sql import DATE_COLUMNS_SQL, WITH_DELIVERIES
from ledgersieve.sources.tables import LEDGER, ledger, read_ledger_footers


def file_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    """List each ledger file's date and counts, flagging misnamed, empty and unreadable files."""
    footers_df = read_ledger_footers(spark, warehouse)
    return files.file_inventory(ledger(spark, warehouse), footers_df, LEDGER.key)


FILE_INVENTORY_SQL = f"""
WITH counted AS (
    SELECT filename, count(line_no) AS row_count, count(DISTINCT entry_id) AS unique_ids,
           count(line_no) - count(entry_id) AS null_key_rows, count(file_columns) AS footers
    FROM ledger_entries FULL JOIN (FROM file_footers WHERE feed = 'ledger') USING (filename)
    GROUP BY ALL
)
SELECT filename, source_date,
       CASE WHEN source_date = '' THEN 'none' WHEN delivered IS NULL THEN 'invalid'
            ELSE 'valid' END AS date_status,
       row_count, unique_ids, null_key_rows,
       CASE WHEN row_count > 0 THEN 'loaded' WHEN footers = 0 THEN 'unreadable'
            ELSE 'empty' END AS state
FROM (SELECT *, {DATE_COLUMNS_SQL} FROM counted)
"""


def redelivered_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find files redelivered with identical content under a different name or date."""
    return files.find_redelivered_files(ledger(spark, warehouse), LEDGER)


REDELIVERED_FILES_SQL = f"""{WITH_DELIVERIES}, contents AS (
    SELECT filename, delivered, list(row_no ORDER BY row_no) AS content
    FROM (SELECT *, dense_rank() OVER (ORDER BY entry_id, payload) AS row_no FROM ledger)
    GROUP BY filename, delivered
)
SELECT filename,
       first(filename) OVER (PARTITION BY content ORDER BY delivered NULLS LAST, filename)
           AS original_filename,
       len(content) AS row_count
FROM contents QUALIFY filename <> original_filename
"""


def similar_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find file pairs whose entry ID sets have a Jaccard similarity of at least 0.8."""
    return files.find_similar_files(ledger(spark, warehouse), LEDGER.key)


SIMILAR_FILES_SQL = """
WITH members AS (
    SELECT filename, entry_id, count(*) OVER (PARTITION BY filename) AS ids
    FROM ledger_entries WHERE entry_id IS NOT NULL GROUP BY filename, entry_id
)
SELECT a.filename AS filename_a, b.filename AS filename_b, a.ids AS ids_a, b.ids AS ids_b,
       count(*) / (a.ids + b.ids - count(*)) AS similarity
FROM members a JOIN members b ON a.entry_id = b.entry_id AND a.filename < b.filename
GROUP BY a.filename, b.filename, a.ids, b.ids HAVING similarity >= 0.8
"""
