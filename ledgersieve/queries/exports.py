"""Queries that export the ledger and incrementally update the exports as new batches arrive.

Output is written to a new directory under ``spark.checkpoint.dir`` on each call. To maintain
persistent tables, call the underlying classes and functions with your own paths.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersieve.functions.paths import SOURCE_DATE
from ledgersieve.operators.refresh import (
    upsert_files,
    control_totals,
    file_changes,
    verify_export,
)
from ledgersieve.plans.incremental import KeyCounts, replace_files
from ledgersieve.plans.latest_table import LatestTable
from ledgersieve.queries.common_sql import LEDGER_COLUMNS, WITH_DELIVERIES
from ledgersieve.sinks.dated_table import DatePartitionedTable
from ledgersieve.sinks.export import export_parquet
from ledgersieve.sources.tables import LEDGER, ledger, refresh
from ledgersieve.storage import new_scratch_path

RETRACTED_ON = date(2025, 3, 25)


def parquet_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the full ledger as Snappy-compressed Parquet and read it back."""
    return export_parquet(
        ledger(spark, warehouse), new_scratch_path(spark, "export")
    ).rows


def export_verification(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the ledger and reconcile the export against the refreshed ledger by date."""
    refreshed_df = upsert_files(ledger(spark, warehouse), refresh(spark, warehouse))
    return verify_export(refreshed_df, parquet_export(spark, warehouse))


EXPORT_VERIFICATION_SQL = f"""{WITH_DELIVERIES}
SELECT coalesce(i.source_date, e.source_date) AS source_date, count(i.filename) AS input_rows,
       count(e.filename) AS export_rows, count(*) - count(e.filename) AS missing_rows,
       count(*) - count(i.filename) AS stale_rows, missing_rows + stale_rows = 0 AS up_to_date
FROM refreshed i FULL JOIN ledger e
  ON i.filename = e.filename AND i.line_no = e.line_no
 AND i.entry_id IS NOT DISTINCT FROM e.entry_id AND i.payload IS NOT DISTINCT FROM e.payload
GROUP BY 1
"""


def export_replace_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the ledger partitioned by date, then overwrite only partitions the refresh affects."""
    export_table = DatePartitionedTable(spark, new_scratch_path(spark, "dated_export"))
    export_table.create(ledger(spark, warehouse))
    rewritten_dates = replace_files(export_table, refresh(spark, warehouse))
    return export_table.read().withColumn(
        "rewritten", col(SOURCE_DATE).isin(rewritten_dates)
    )


REFRESHED_EXPORT_SQL = f"""{WITH_DELIVERIES}
SELECT {LEDGER_COLUMNS}, source_date, source_date IN (SELECT source_date FROM refresh) AS rewritten
FROM refreshed
"""


def ledger_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store each entry's latest row, upsert the refresh and return rows with their merge action."""
    latest_table = LatestTable(spark, new_scratch_path(spark, "latest_entries"), LEDGER)
    latest_table.merge(ledger(spark, warehouse), "history")
    latest_table.merge(refresh(spark, warehouse), "refresh")
    return latest_table.read_with_actions("refresh").drop(SOURCE_DATE)


MERGED_LEDGER_SQL = f"""{WITH_DELIVERIES}, candidates AS (
    SELECT *, false AS dropped FROM latest UNION ALL SELECT *, true FROM refresh
)
SELECT {LEDGER_COLUMNS},
       CASE WHEN NOT dropped THEN 'kept'
            WHEN bool_and(dropped) OVER (PARTITION BY entry_id) THEN 'inserted'
            ELSE 'replaced' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY entry_id
    ORDER BY delivered DESC NULLS LAST, filename DESC, dropped DESC, line_no DESC) = 1
"""


def delivery_retraction(
    spark: SparkSession, warehouse: str, delivered_on: date = RETRACTED_ON
) -> DataFrame:
    """Store each entry's latest row, retract one delivery and flag the restored rows."""
    latest_table = LatestTable(spark, new_scratch_path(spark, "latest_entries"), LEDGER)
    latest_table.merge(ledger(spark, warehouse), "history")
    latest_table.retract(delivered_on)
    return latest_table.read_with_restored().drop(SOURCE_DATE)


RETRACTED_LEDGER_SQL = f"""{WITH_DELIVERIES}, withdrawn AS (
    SELECT entry_id AS id, true AS hit FROM latest WHERE delivered = DATE '{RETRACTED_ON}'
)
SELECT {LEDGER_COLUMNS}, hit IS NOT NULL AS restored
FROM ledger LEFT JOIN withdrawn ON entry_id IS NOT DISTINCT FROM id
WHERE delivered IS DISTINCT FROM DATE '{RETRACTED_ON}'
QUALIFY row_number() OVER (
    PARTITION BY entry_id ORDER BY delivered DESC NULLS LAST, filename DESC, line_no DESC) = 1
"""


def duplicate_stats_incremental(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare ID frequencies before and after the refresh by updating key counts incrementally."""
    key_counts = KeyCounts(spark, new_scratch_path(spark, "key_counts"), LEDGER.key)
    key_counts.create(ledger(spark, warehouse))
    return key_counts.update(refresh(spark, warehouse), "refresh")


APPEARANCES_CHANGE_SQL = f"""{WITH_DELIVERIES}
SELECT appearances, count(*) FILTER (earlier) AS ids_before,
       count(*) FILTER (NOT earlier) AS ids_after
FROM (SELECT count(*) AS appearances, true AS earlier FROM ledger GROUP BY entry_id
      UNION ALL SELECT count(*), false FROM refreshed GROUP BY entry_id)
GROUP BY appearances
"""


def refresh_file_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Preview how many entries each refresh file would add, withdraw or correct."""
    return file_changes(ledger(spark, warehouse), refresh(spark, warehouse), LEDGER)


FILE_CHANGES_SQL = f"""{WITH_DELIVERIES}, editions AS (
    SELECT filename, entry_id, list(payload ORDER BY payload) FILTER (NOT fresh) AS earlier,
           list(payload ORDER BY payload) FILTER (fresh) AS later
    FROM (SELECT *, false AS fresh FROM ledger SEMI JOIN refresh USING (filename)
          UNION ALL SELECT *, true FROM refresh)
    GROUP BY filename, entry_id
)
SELECT filename, coalesce(sum(len(earlier)), 0)::BIGINT AS rows_before,
       sum(len(later))::BIGINT AS rows_after,
       count(entry_id) FILTER (earlier IS NULL) AS added_ids,
       count(entry_id) FILTER (later IS NULL) AS withdrawn_ids,
       count(entry_id) FILTER (earlier IS DISTINCT FROM later) - added_ids - withdrawn_ids
           AS corrected_ids,
       count(entry_id) FILTER (earlier IS NOT DISTINCT FROM later) AS unchanged_ids
FROM editions GROUP BY filename
"""


def refreshed_control_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the per-date control totals that any export must match after the refresh."""
    refreshed_df = upsert_files(ledger(spark, warehouse), refresh(spark, warehouse))
    return control_totals(refreshed_df, LEDGER.key, "amount")


REFRESHED_CONTROL_TOTALS_SQL = f"""{WITH_DELIVERIES}
SELECT source_date, count(DISTINCT filename) AS file_count, count(*) AS row_count,
       count(DISTINCT entry_id) AS unique_ids, coalesce(sum(amount), 0) AS amount_total
FROM refreshed GROUP BY source_date
"""
