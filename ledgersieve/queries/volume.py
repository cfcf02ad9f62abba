"""Queries for daily delivery volume, completeness and latency."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.paths import FILENAME, with_source_date
from ledgersieve.operators import volume
from ledgersieve.queries.common_sql import DATE_COLUMNS_SQL, WITH_DELIVERIES
from ledgersieve.sources.tables import LEDGER, read_calendar, footers, ledger


def source_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extract the delivery date from the path of every file in the landing area."""
    return with_source_date(footers(spark, warehouse).select(FILENAME))


SOURCE_DATES_SQL = """
SELECT filename, regexp_extract(filename, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS source_date
FROM file_footers
"""


def ingest_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the ledger's rows and distinct delivery dates."""
    return volume.summarize_ingest(ledger(spark, warehouse))


INGEST_SUMMARY_SQL = f"""{WITH_DELIVERIES}
SELECT count(*) AS total_rows, count(DISTINCT source_date) AS date_folders FROM ledger
"""


def rows_per_date(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count ledger rows per delivery date, ordered by date."""
    return volume.count_rows_per_date(ledger(spark, warehouse)).orderBy("source_date")


ROWS_PER_DATE_SQL = f"""{WITH_DELIVERIES}
SELECT source_date, count(*) AS row_count FROM ledger GROUP BY ALL
"""


def low_volume_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag delivery dates with under half the median row count, which suggests missing data."""
    return volume.flag_low_volume(volume.count_rows_per_date(ledger(spark, warehouse)))


LOW_VOLUME_DATES_SQL = f"""
SELECT *, median(row_count) OVER () AS median_row_count, row_count < median_row_count / 2 AS is_low
FROM ({ROWS_PER_DATE_SQL})
"""


def missing_deliveries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find expected delivery dates that a branch missed, which row counts alone cannot detect."""
    ledger_df = ledger(spark, warehouse)
    return volume.find_missing_deliveries(
        ledger_df, read_calendar(spark, warehouse), "branch_code"
    )


MISSING_DELIVERIES_SQL = f"""{WITH_DELIVERIES}, sent AS (
    SELECT DISTINCT branch_code, delivered FROM ledger WHERE delivered IS NOT NULL
)
SELECT branch_code, calendar_date, max(delivered) AS last_delivered,
       calendar_date NOT IN (SELECT delivered FROM sent) AS whole_day_missing
FROM sent JOIN delivery_calendar ON delivered <= calendar_date
WHERE delivery_expected AND branch_code IS NOT NULL
GROUP BY branch_code, calendar_date HAVING max(delivered) < calendar_date
"""


def branch_volume_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare daily row counts to each branch's rolling median to find partial or double loads."""
    return volume.detect_volume_anomalies(ledger(spark, warehouse), "branch_code")


BRANCH_VOLUME_ANOMALIES_SQL = f"""{WITH_DELIVERIES}, daily AS (
    SELECT branch_code, delivered AS delivery_date, count(*) AS row_count
    FROM ledger WHERE delivered IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER recent >= 5 THEN median(row_count) OVER recent END
              AS recent_median,
       CASE WHEN recent_median IS NULL THEN 'unknown' WHEN row_count < recent_median / 2 THEN 'low'
            WHEN row_count > recent_median * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM daily
WINDOW recent AS (PARTITION BY branch_code ORDER BY delivery_date
                  RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def late_arrivals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize days from posting to first delivery per branch, to show when a day is complete."""
    return volume.compute_arrival_delays(
        ledger(spark, warehouse), LEDGER, "branch_code", "posted_at"
    )


ARRIVAL_DELAYS_SQL = f"""{WITH_DELIVERIES}
SELECT branch_code, count(*) AS entries, count(*) FILTER (delay < 0) AS future_entries,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay,
       max(delay) AS max_delay
FROM (SELECT branch_code, delivered - posted_at::DATE AS delay FROM originals)
WHERE delay IS NOT NULL GROUP BY branch_code
"""


def late_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count files per feed that landed over a day late, to size the lookback window for reruns."""
    return volume.compute_landing_delays(footers(spark, warehouse))


LANDING_DELAYS_SQL = f"""
SELECT feed, count(delay) AS dated_files, count(*) FILTER (delay > 1) AS late_files,
       quantile_cont(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM (SELECT feed, {DATE_COLUMNS_SQL}, modified_at::DATE - delivered AS delay FROM file_footers)
GROUP BY feed
"""
