"""Queries that compare data quality warnings between daily runs."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators.refresh import upsert_files
from ledgersieve.plans.run_history import RunHistory, compute_warnings
from ledgersieve.queries.common_sql import WITH_DELIVERIES
from ledgersieve.sources.tables import LEDGER, ledger, refresh
from ledgersieve.storage import new_scratch_path


def findings_since_last_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Classify ledger warnings as new, resolved, changed or unchanged after the refresh."""
    history = RunHistory(spark, new_scratch_path(spark, "runs"))
    df = ledger(spark, warehouse)
    history.record("before", compute_warnings(df, LEDGER.key))
    history.record(
        "after",
        compute_warnings(upsert_files(df, refresh(spark, warehouse)), LEDGER.key),
    )
    return history.changes("after")


WARNING_CHANGES_SQL = f"""{WITH_DELIVERIES}, checked AS (
    SELECT *, count(entry_id) OVER (PARTITION BY later, entry_id) AS sends
    FROM (SELECT false AS later, entry_id, source_date FROM ledger
          UNION ALL SELECT true, entry_id, source_date FROM refreshed)
), raised(later, finding, subject, value) AS (
    SELECT later, 'null_values', 'entry_id', count(*) FROM checked WHERE entry_id IS NULL
    GROUP BY later
    UNION ALL SELECT later, 'duplicates_on_date', source_date, count(*) FROM checked WHERE sends > 1
              GROUP BY later, source_date
    UNION ALL SELECT later, 'low_volume', source_date, count(*) FROM checked
              GROUP BY later, source_date
              QUALIFY count(*) < median(count(*)) OVER (PARTITION BY later) / 2
)
SELECT finding, subject, max(value) FILTER (NOT later) AS value_before,
       max(value) FILTER (later) AS value_after,
       CASE WHEN value_before IS NULL THEN 'new' WHEN value_after IS NULL THEN 'resolved'
            WHEN value_before = value_after THEN 'unchanged' ELSE 'changed' END AS change
FROM raised GROUP BY finding, subject
"""
