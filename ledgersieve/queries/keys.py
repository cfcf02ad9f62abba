"""Queries for duplicate and missing records that exact key matching cannot detect."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import keys, links
from ledgersieve.queries.common_sql import WITH_DELIVERIES
from ledgersieve.sources.tables import LEDGER, PAYMENTS, ledger, payments


def key_spelling_collisions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find distinct transaction IDs that normalize to the same key."""
    return keys.find_normalization_collisions(payments(spark, warehouse), PAYMENTS.key)


def null_key_recovery(spark: SparkSession, warehouse: str) -> DataFrame:
    """Match null-key rows to known entries by payload and flag those deduplication would lose."""
    return keys.recover_null_keys(ledger(spark, warehouse), LEDGER)


NULL_KEY_RECOVERY_SQL = f"""{WITH_DELIVERIES}
SELECT n.filename, n.line_no, count(DISTINCT k.entry_id) AS candidate_ids,
       CASE WHEN candidate_ids = 1 THEN min(k.entry_id) END AS recovered_id,
       CASE candidate_ids WHEN 0 THEN 'unmatched' WHEN 1 THEN 'recovered'
            ELSE 'ambiguous' END AS outcome
FROM ledger n JOIN ledger k ON n.payload IS NOT DISTINCT FROM k.payload
WHERE n.entry_id IS NULL GROUP BY n.filename, n.line_no
"""


def entry_id_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find ranges of missing entry IDs to request from the upstream source."""
    return keys.find_key_gaps(ledger(spark, warehouse), LEDGER.key)


ENTRY_ID_GAPS_SQL = """
SELECT lag(entry_id) OVER (ORDER BY entry_id) + 1 AS gap_start, try(entry_id - 1) AS gap_end,
       try_cast(gap_end::HUGEINT - gap_start + 1 AS BIGINT) AS missing_ids
FROM (SELECT DISTINCT entry_id FROM ledger_entries WHERE entry_id IS NOT NULL)
QUALIFY gap_start <= gap_end
"""


def replacement_chains(spark: SparkSession, warehouse: str) -> DataFrame:
    """Resolve each correcting entry to the root of its replacement chain, at any depth."""
    return links.resolve_replacement_chains(
        ledger(spark, warehouse), LEDGER, "replaces_id"
    )


REPLACEMENT_CHAINS_SQL = f"""{WITH_DELIVERIES}, links AS (
    SELECT entry_id, replaces_id FROM latest WHERE entry_id IS NOT NULL AND replaces_id IS NOT NULL
), traced(entry_id, root_id, depth) AS (
    SELECT entry_id, replaces_id, 1::BIGINT FROM links
    WHERE replaces_id NOT IN (SELECT entry_id FROM links)
    UNION ALL
    SELECT l.entry_id, t.root_id, t.depth + 1
    FROM traced t JOIN links l ON l.replaces_id = t.entry_id
)
SELECT entry_id, root_id, depth,
       CASE WHEN root_id IS NULL THEN 'cycle'
            WHEN root_id IN (SELECT entry_id FROM ledger) THEN 'resolved'
            ELSE 'missing' END AS outcome
FROM links LEFT JOIN traced USING (entry_id)
"""


def linked_key_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group payments linked by transaction ID or entry ID across retries and rebookings."""
    return links.group_linked_keys(payments(spark, warehouse), PAYMENTS.key, LEDGER.key)
