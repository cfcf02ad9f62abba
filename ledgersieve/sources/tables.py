"""Readers for a warehouse folder of ingested deliveries, stored as one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.feed import Feed
from ledgersieve.functions.paths import with_source_date
from ledgersieve.sources.footers import FOOTER_SCHEMA

LEDGER = Feed("entry_id", line="line_no")
PAYMENTS = Feed("transaction_id", tie_break=("updated_at",))

LEDGER_SCHEMA = """
    entry_id bigint, journal_id bigint, account_id bigint, branch_code string, entry_type string,
    amount decimal(18,2), currency string, status string, posted_at timestamp_ntz,
    replaces_id bigint, narrative string, tags array<string>,
    origin struct<channel: string, terminal: int>, line_no bigint, filename string"""
SCHEMAS = {
    "ledger_entries": LEDGER_SCHEMA,
    "ledger_refresh": LEDGER_SCHEMA,
    "payment_transactions": """
        transaction_id string, entry_id bigint, account_id bigint, amount decimal(18,2),
        currency string, status string, payee string, updated_at timestamp_ntz, filename string""",
    "file_footers": FOOTER_SCHEMA,
    "ledger_accounts": "account_id bigint, account_type string, opened_on date, closed_on date",
    "reviewed_pairs": """
        pair_id bigint, entry_id_a bigint, entry_id_b bigint, raised_on date,
        is_duplicate boolean""",
    "delivery_calendar": "calendar_date date, day_kind string, delivery_expected boolean",
    "quality_rules": """
        rule_id bigint, column_name string, rule_kind string, allowed array<string>,
        min_value bigint, max_value bigint""",
}


def table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a warehouse table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{warehouse}/{name}.parquet")


def ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read all delivered ledger lines and add ``source_date``."""
    return with_source_date(table(spark, warehouse, "ledger_entries"))


def refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the ledger's next incremental load: new files and same-name replacements."""
    return with_source_date(table(spark, warehouse, "ledger_refresh"))


def payments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read all delivered payment rows and add ``source_date``."""
    return with_source_date(table(spark, warehouse, "payment_transactions"))


def footers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the column metadata of every file in the landing area."""
    return table(spark, warehouse, "file_footers")


def read_ledger_footers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the column metadata of the files in the ledger feed."""
    return footers(spark, warehouse).filter("feed = 'ledger'")


def read_calendar(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the calendar: each date, its day type, and whether a ledger delivery is expected."""
    return table(spark, warehouse, "delivery_calendar")
