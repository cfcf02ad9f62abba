"""Queries backed by models trained on historical deliveries. Holdout metrics are logged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.models.duplicate_pairs import score_pairs
from ledgersieve.models.resend_risk import score_resend_risk
from ledgersieve.models.unusual_files import score_files
from ledgersieve.models.volume_forecast import forecast_volume
from ledgersieve.sources.tables import (
    LEDGER,
    read_calendar,
    ledger,
    read_ledger_footers,
    table,
)

# By default, models train on data before this date and score data on or after it.
CUTOFF = date(2025, 3, 1)


def duplicate_pair_model(
    spark: SparkSession, warehouse: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each candidate pair in the review queue is a double posting."""
    pairs_df = table(spark, warehouse, "reviewed_pairs")
    return score_pairs(pairs_df, ledger(spark, warehouse), LEDGER, cutoff).rows


def resend_risk_model(
    spark: SparkSession, warehouse: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each new entry is resent with changes within two weeks."""
    return score_resend_risk(ledger(spark, warehouse), LEDGER, cutoff).rows


def volume_forecast(
    spark: SparkSession, warehouse: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compare forecast and actual daily volume per branch, accounting for weekdays and holidays."""
    ledger_df = ledger(spark, warehouse)
    return forecast_volume(
        ledger_df, read_calendar(spark, warehouse), "branch_code", cutoff
    )


def unusual_file_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank ledger files by anomaly score based on size, nulls, duplicates and value distribution."""
    categorical_columns = ["entry_type", "currency", "status", "origin.channel"]
    footers_df = read_ledger_footers(spark, warehouse)
    return score_files(
        ledger(spark, warehouse), footers_df, LEDGER, "amount", categorical_columns
    )
