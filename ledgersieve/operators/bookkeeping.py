"""Ledger-specific checks on accounts, amounts, currencies and posting times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, pmod, shiftright, struct, when

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column, quote_identifier
from ledgersieve.operators.skew import (
    FOLLOWED,
    PREVIOUS,
    lag_within_block,
    skew_aware_left_join,
)
from ledgersieve.operators.versions import get_latest_rows

MICROS_PER_SECOND = 1_000_000
SAME_INSTANT_BLOCK_BITS = 12
WINDOWS_PER_PERIOD = 36


def epoch_micros(timestamp_col: str) -> Column:
    """Return epoch microseconds in the sender's local time, regardless of the session time zone."""
    elapsed = f"{quote_identifier(timestamp_col)} - TIMESTAMP_NTZ '1970-01-01'"
    return expr(f"({elapsed}) div INTERVAL '0.000001' SECOND")


def find_double_postings(
    entries: DataFrame, feed: Feed, within_seconds: int = 600
) -> DataFrame:
    """Find entries that repeat a recent posting's account, amount and currency.

    Each entry's latest version is compared only with its predecessor, ordered by time and numeric
    key. The lag is computed per timestamp, then per multi-hour period, then across periods, to
    avoid skew from high-volume accounts or batches that share a timestamp.
    """
    match_cols = ["account_id", "amount", "currency"]
    entry, previous = col("_entry"), col(PREVIOUS)
    window_micros = within_seconds * MICROS_PER_SECOND
    period_micros = max(window_micros, MICROS_PER_SECOND) * WINDOWS_PER_PERIOD
    period_offset = pmod(entry["time"], period_micros)
    gap_micros = entry["time"] - previous["time"]
    at_period_start = previous.isNull() & (period_offset < window_micros)
    at_period_end = ~col(FOLLOWED) & (period_offset >= period_micros - window_micros)

    def add_lag(df: DataFrame, *block_cols: Column) -> DataFrame:
        return lag_within_block(df, [*match_cols, *block_cols], [entry], entry)

    sortable_entry = struct(
        epoch_micros("posted_at").alias("time"),
        column(feed.key).alias("key"),
        "narrative",
    )
    postings = (
        get_latest_rows(entries, feed)
        .dropna(subset=[*match_cols, "posted_at"])
        .select(*match_cols, sortable_entry.alias("_entry"))
    )
    by_timestamp = add_lag(
        postings, entry["time"], shiftright(entry["key"], SAME_INSTANT_BLOCK_BITS)
    )
    by_period = add_lag(by_timestamp, entry["time"] - period_offset)
    return (
        add_lag(
            by_period.filter(
                (gap_micros <= window_micros) | at_period_start | at_period_end
            )
        )
        .filter(gap_micros <= window_micros)
        .select(
            entry["key"].alias(feed.key),
            previous["key"].alias(f"previous_{feed.key}"),
            "account_id",
            "amount",
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
            entry["narrative"]
            .eqNullSafe(previous["narrative"])
            .alias("same_narrative"),
        )
    )


def reconcile_payments(
    payments: DataFrame, entries: DataFrame, feed: Feed
) -> DataFrame:
    """Reconcile each distinct payment against the latest version of its ledger entry.

    Both sides are deduplicated before the join to prevent fan-out.
    """
    payment_cols = ["transaction_id", column(feed.key), "amount", "currency"]
    distinct_payments = payments.groupBy(*payment_cols).agg(
        count("*").alias("payment_rows")
    )
    latest_entries = get_latest_rows(entries, feed).select(
        column(feed.key), struct("amount", "currency").alias("_booked")
    )
    amount = col("_booked.amount")
    currency = col("_booked.currency")
    outcome = (
        when(column(feed.key).isNull(), "unbooked")
        .when(col("_booked").isNull(), "missing_entry")
        .when((col("amount") == amount) & (col("currency") == currency), "matched")
        .otherwise("differs")
    )
    return skew_aware_left_join(
        distinct_payments, latest_entries, feed.key, payment_cols, weighed_on=payments
    ).select(
        *payment_cols,
        "payment_rows",
        amount.alias("ledger_amount"),
        currency.alias("ledger_currency"),
        outcome.alias("outcome"),
    )


def find_account_violations(
    entries: DataFrame, accounts: DataFrame, feed: Feed
) -> DataFrame:
    """Find rows whose account is null, unknown, not yet open or already closed at posting time."""
    account_dates = accounts.select(
        "account_id", struct("opened_on", "closed_on").alias("_account")
    )
    posting_date = col("posted_at").cast("date")
    violation = (
        when(col("account_id").isNull(), "no_account")
        .when(col("_account").isNull(), "unknown_account")
        .when(posting_date < col("_account.opened_on"), "before_opening")
        .when(posting_date > col("_account.closed_on"), "after_closing")
    )
    return (
        skew_aware_left_join(
            entries, account_dates, "account_id", [*feed.locator, column(feed.key)]
        )
        .select(
            *feed.locator, column(feed.key), "account_id", violation.alias("problem")
        )
        .filter(col("problem").isNotNull())
    )
