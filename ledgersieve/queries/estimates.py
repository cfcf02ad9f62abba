"""Approximate queries backed by sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersieve.operators import sketches
from ledgersieve.sinks.export import export_parquet
from ledgersieve.sources.tables import LEDGER, PAYMENTS, ledger, payments, refresh
from ledgersieve.storage import new_scratch_path


def approx_unique_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store a sketch per delivery date and estimate daily and cumulative distinct ID counts."""
    sketches_df = sketches.key_sketches(ledger(spark, warehouse), LEDGER.key)
    stored_df = export_parquet(
        sketches_df, new_scratch_path(spark, "key_sketches")
    ).rows
    return sketches.estimate_unique_ids(stored_df)


def approx_heavy_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find heavy hitters, such as stuck or placeholder IDs, with at least 0.1% of a feed's rows."""

    def find_heavy_hitters(feed: str, df: DataFrame, key: str) -> DataFrame:
        return sketches.find_heavy_hitter_keys(df, key).select(
            lit(feed).alias("feed"), "*"
        )

    ledger_keys_df = find_heavy_hitters("ledger", ledger(spark, warehouse), LEDGER.key)
    return ledger_keys_df.union(
        find_heavy_hitters("payments", payments(spark, warehouse), PAYMENTS.key)
    )


def approx_resend_screen(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store a Bloom filter of known IDs and use it to flag possible resends in the refresh."""
    bloom_filter_df = sketches.key_filter(ledger(spark, warehouse), LEDGER.key)
    stored_df = export_parquet(
        bloom_filter_df, new_scratch_path(spark, "key_filter")
    ).rows
    flagged_df = sketches.flag_maybe_seen_keys(
        refresh(spark, warehouse), LEDGER, stored_df
    )
    return flagged_df.select("filename", "line_no", "entry_id", "maybe_seen")


def approx_amount_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate amount quantiles per delivery date and currency to detect incorrect units."""
    return sketches.estimate_amount_quantiles(
        ledger(spark, warehouse), "amount", ["source_date", "currency"]
    )
