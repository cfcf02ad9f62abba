"""Export rows that pass the key, date and schema checks, and quarantine the rest."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersieve.operators.validation import with_failure_reasons
from ledgersieve.sinks.export import ExportResult, export_parquet

log = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """The clean and quarantine exports; every input row is in exactly one of them."""

    clean: ExportResult
    quarantine: ExportResult


def run_quarantine(
    df: DataFrame, schema_check_df: DataFrame, key: str, output: str
) -> QuarantineResult:
    """Write ``clean.parquet``, and ``quarantine.parquet`` with whole rows and their ``reasons``."""
    validated_df = with_failure_reasons(df, key, schema_check_df)
    is_valid = col("reasons") == ""
    clean = export_parquet(
        validated_df.filter(is_valid).drop("reasons"), f"{output}/clean.parquet"
    )
    quarantine = export_parquet(
        validated_df.filter(~is_valid), f"{output}/quarantine.parquet"
    )
    log.info(
        "%s rows are clean and %s are in quarantine.",
        clean.row_count,
        quarantine.row_count,
    )
    return QuarantineResult(clean, quarantine)
