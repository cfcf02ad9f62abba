"""Duplicate detection as a pipeline step. Reports duplicates without removing them by default."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgersieve.feed import Feed
from ledgersieve.operators.removal import handle_duplicates
from ledgersieve.plans.findings import Findings

log = logging.getLogger(__name__)


class DetectionResult(NamedTuple):
    """The rows to pass downstream and the findings for the input rows."""

    rows: DataFrame
    findings: Findings


def record_duplicate_findings(
    findings: Findings, summary: Mapping[str, float], date_counts: Mapping[str, int]
) -> None:
    """Add the duplicate counts to ``findings``, with a warning for each date with duplicates."""
    findings.note("unique_ids", summary["unique_ids"])
    findings.note("duplicate_rows", summary["duplicate_rows"])
    log.info("Duplicates make up %.2f%% of the rows.", summary["duplicate_rate_pct"])
    findings.warn_each("duplicates_on_date", date_counts)
    if not date_counts:
        log.info("No key was delivered more than once.")


def run_duplicate_detection(
    df: DataFrame, feed: Feed, deduplicate: bool = False
) -> DetectionResult:
    """Count and log the duplicates in ``df``, overall and per date in descending count order."""
    result = handle_duplicates(df, feed, deduplicate)
    findings = Findings()
    date_counts = sorted(result.per_date.collect(), key=lambda row: (-row[1], row[0]))
    record_duplicate_findings(
        findings, result.summary.first().asDict(), dict(date_counts)
    )
    return DetectionResult(result.working, findings)
