"""The daily job and its standalone duplicate analysis.

Findings produce warnings but never fail a run. Only unusable input does: no files or no key column.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from ledgersieve.feed import DEFAULT_KEY, FALLBACK_KEYS, Feed, resolve_key
from ledgersieve.functions.columns import to_pretty_json, column
from ledgersieve.functions.paths import SOURCE_DATE
from ledgersieve.operators import volume
from ledgersieve.operators.duplicates import NO_DATE
from ledgersieve.operators.report import analyse_duplicates, report_schema
from ledgersieve.operators.validation import MANDATORY_COLUMNS, count_mandatory_nulls
from ledgersieve.operators.versions import NullKeys, keep_latest
from ledgersieve.plans.detection import record_duplicate_findings
from ledgersieve.plans.findings import FINDINGS_SCHEMA, Findings
from ledgersieve.plans.ingest import EXPORT_NAME, IngestResult, ingest
from ledgersieve.sinks.export import export_parquet
from ledgersieve.sources.deliveries import ROW_INDEX, DeliveryFolder, outliving_damage
from ledgersieve.storage import Location, escape_glob

log = logging.getLogger(__name__)

REPORT_NAME = "duplicate_analysis.json"
FINDINGS_NAME = "findings.jsonl"
MANIFEST_NAME = "manifest.parquet"


@dataclass(frozen=True)
class Settings:
    """Job configuration for a feed.

    Attributes:
        key: The key column. If missing, the first of ``fallback_keys`` in the files is used.
        line: The source line number column, if present. It orders rows within a file and is
            excluded from the payload. Ties are broken by the row index within the file.
        tie_break: Columns that order versions delivered on the same date.
        ignored: Columns that are exported but excluded when comparing duplicates.
        remove_duplicates: Export only the latest version of each key.
        null_keys: Whether deduplication collapses null-key rows into one or keeps them all.
        mandatory: Columns to check for nulls, if present.
        low_ratio: The fraction of the median row count below which a date triggers a warning.
        schema: The read schema. Defaults to the merged schema of all files, with widened types.
        single_file: Write the export as a single part file. Only suitable for small feeds.
    """

    key: str = DEFAULT_KEY
    fallback_keys: Sequence[str] = FALLBACK_KEYS
    line: str | None = "line_no"
    tie_break: Sequence[str] = ()
    ignored: Sequence[str] = ()
    remove_duplicates: bool = False
    null_keys: NullKeys = "collapse"
    mandatory: Sequence[str] = MANDATORY_COLUMNS
    low_ratio: float = volume.LOW_RATIO
    schema: StructType | None = None
    single_file: bool = False

    def feed(self, columns: Sequence[str]) -> Feed:
        """Build a ``Feed`` by resolving these settings against the input ``columns``."""
        key = resolve_key(columns, self.key, self.fallback_keys)
        if missing_columns := sorted({*self.tie_break, *self.ignored} - set(columns)):
            raise ValueError(f"The files have no columns {missing_columns}")
        line_col = self.line if self.line in columns else None
        return Feed(key, line_col, tuple(self.tie_break), tuple(self.ignored))


@dataclass(frozen=True)
class RunResult:
    """A run's resolved key, report and findings; ``export`` reads the output files, if any."""

    key: str
    report: dict[str, Any]
    findings: Findings
    export: DataFrame | None = None

    @property
    def most_affected_date(self) -> str:
        dates = self.report["duplicates_per_date"]
        return dates[0][SOURCE_DATE] if dates else NO_DATE


def _resolve_feed(ingested: IngestResult, settings: Settings) -> tuple[DataFrame, Feed]:
    """Return the rows and feed, with a line column that is unique even if source numbers repeat."""
    df = ingested.rows
    feed = settings.feed(df.drop(ROW_INDEX).columns)
    if feed.line:
        df = df.withColumn(ROW_INDEX, struct(column(feed.line), ROW_INDEX))
        feed = replace(feed, ignored=(*feed.ignored, feed.line))
    return df, replace(feed, line=ROW_INDEX)


def _analyse(
    df: DataFrame, feed: Feed, output: Location, findings: Findings
) -> RunResult:
    [analysis] = (
        analyse_duplicates(df, feed)
        .select(to_pretty_json("report"), "date_folders")
        .collect()
    )
    (output / REPORT_NAME).write_text(analysis.report + "\n")
    report = json.loads(analysis.report)
    findings.note("total_rows", report["total_rows"])
    findings.note("date_folders", analysis.date_folders)
    date_counts = {
        row[SOURCE_DATE]: row["duplicate_rows"] for row in report["duplicates_per_date"]
    }
    record_duplicate_findings(findings, report, date_counts)
    result = RunResult(feed.key, report, findings)
    log.info("The date with most duplicates is %s.", result.most_affected_date)
    return result


def _validate(df: DataFrame, settings: Settings, findings: Findings) -> None:
    for name, null_count, status in count_mandatory_nulls(
        df, settings.mandatory
    ).collect():
        if status == "missing":
            findings.warn_each("missing_column", dict.fromkeys(settings.mandatory, 0))
        elif status == "warning":
            findings.warn_each("null_values", {name: null_count})
        else:
            findings.note("null_values", null_count, name)

    date_stats = sorted(
        volume.flag_low_volume(
            volume.count_rows_per_date(df), settings.low_ratio
        ).collect()
    )
    low_volume_counts = {
        row.source_date: row.row_count for row in date_stats if row.is_low
    }
    findings.warn_each("low_volume", low_volume_counts)
    if date_stats:
        log.info("The median date has %s rows.", date_stats[0].median_row_count)
    else:
        log.warning("There are no rows whose volume could be checked.")


@outliving_damage
def run_analysis(
    folder: DeliveryFolder, output: str, settings: Settings = Settings()
) -> RunResult:
    """Write the duplicate report for the deliveries without exporting them."""
    target = folder.safe_output(output)
    findings = Findings()
    ingested = ingest(folder, target, findings, settings.schema, numbered=True)
    df, feed = _resolve_feed(ingested, settings)
    return _analyse(df, feed, target, findings)


@outliving_damage
def run_daily(
    folder: DeliveryFolder,
    output: str,
    settings: Settings = Settings(),
    on_step: Callable[[str], None] = lambda step: log.info("Step: %s", step),
) -> RunResult:
    """Validate the deliveries, report duplicates and write a combined export.

    The report describes the raw input. The null and volume checks read the export, so they reflect
    any deduplication. Every output is fully overwritten, so an interrupted run is safe to rerun;
    the findings file stays empty until a run completes. ``on_step`` is called at the start of each
    step: ``ingest``, ``analyse``, ``export`` and ``validate``.
    """
    target = folder.safe_output(output)
    findings = Findings()

    on_step("ingest")
    ingested = ingest(folder, target, findings, settings.schema, numbered=True)
    df, feed = _resolve_feed(ingested, settings)
    (target / FINDINGS_NAME).write_text("")

    on_step("analyse")
    analysis = _analyse(df, feed, target, findings)

    on_step("export")
    if settings.remove_duplicates:
        df = keep_latest(df, feed, settings.null_keys)
    export = export_parquet(
        df.drop(ROW_INDEX), (target / EXPORT_NAME).path, settings.single_file
    )
    if settings.remove_duplicates:
        findings.note("kept_rows", export.row_count)
        findings.note("removed_rows", analysis.report["total_rows"] - export.row_count)
    findings.note("exported_rows", export.row_count)

    on_step("validate")
    _validate(export.rows, settings, findings)
    export_parquet(ingested.manifest(export.rows), (target / MANIFEST_NAME).path)
    (target / FINDINGS_NAME).write_text(findings.as_json_lines())
    if not is_complete(target):
        raise RuntimeError(f"The report or the export is missing from {output}")
    return RunResult(feed.key, analysis.report, findings, export.rows)


def is_complete(output: Location) -> bool:
    """Return whether the folder contains the report and export of a completed daily run."""
    all_exist = all(
        (output / name).exists() for name in (REPORT_NAME, EXPORT_NAME, FINDINGS_NAME)
    )
    return all_exist and (output / FINDINGS_NAME).read_text() != ""


def read_report(spark: SparkSession, output: str, key: str) -> DataFrame:
    """Read the duplicate report in ``output`` as a single nested row with keys as strings."""
    reader = spark.read.schema(report_schema(key))
    return reader.json(
        escape_glob(f"{output}/{REPORT_NAME}"), multiLine=True, mode="FAILFAST"
    )


def read_findings(spark: SparkSession, output: str) -> DataFrame:
    """Read the findings of the last completed daily run in ``output``."""
    return spark.read.schema(FINDINGS_SCHEMA).json(
        escape_glob(f"{output}/{FINDINGS_NAME}")
    )


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-file manifest of the last completed daily run in ``output``."""
    return spark.read.parquet(escape_glob(f"{output}/{MANIFEST_NAME}"))
