"""Validate the files in a delivery folder and read or export them as a single table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from ledgersieve.functions.paths import FILENAME
from ledgersieve.operators.files import flag_rows_by_file
from ledgersieve.operators.schemas import schema_drift
from ledgersieve.plans.findings import Findings
from ledgersieve.sinks.export import export_parquet
from ledgersieve.sources.combined import combine
from ledgersieve.sources.deliveries import DeliveryFolder, outliving_damage
from ledgersieve.sources.footers import LOADED, read_footers
from ledgersieve.storage import Location, materialize

log = logging.getLogger(__name__)

EXPORT_NAME = "combined.parquet"
SCHEMA_CHECK_NAME = "schema_check.parquet"


class IngestResult(NamedTuple):
    """The ingested rows and metadata about their source files."""

    rows: DataFrame
    schema_check: DataFrame
    footers: DataFrame
    files_checked: int
    shared_columns: list[str]

    def manifest(self, export_df: DataFrame) -> DataFrame:
        """Return each file's state, footer row count and row count in ``export_df``."""
        return self.footers.join(
            export_df.groupBy(FILENAME).count(), FILENAME, "left"
        ).select(
            col(FILENAME).alias("path"),
            "state",
            "footer_rows",
            zeroifnull("count").alias("exported_rows"),
            lit(self.files_checked).cast("long").alias("files_checked"),
            lit(",".join(self.shared_columns)).alias("shared_columns"),
        )


def _report_schema_mismatches(readable_layouts: list[Row], findings: Findings) -> None:
    """Warn once per layout that differs from the first file's; the schema check lists the files."""

    def get_folder_name(layout: Row) -> str:
        return ["", *layout.first_path][-2]

    reference = readable_layouts[0]
    mismatches = [
        layout for layout in readable_layouts if layout.names != reference.names
    ]
    for layout in mismatches:
        log.warning(
            "Folder %r has the columns %s, as %s files do, where folder %r has %s.",
            get_folder_name(layout),
            layout.names,
            layout.files,
            get_folder_name(reference),
            reference.names,
        )
    findings.warn("mismatching_files", sum(layout.files for layout in mismatches))
    if not mismatches:
        log.info("Every readable file has the columns of the first.")


def ingest(
    folder: DeliveryFolder,
    output: Location,
    findings: Findings,
    schema: StructType | None = None,
    numbered: bool = False,
) -> IngestResult:
    """Check each file for schema drift against the first, then read all files as one table."""
    footers_df = materialize(read_footers(folder, feed="").hint("rebalance"), "footers")
    combined = combine(folder, footers_df, schema, numbered)
    schema_check = export_parquet(
        schema_drift(footers_df).drop("feed"), (output / SCHEMA_CHECK_NAME).path
    )

    readable_layouts = [layout for layout in combined.layouts if layout.state == LOADED]
    num_files = sum(layout.files for layout in combined.layouts)
    shared_cols = sorted(
        set.intersection(*(set(layout.names) for layout in readable_layouts))
    )
    log.info(
        "%s files were checked. All readable ones have the columns %s.",
        num_files,
        shared_cols,
    )
    _report_schema_mismatches(readable_layouts, findings)
    findings.warn("unreadable_files", combined.unreadable)
    findings.warn("unfinished_files", combined.unfinished)
    findings.warn_each("dropped_column", combined.dropped)
    findings.warn_each("renamed_column", combined.renamed)
    findings.warn_each("converted_column", combined.converted)
    for name, data_type in combined.retyped.items():
        findings.note("retyped_column", 1, f"{name} as {data_type}")
    findings.warn_each("changed_values", combined.changed)
    return IngestResult(
        combined.rows, schema_check.rows, footers_df, num_files, shared_cols
    )


@outliving_damage
def run_combine(
    folder: DeliveryFolder, output: str, schema: StructType | None = None
) -> tuple[DataFrame, Findings]:
    """Export files with schema drift in one schema, adding each file's ``names_match`` to its rows.

    Returns a DataFrame over the written export, and the findings.
    """
    target = folder.safe_output(output)
    findings = Findings()
    ingested = ingest(folder, target, findings, schema)
    flagged_df = flag_rows_by_file(
        ingested.rows, ingested.schema_check.filter("NOT names_match"), "_odd"
    )
    flagged_df = flagged_df.withColumn("names_match", ~col("_odd")).drop("_odd")
    export = export_parquet(flagged_df, (target / EXPORT_NAME).path)
    findings.note("exported_rows", export.row_count)
    return export.rows, findings
