"""Reconcile an existing export against the current contents of the delivery folder."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.types import StructType

from ledgersieve.functions.types import conform_to_schema, widened
from ledgersieve.operators.refresh import verify_export
from ledgersieve.plans.ingest import EXPORT_NAME
from ledgersieve.sources.combined import combine
from ledgersieve.sources.deliveries import DeliveryFolder, outliving_damage
from ledgersieve.sources.footers import read_footers
from ledgersieve.storage import escape_glob, temporary_folder, write_new

log = logging.getLogger(__name__)


class VerificationResult(NamedTuple):
    """Dates that differ from the source, and per-column counts of values changed by lossy casts."""

    outdated: list[Row]
    changed_values: dict[str, int]

    @property
    def is_exact(self) -> bool:
        return not (self.outdated or self.changed_values)


@outliving_damage
def run_verification(
    folder: DeliveryFolder, output: str, schema: StructType | None = None
) -> VerificationResult:
    """Log and return the differences between a non-deduplicated export and its source files."""
    export_dir = folder.safe_output(output) / EXPORT_NAME
    if not export_dir.exists():
        raise FileNotFoundError(f"There is no export in {output}")
    export_df = folder.spark.read.parquet(escape_glob(export_dir.path))
    with temporary_folder(folder.spark, "footers") as temp_dir:
        source = combine(folder, write_new(read_footers(folder), temp_dir), schema)
        merged_schema = widened(source.rows.schema, export_df.schema)
        diff_df = verify_export(
            conform_to_schema(source.rows, merged_schema),
            conform_to_schema(export_df, merged_schema),
        )
        outdated = sorted(diff_df.filter("NOT up_to_date").collect())
    for row in outdated:
        log.warning(
            "For %r the export lacks %s rows and holds %s stale ones.",
            row.source_date,
            row.missing_rows,
            row.stale_rows,
        )
    if source.changed:
        log.warning(
            "The export's types alter these values per column: %s", dict(source.changed)
        )
    if source.unreadable:
        log.warning(
            "%s files are unreadable, and could not be compared.", source.unreadable
        )
    result = VerificationResult(outdated, source.changed)
    if result.is_exact:
        log.info("The export holds exactly the rows of all readable files.")
    return result
