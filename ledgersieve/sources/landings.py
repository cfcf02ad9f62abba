"""A persistent log of file arrivals (landings) in a watched folder, and streams over that log.

Spark's file stream skips hidden files, fails permanently on a corrupt file, and processes each path
only once. To avoid this, a batch job lists and validates the files and appends new or modified ones
to a log, which serves as the streaming source.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    isnull,
    lit,
    lower,
    max_by,
    nullifzero,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgersieve.functions.paths import FILENAME
from ledgersieve.functions.types import is_lossless_cast
from ledgersieve.operators.versions import first_per_group
from ledgersieve.sinks.batch_folders import BATCH, BatchFolders
from ledgersieve.sources import footers
from ledgersieve.sources.combined import ColumnVariant
from ledgersieve.sources.deliveries import DeliveryFolder
from ledgersieve.sources.parquet_files import can_cast, read_files
from ledgersieve.storage import temporary_folder, write_with_metric

log = logging.getLogger(__name__)

FILE_VERSION = "file_version"
INCOMPATIBLE = "unfit"
LOG_SCHEMA = f"""filename string, size bigint, modified_ns bigint, feed string,
    modified_at timestamp_ntz, state string, {footers.INSPECTION_SCHEMA}, is_new boolean,
    {FILE_VERSION} bigint"""


class LandingLog:
    """A log at ``path`` of every new file and every size or mtime change under ``folder``.

    Files that are corrupt or have a column type incompatible with ``schema`` are reported and
    skipped. Valid landings get an incrementing ``file_version`` per file. Each micro-batch contains
    at most ``files_per_batch`` landings.

    An unreadable micro-batch blocks a stream permanently, so when a ``schema`` is given for reading
    rows, each file's pages are validated before it is logged.
    """

    def __init__(
        self,
        folder: DeliveryFolder,
        path: str,
        schema: StructType | None = None,
        files_per_batch: int | None = None,
    ):
        self._folder = replace(folder, check_pages=True) if schema else folder
        self._log = BatchFolders(folder.safe_output(path))
        self._schema = (schema or StructType()).toNullable()
        self._files_per_batch = files_per_batch

    def history(self) -> DataFrame:
        """Return all landings with their ``state`` and the batch number they were logged in."""
        return self._log.read(StructType.fromDDL(LOG_SCHEMA))

    def _unfit(self, variants: list[ColumnVariant]) -> list[ColumnVariant]:
        target_types = {field.name.lower(): field.dataType for field in self._schema}
        return [
            variant
            for variant in variants
            if (dtype := target_types.get(variant.key)) is not None
            and not (
                is_lossless_cast(dtype, variant.stored)
                and can_cast(variant.stored, dtype)
            )
        ]

    def scan(self) -> int:
        """Log new or modified files and return their count. Unchanged files are not opened."""
        file_stat = struct("size", "modified_ns")
        known_df = (
            self.history()
            .groupBy(FILENAME)
            .agg(
                max_by(file_stat, BATCH).alias("stamp"),
                F.max(FILE_VERSION).alias("versions"),
            )
        )
        files_df = footers.list_files(self._folder).join(known_df, FILENAME, "left")
        changed_df = footers.inspect_footers(
            self._folder, files_df.filter(~file_stat.eqNullSafe(col("stamp")))
        )
        with temporary_folder(self._folder.spark, "landings") as temp_dir:
            scan_metrics = struct(F.count("*"), collect_set("readings"))
            changed_df, (count, layouts) = write_with_metric(
                changed_df, temp_dir, scan_metrics
            )
            if not count:
                return 0
            incompatible_variants = self._unfit(
                list(
                    {ColumnVariant(*column) for layout in layouts for column in layout}
                )
            )
            is_incompatible = coalesce(
                *(variant.place() for variant in incompatible_variants), lit(None)
            ).isNotNull()
            is_loaded = col("state") == footers.LOADED
            entries_df = (
                changed_df.withColumn(
                    "state", when(is_incompatible, INCOMPATIBLE).otherwise(col("state"))
                )
                .withColumn(FILE_VERSION, when(is_loaded, zeroifnull("versions") + 1))
                .withColumn("is_new", isnull("stamp"))
                .select(StructType.fromDDL(LOG_SCHEMA).names)
            )
            rejected_file = when(~is_loaded, col(FILENAME))
            replaced_count = count_if(col(FILE_VERSION) > 1)
            metrics = {
                "aside": F.count(rejected_file),
                "example": F.min(rejected_file),
                "replaced": replaced_count,
            }
            metadata = self._log.append(
                entries_df.hint("rebalance"), {}, metrics, self._files_per_batch
            )
        log.info(
            "%s files have landed, %s of them over an earlier one.",
            count,
            metadata["replaced"],
        )
        if metadata["aside"]:
            log.warning(
                "%s files are set aside, such as %s.",
                metadata["aside"],
                metadata["example"],
            )
        return count

    def follow(self, query: StreamingQuery, interval: str) -> None:
        """Poll for files every ``interval`` (e.g. ``"5 minutes"``) until ``query`` terminates."""
        streaming = self._folder.spark.sparkContext._jvm.org.apache.spark.sql.streaming
        seconds = max(streaming.Trigger.ProcessingTime(interval).intervalMs() / 1000, 1)
        while not query.awaitTermination(seconds):
            self.scan()

    def stream(self) -> DataFrame:
        """Stream landings with their file columns and ``is_new``, set for first-seen filenames."""
        self._log.location.make_folder()
        log_folder = DeliveryFolder(self._folder.spark, self._log.location.path)
        return log_folder.raw_stream(
            StructType.fromDDL(LOG_SCHEMA), self._files_per_batch and 1
        )

    def latest_editions(self, landings_df: DataFrame) -> DataFrame:
        """Return the latest readable version of each file in a batch, with its ``source_date``."""
        readable_df = landings_df.filter(col(FILE_VERSION) > 0)
        latest_df = first_per_group(readable_df, [FILENAME], [desc(FILE_VERSION)])
        return self._folder.with_provenance(
            latest_df, {}, col(FILENAME), latest_df.columns[1:]
        )

    def rows(self, landings_df: DataFrame) -> DataFrame:
        """Read the rows of batch or streaming landings, with provenance and ``file_version``."""
        names = transform("readings.name", lambda name: lower(name))
        column_indices = [
            nullifzero(array_position(names, n.lower())) - 1 for n in self._schema.names
        ]
        files_df = landings_df.filter(col(FILE_VERSION) > 0).withColumn(
            "places", array(*column_indices)
        )
        types = [field.dataType for field in self._schema]
        df = read_files(self._folder, files_df, types, [FILE_VERSION])
        columns = {name: col(f"c{i}") for i, name in enumerate(self._schema.names)}
        projected_df = self._folder.with_provenance(
            df, columns, col(FILENAME), [FILE_VERSION]
        )
        return projected_df.selectExpr(f"* EXCEPT ({FILE_VERSION})", FILE_VERSION)

    def new_rows(self) -> DataFrame:
        """Stream the rows of each file's first readable version."""
        return self.rows(self.stream().filter(col(FILE_VERSION) == 1)).drop(
            FILE_VERSION
        )
