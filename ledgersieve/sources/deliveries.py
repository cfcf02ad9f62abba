"""Read a folder tree of delivered Parquet files and derive provenance columns from their paths."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, wraps
from typing import TypeVar
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, instr, lit, substr
from pyspark.sql.types import StructType

from ledgersieve.functions.columns import column
from ledgersieve.functions.paths import (
    DATE_PATTERN,
    FILENAME,
    SOURCE_DATE,
    decode_uri,
    source_date,
)
from ledgersieve.storage import Location, escape_glob

log = logging.getLogger(__name__)

ROW_INDEX = "_row_index"
PARQUET_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
# Spark's error class for a task that fails to read a file.
READ_FAILURE = "FAILED_READ_FILE"

Result = TypeVar("Result")


@dataclass(frozen=True)
class DeliveryFolder:
    """A source of all ``*.parquet`` files found recursively under ``root``.

    Each row gets ``filename`` (the decoded file path relative to the root) and ``source_date``.
    Use ``sources.combined`` for batch reads and ``sources.landings`` for streaming reads.

    Attributes:
        date_pattern: Regex whose first group captures a path's delivery date as ``YYYY-MM-DD``.
        date_in_root: Whether to also search the root path for a date, which then takes precedence.
        rename: New names for source columns, such as one that collides with ``filename``.
        check_pages: Whether every page must decode for a file to count as readable, which costs an
            extra pass over the data. Otherwise only the footer is validated.
    """

    spark: SparkSession
    root: str
    date_pattern: str = DATE_PATTERN
    date_in_root: bool = True
    rename: Mapping[str, str] = field(default_factory=dict)
    check_pages: bool = False

    @property
    def location(self) -> Location:
        return Location(self.spark, self.root)

    def safe_output(self, path: str) -> Location:
        """Return ``path`` as an output location, raising if it overlaps the input folder."""
        output = Location(self.spark, path)
        if output.overlaps(self.location):
            raise ValueError(f"The output folder {path} overlaps the input {self.root}")
        return output

    @cached_property
    def _prefix(self) -> str:
        """The root as it appears in a file's decoded URI, without the scheme."""
        parts = urlsplit(self.location.uri())
        return unquote(f"{parts.netloc}{parts.path.rstrip('/')}/")

    def _filename(self) -> Column:
        path = decode_uri(col("_metadata.file_path"))
        return substr(path, instr(path, self._prefix) + len(self._prefix))

    def with_provenance(
        self,
        df: DataFrame,
        columns: Mapping[str, Column],
        filename: Column,
        extra_cols: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Select the named ``columns`` and ``extra_cols``, and add the provenance columns."""
        names = {name: self.rename.get(name, name) for name in columns}
        conflicts = sorted(
            name for name in names.values() if name.lower() in (FILENAME, SOURCE_DATE)
        )
        if conflicts:
            raise ValueError(
                f"The files already have columns {conflicts}; give them other names."
            )
        search_path = col(FILENAME)
        if self.date_in_root and re.search(DATE_PATTERN, self._prefix):
            log.warning(
                "The date in %s comes before those of the folders below it.", self.root
            )
            search_path = concat(lit(self._prefix), search_path)
        data_cols = (columns[old].alias(new) for old, new in names.items())
        projected_df = df.select(*data_cols, *extra_cols, filename.alias(FILENAME))
        return projected_df.withColumn(
            SOURCE_DATE, source_date(search_path, self.date_pattern)
        )

    def require_root(self) -> None:
        if not self.location.exists():
            raise FileNotFoundError(f"There is no folder {self.root}")

    def scan(
        self, schema: StructType, with_row_index: bool = False
    ) -> tuple[DataFrame, int]:
        """Return Spark's native Parquet scan and the total size in bytes of the files it lists."""
        reader = self.spark.read.schema(schema).options(**PARQUET_READ_OPTIONS)
        df = reader.parquet(escape_glob(self.root))
        listed_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        columns = {name: column(name) for name in schema.names}
        index_cols = [col("_metadata.row_index").alias(ROW_INDEX)] * with_row_index
        return (
            self.with_provenance(df, columns, self._filename(), index_cols),
            listed_bytes,
        )

    def raw_stream(
        self, schema: StructType, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return Spark's native file stream, for folders written only by Spark jobs."""
        self.require_root()
        # By default Spark ignores files over a week older than the newest. Keep those late files.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", **PARQUET_READ_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(schema).parquet(escape_glob(self.root))


def outliving_damage(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate an idempotent job to retry once with ``check_pages`` after a file read failure.

    Corrupt pages in a file with a valid footer are rare, so only affected runs pay for the check.
    """

    @wraps(job)
    def wrapper(folder: DeliveryFolder, *args, **kwargs) -> Result:
        try:
            return job(folder, *args, **kwargs)
        except (Py4JJavaError, PySparkException) as exc:
            if folder.check_pages or READ_FAILURE not in str(exc):
                raise
        log.warning(
            "A file could not be read. Starting again, with every page checked first."
        )
        return job(replace(folder, check_pages=True), *args, **kwargs)

    return wrapper
