"""A Parquet table partitioned by delivery date, with per-partition overwrite."""

from __future__ import annotations

import json
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from ledgersieve.functions.columns import column
from ledgersieve.functions.paths import SOURCE_DATE
from ledgersieve.sinks.export import COMPRESSION
from ledgersieve.storage import Location, escape_glob, staging_folder

# Spark's folder name for a partition value that is null or empty.
UNDATED_PARTITION = "__HIVE_DEFAULT_PARTITION__"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
SCHEMA_NAME = "_schema.json"
PENDING_NAME = "_pending"
EMPTIED_NAME = "_emptied.json"


def get_source_dates(df: DataFrame) -> list[str]:
    """Collect the sorted distinct ``source_date`` values. There is only about one per day."""
    return sorted(row[0] for row in df.select(SOURCE_DATE).distinct().collect())


def _list_date_partitions(table: Location) -> dict[str, str]:
    """Map each date to its partition folder name."""
    prefix = f"{SOURCE_DATE}="
    return {
        unquote(name.removeprefix(prefix).replace(UNDATED_PARTITION, "")): name
        for name in table.children()
        if name.startswith(prefix)
    }


class DatePartitionedTable:
    """A single-writer table at ``path``, partitioned by ``source_date``.

    Writes are staged inside the table folder and committed by renaming the staging folder to
    ``_pending``. Its partitions are then moved into place; :meth:`recover` completes this step
    after an interruption. Nothing is deleted: overwritten partitions are archived in ``_replaced``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._pending = self._folder / PENDING_NAME

    def exists(self) -> bool:
        """Return whether the table exists. Raise if its data has no valid schema file."""
        return self._stored_schema() is not None

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, overwriting any existing data."""
        self._folder.check_replaceable(f"{SOURCE_DATE}=*")
        if self.exists():
            self.recover()
        self._replace(
            _list_date_partitions(self._folder), df.hint("rebalance", SOURCE_DATE)
        )

    def adopt(self, schema: StructType) -> None:
        """Take over folders ``source_date=...`` that another writer has filled in ``schema``."""
        self._folder.check_replaceable(f"{SOURCE_DATE}=*")
        (self._folder / SCHEMA_NAME).write_text(schema.json())

    def read(
        self, dates: Collection[str] | None = None, located: bool = False
    ) -> DataFrame:
        """Read the table, pruning partitions to ``dates`` if given.

        ``located`` adds each row's file path (``_file``) and row index in that file (``_place``).
        """
        schema = self._schema()
        meta_exprs = [
            "_metadata.file_path AS _file",
            "_metadata.row_index AS _place",
        ] * located

        def scan(folder: Location) -> DataFrame:
            df = self._spark.read.schema(schema).parquet(escape_glob(folder.path))
            projected_df = df.select(*map(column, schema.names), *map(expr, meta_exprs))
            return projected_df.fillna("", [SOURCE_DATE])

        df = scan(self._folder)
        if self._pending.exists():
            stale_dates = [
                *_list_date_partitions(self._pending),
                *(self._pending / EMPTIED_NAME).read_json(),
            ]
            df = df.filter(~col(SOURCE_DATE).isin(stale_dates)).union(
                scan(self._pending)
            )
        return df if dates is None else df.filter(col(SOURCE_DATE).isin(list(dates)))

    def files_per_date(self) -> dict[str, int]:
        """Count the data files in each date partition."""
        self.recover()
        reader = self._spark.read.schema(f"{BINARY_FILE_SCHEMA}, {SOURCE_DATE} string")
        files_df = reader.load(escape_glob(self._folder.path), "binaryFile")
        return dict(
            files_df.fillna("", [SOURCE_DATE]).groupBy(SOURCE_DATE).count().collect()
        )

    def replace_dates(
        self, dates: Collection[str], df: DataFrame, rows_per_file: int | None = None
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, which may derive from this table.

        By default, rows are rebalanced so small partitions get one file and large ones several.
        With ``rows_per_file``, the caller is responsible for repartitioning to suit that file size.
        """
        df = df.to(self._schema())
        partitioned_df = df if rows_per_file else df.hint("rebalance", SOURCE_DATE)
        self._replace(dates, partitioned_df, rows_per_file)

    def recover(self) -> None:
        """Complete any pending partition overwrite. Call this before updating the table."""
        if not self._pending.exists():
            return
        partitions = _list_date_partitions(self._folder)
        emptied_dates = (self._pending / EMPTIED_NAME).read_json()
        pending_names = [SCHEMA_NAME, *_list_date_partitions(self._pending).values()]
        for name in (partitions[date] for date in emptied_dates if date in partitions):
            (self._folder / name).move_to(self._pending / "_earlier" / name)
        for name in (name for name in pending_names if (self._pending / name).exists()):
            if (self._folder / name).exists():
                (self._folder / name).move_to(self._pending / "_earlier" / name)
            (self._pending / name).move_to(self._folder / name)
        self._pending.set_aside()

    def _replace(
        self, dates: Collection[str], df: DataFrame, rows_per_file: int | None = None
    ) -> None:
        with staging_folder(self._folder) as staging_dir:
            writer = df.write.option("maxRecordsPerFile", rows_per_file or 0)
            writer.parquet(
                staging_dir.path, partitionBy=SOURCE_DATE, compression=COMPRESSION
            )
            emptied_dates = sorted(set(dates) - set(_list_date_partitions(staging_dir)))
            (staging_dir / EMPTIED_NAME).write_text(json.dumps(emptied_dates))
            (staging_dir / SCHEMA_NAME).write_text(df.schema.json())
            staging_dir.move_to(self._pending)
        self.recover()

    def _stored_schema(self) -> StructType | None:
        for schema_file in (self._pending / SCHEMA_NAME, self._folder / SCHEMA_NAME):
            if schema_file.exists():
                return StructType.fromJson(schema_file.read_json()).toNullable()
        if _list_date_partitions(self._folder):
            raise ValueError(f"{self._folder.path} has data but no {SCHEMA_NAME}.")
        return None

    def _schema(self) -> StructType:
        if (schema := self._stored_schema()) is None:
            raise FileNotFoundError(f"There is no table at {self._folder.path}")
        return schema
