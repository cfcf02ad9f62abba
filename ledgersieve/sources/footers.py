"""List delivered files and read their schemas from Parquet footers, both on the executors."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nvl2, substring_index, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.functions.paths import FILENAME
from ledgersieve.sources import parquet_files
from ledgersieve.sources.deliveries import DeliveryFolder
from ledgersieve.workers import resolve_arrow_path, ship_package

FILE_COLUMNS = "file_columns array<struct<column_name:string,data_type:string>>"
FOOTER_SCHEMA = (
    f"filename string, feed string, modified_at timestamp_ntz, {FILE_COLUMNS}"
)
# A column's read spec: its name, its type as JSON, and whether Spark's native reader supports it.
COLUMN_READ_SCHEMA = "struct<name: string, type: string, scannable: boolean>"
INSPECTION_SCHEMA = (
    f"{FILE_COLUMNS}, footer_rows bigint, readings array<{COLUMN_READ_SCHEMA}>"
)
NANOS = "timestamp_nanos"
LOADED = "loaded"
UNREADABLE = "unreadable"
UNFINISHED = "unfinished"
# Staging folders that Hadoop, Spark and Hive use for uncommitted writes.
STAGING_FOLDER_PATTERN = r"(^|/)(_temporary|\.spark-staging-[^/]*|\.hive-staging[^/]*)/"
FOLDERS_PER_TASK = 16


def _walk_folders(
    root_uri: str, hand_over_at: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List folders breadth-first until the queue is empty or holds ``hand_over_at`` folders.

    Yields the files found and any folders still queued.
    """
    fs, root = resolve_arrow_path(root_uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        queue = deque(batch.filter(batch["is_folder"]).to_pylist())
        while 0 < len(queue) < hand_over_at:
            parent, files = queue.popleft()[FILENAME], []
            for entry in fs.get_file_info(arrow_fs.FileSelector(f"{root}/{parent}")):
                name = parent + entry.base_name
                if entry.type == arrow_fs.FileType.Directory:
                    queue.append({FILENAME: f"{name}/", "is_folder": True})
                elif entry.is_file and name.endswith(".parquet"):
                    file_stat = {"size": entry.size, "modified_ns": entry.mtime_ns}
                    files.append({FILENAME: name, "is_folder": False, **file_stat})
            yield pa.RecordBatch.from_pylist(files, batch.schema)
        yield pa.RecordBatch.from_pylist(list(queue), batch.schema)


def list_files(folder: DeliveryFolder) -> DataFrame:
    """List the ``filename``, ``size`` and ``modified_ns`` of every ``*.parquet``, even if hidden.

    One task lists the top of the tree until there are enough folders to spread across all tasks.
    """
    folder.require_root()
    ship_package(folder.spark)
    num_tasks = folder.spark.sparkContext.defaultParallelism
    entries_df = folder.spark.range(1, numPartitions=1).selectExpr(
        f"'' AS {FILENAME}",
        "true AS is_folder",
        "bigint(NULL) size",
        "bigint(NULL) modified_ns",
    )
    for queue_limit in (FOLDERS_PER_TASK * num_tasks, float("inf")):
        walk = partial(_walk_folders, folder.location.uri(), queue_limit)
        entries_df = entries_df.mapInArrow(walk, entries_df.schema).repartition(
            num_tasks, FILENAME
        )
    return entries_df.where("NOT is_folder").drop("is_folder")


@lru_cache(maxsize=256)
def _describe_columns(names: tuple[str, ...], kinds: tuple[pa.DataType, ...]) -> dict:
    file_columns, read_specs = [], []
    has_duplicate_names = len({name.lower() for name in names}) < len(names)
    for name, unique_name, arrow_type in zip(
        names, parquet_files.disambiguate_column_names(names), kinds
    ):
        spark_type = parquet_files.to_spark_type(arrow_type)
        file_columns.append(
            (
                name,
                (
                    NANOS
                    if parquet_files.is_nanos(arrow_type)
                    else spark_type.simpleString()
                ),
            )
        )
        scannable = parquet_files.is_scannable(arrow_type) and not has_duplicate_names
        read_specs.append((unique_name, spark_type.json(), scannable))
    return {"file_columns": file_columns, "readings": read_specs}


def inspect_footers(
    folder: DeliveryFolder, files_df: DataFrame, feed: str | None = None
) -> DataFrame:
    """Add footer metadata and a ``state`` column to a file listing.

    Only corrupt files are marked unreadable; a storage error fails the task so that it is retried.
    Files in a writer's staging folder are marked unfinished without being opened. No rows are read
    unless ``folder.check_pages`` is set.
    """
    root_uri = folder.location.uri()
    metadata_schema = StructType.fromDDL(INSPECTION_SCHEMA)
    arrow_schema = to_arrow_schema(metadata_schema)
    check_pages = folder.check_pages

    def read_metadata(fs: arrow_fs.FileSystem, path: str) -> dict:
        with fs.open_input_file(path) as file:
            footer = parquet_files.parse_footer(file)
            if footer is None or (
                check_pages and not parquet_files.pages_are_intact(file)
            ):
                return {}
        file_schema = footer.schema_arrow
        column_metadata = _describe_columns(
            tuple(file_schema.names), tuple(file_schema.types)
        )
        return column_metadata | {"footer_rows": footer.metadata.num_rows}

    def add_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(root_uri)
        for batch in batches:
            files = zip(batch[FILENAME].to_pylist(), batch["state"].to_pylist())
            metadata = [
                {} if state else read_metadata(fs, f"{root}/{name}")
                for name, state in files
            ]
            columns = pa.RecordBatch.from_pylist(metadata, arrow_schema).columns
            yield pa.record_batch(
                batch.columns + columns, batch.schema.names + metadata_schema.names
            )

    enriched_df = files_df.withColumns(
        {
            "feed": substring_index(FILENAME, "/", 1) if feed is None else lit(feed),
            "modified_at": expr(
                "CAST(timestamp_micros(modified_ns div 1000) AS timestamp_ntz)"
            ),
            "state": when(col(FILENAME).rlike(STAGING_FOLDER_PATTERN), UNFINISHED),
        }
    )
    state = coalesce("state", nvl2("file_columns", lit(LOADED), lit(UNREADABLE)))
    footers_df = enriched_df.mapInArrow(
        add_footers, StructType([*enriched_df.schema, *metadata_schema])
    )
    return footers_df.withColumn("state", state)


def read_footers(folder: DeliveryFolder, feed: str | None = None) -> DataFrame:
    """Return one row per file, with its top-level columns in order, or null if it is unreadable.

    All files are assigned to ``feed`` if given; otherwise each top-level folder is a feed.
    """
    return inspect_footers(folder, list_files(folder), feed)
