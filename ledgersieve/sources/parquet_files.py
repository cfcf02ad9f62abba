"""Read Parquet files with PyArrow on executors, supporting arbitrary column names and types."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType, LongType, StringType, StructType

from ledgersieve.functions.paths import FILENAME
from ledgersieve.operators.skew import get_shuffle_partitions
from ledgersieve.sources.deliveries import READ_FAILURE, ROW_INDEX, DeliveryFolder
from ledgersieve.workers import resolve_arrow_path, ship_package

# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
MAGIC = b"PAR1"
TRAILER_BYTES = 8
SPLIT_BYTES = 128 << 20
BATCH_ROWS = 8192
# Arrow types with no Spark equivalent, mapped to a type that represents them losslessly.
FALLBACK_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
    pa.float16(): pa.float32(),
    pa.date64(): pa.date32(),
    pa.string_view(): pa.string(),
    pa.binary_view(): pa.binary(),
}


def parse_footer(file: pa.NativeFile) -> pq.ParquetFile | None:
    """Return the file's metadata, or None if the footer is corrupt. Storage errors propagate."""
    size = file.size()
    trailer = file.read_at(TRAILER_BYTES, max(size - TRAILER_BYTES, 0))
    length = int.from_bytes(trailer[:4], "little") + TRAILER_BYTES
    if trailer[4:] != MAGIC or length >= size:
        return None
    footer = MAGIC + file.read_at(length, size - length)
    try:
        # Parquet has no seconds unit, so it identifies legacy INT96 timestamps, which are instants.
        return pq.ParquetFile(pa.BufferReader(footer), coerce_int96_timestamp_unit="s")
    except (pa.ArrowInvalid, OSError):
        return None


class _StorageErrorWrapper(io.RawIOBase):
    """Re-raises storage errors as RuntimeError, since Arrow also uses OSError for corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self.readable = file.readable
        self.seek = file.seek
        self.tell = file.tell

    def read(self, size: int) -> bytes:
        try:
            return self._file.read(size)
        except OSError as exc:
            raise RuntimeError("The storage failed while a file was checked.") from exc


def pages_are_intact(file: pa.NativeFile) -> bool:
    """Return whether all rows decode and any page checksums match. Storage errors propagate."""
    try:
        reader = pq.ParquetFile(
            _StorageErrorWrapper(file), page_checksum_verification=True
        )
        decoded_count = sum(
            len(batch)
            for row_group in range(reader.num_row_groups)
            for batch in reader.iter_batches(BATCH_ROWS, [row_group], use_threads=False)
        )
    except (pa.ArrowInvalid, OSError):
        return False
    return decoded_count == reader.metadata.num_rows


def _normalize_arrow_type(kind: pa.DataType) -> pa.DataType:
    if isinstance(kind, pa.BaseExtensionType):
        return _normalize_arrow_type(kind.storage_type)
    if pa.types.is_dictionary(kind):
        return _normalize_arrow_type(kind.value_type)
    if pa.types.is_struct(kind):
        return pa.struct(
            [(field.name, _normalize_arrow_type(field.type)) for field in kind]
        )
    if pa.types.is_map(kind):
        return pa.map_(
            _normalize_arrow_type(kind.key_type), _normalize_arrow_type(kind.item_type)
        )
    if kind.num_fields:
        return pa.list_(_normalize_arrow_type(kind.value_type))
    if pa.types.is_timestamp(kind):
        return pa.timestamp("us", "UTC" if kind.tz or kind.unit == "s" else None)
    if pa.types.is_time(kind) or (pa.types.is_decimal(kind) and kind.precision > 38):
        return pa.string()
    return pa.int64() if pa.types.is_duration(kind) else FALLBACK_TYPES.get(kind, kind)


def to_spark_type(kind: pa.DataType) -> DataType:
    """Convert an Arrow type to a Spark type. Times and decimals over 38 digits become strings."""
    return from_arrow_type(_normalize_arrow_type(kind), prefer_timestamp_ntz=True)


def is_nanos(kind: pa.DataType) -> bool:
    return pa.types.is_timestamp(kind) and kind.unit == "ns"


def is_scannable(kind: pa.DataType) -> bool:
    """Return whether Spark's native Parquet scan can read the type as its :func:`to_spark_type`."""
    if kind.num_fields:
        return all(is_scannable(kind.field(i).type) for i in range(kind.num_fields))
    if pa.types.is_decimal(kind):
        return to_spark_type(kind) != StringType()
    unsupported = (is_nanos, pa.types.is_time, pa.types.is_null, pa.types.is_float16)
    return not isinstance(kind, pa.BaseExtensionType) and not any(
        f(kind) for f in unsupported
    )


def disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to column names that collide case-insensitively, e.g. ``Amount_2``."""
    unique_names = list(names)
    counts = Counter()
    reserved = {name.lower() for name in names}
    for index in sorted(range(len(names)), key=lambda i: not names[i].islower()):
        name = names[index]
        counts[name.lower()] += 1
        if counts[name.lower()] > 1:
            while f"{name}_{counts[name.lower()]}".lower() in reserved:
                counts[name.lower()] += 1
            unique_names[index] = f"{name}_{counts[name.lower()]}"
    return unique_names


def _count_submicrosecond_timestamps(values: pa.Array) -> int:
    """Count timestamps with a sub-microsecond component, including those in nested fields."""
    if is_nanos(values.type):
        return np.count_nonzero(values.drop_null().view(pa.int64()).to_numpy() % 1000)
    if pa.types.is_struct(values.type):
        return sum(map(_count_submicrosecond_timestamps, values.flatten()))
    return (
        _count_submicrosecond_timestamps(values.values) if values.type.num_fields else 0
    )


def cast_to(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast values to a type wide enough to hold them, flooring nanoseconds to microseconds."""
    if is_nanos(values.type):
        micros = values.view(pa.int64()).fill_null(0).to_numpy() // 1000
        values = pa.array(
            micros, _normalize_arrow_type(values.type), mask=np.array(values.is_null())
        )
    return values.cast(target_type, safe=False)


def can_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether :func:`cast_to` supports casting ``source_type`` to ``target_type``."""
    try:
        cast_to(pa.nulls(1, to_arrow_type(source_type)), to_arrow_type(target_type))
    except pa.ArrowException:
        return False
    return True


def read_files(
    folder: DeliveryFolder,
    files: DataFrame,
    target_types: Sequence[DataType],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Read the listed files on the executors, splitting large files by row group.

    ``files`` must have ``filename``, ``size`` and ``places``. For each of the ``target_types``,
    ``places`` holds the index of the source column, or null if the file has none. Output columns
    are named ``c0``, ``c1``, etc., and ``cut0``, ``cut1``, etc. each sum to the number of
    timestamps that lost nanosecond precision in that column. The result also includes the row
    index within the file, ``filename`` and the ``passthrough_cols`` of ``files``.
    """
    ship_package(folder.spark)
    root_uri = folder.location.uri()
    arrow_types = list(map(to_arrow_type, target_types))
    metadata = files.select(FILENAME, *passthrough_cols).schema

    def project_batch(
        batch: pa.RecordBatch, indices: list[int | None]
    ) -> dict[str, pa.Array]:
        columns = {}
        for i, (index, arrow_type) in enumerate(zip(indices, arrow_types)):
            values = (
                pa.nulls(len(batch), arrow_type)
                if index is None
                else batch.column(index)
            )
            truncated_counts = np.zeros(len(batch), np.int64)
            truncated_counts[:1] = _count_submicrosecond_timestamps(values)
            columns |= {
                f"c{i}": cast_to(values, arrow_type),
                f"cut{i}": truncated_counts,
            }
        return columns

    def read_split(file: pq.ParquetFile, split: dict) -> Iterator[pa.RecordBatch]:
        names, indices, selected = file.schema_arrow.names, split["places"], None
        # Arrow selects columns by dotted path, which is ambiguous for duplicate or dotted names.
        if len(set(names)) == len(names) and not any("." in name for name in names):
            selected = [names[index] for index in sorted(set(indices) - {None})]
            indices = [
                None if index is None else selected.index(names[index])
                for index in indices
            ]
        sizes = [
            file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)
        ]
        for row_group in range(split["part"], len(sizes), split["parts"]):
            start = sum(sizes[:row_group])
            for batch in file.iter_batches(
                BATCH_ROWS, [row_group], selected, use_threads=False
            ):
                columns = project_batch(batch, indices) | {
                    ROW_INDEX: np.arange(start, start + len(batch))
                }
                constants = {
                    name: pa.repeat(split[name], len(batch)) for name in metadata.names
                }
                yield pa.record_batch(columns | constants)
                start += len(batch)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(root_uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            try:
                with fs.open_input_file(f"{root}/{split[FILENAME]}") as file:
                    reader = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
                    yield from read_split(reader, split)
            except (pa.ArrowInvalid, OSError) as exc:
                raise OSError(f"[{READ_FAILURE}] {split[FILENAME]}: {exc}") from exc

    splits = (
        files.select(
            *metadata.names, "places", ceil(col("size") / SPLIT_BYTES).alias("parts")
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .repartition(get_shuffle_partitions(folder.spark), FILENAME, "part")
    )
    schema = StructType()
    for i, data_type in enumerate(target_types):
        schema.add(f"c{i}", data_type).add(f"cut{i}", LongType())
    return splits.mapInArrow(
        read_partition, StructType([*schema.add(ROW_INDEX, LongType()), *metadata])
    )
