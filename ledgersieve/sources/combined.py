"""Read files with schema drift as one table, without losing files, columns or values.

Columns are matched by name, ignoring case and position. Missing columns are filled with nulls.
Spark's native reader is used where possible. Files that it treats as hidden or whose types it
cannot read fall back to Arrow on the executors. Only distinct file schemas (layouts) are collected
to the driver, never per-file rows.
"""

from __future__ import annotations

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    nullif,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, NullType, StructField, StructType

from ledgersieve.functions.paths import FILENAME, path_sort_key
from ledgersieve.functions.types import (
    common_types,
    converted,
    is_lossless_cast,
    is_changed_by_cast,
    can_read_as,
)
from ledgersieve.sources.deliveries import ROW_INDEX, DeliveryFolder
from ledgersieve.sources.footers import (
    LOADED,
    COLUMN_READ_SCHEMA,
    UNFINISHED,
    UNREADABLE,
    read_footers,
)
from ledgersieve.sources.parquet_files import read_files
from ledgersieve.storage import materialize

log = logging.getLogger(__name__)

# Paths that Spark's file listing skips as hidden.
HIDDEN_FROM_SPARK = r"(^|/)(\.|_[^/=]*(/|$))"
# Number of filename hash buckets. One flag per bucket tells the native scan which files to skip.
ROUTES = 16_384


class ColumnVariant(NamedTuple):
    """One combination of exact column name and stored type found in the source files."""

    name: str
    type_json: str
    scannable: bool

    @property
    def key(self) -> str:
        return self.name.lower()

    @property
    def stored(self) -> DataType:
        return StructField.fromJson(
            {"name": "", "type": json.loads(self.type_json)}
        ).dataType

    def place(self) -> Column:
        """Return this variant's zero-based column index in a file, or null if it is absent."""
        variant_struct = struct(*map(lit, self)).cast(COLUMN_READ_SCHEMA)
        return nullif(array_position("readings", variant_struct), lit(0)) - 1


@dataclass(frozen=True)
class CombinedDeliveries:
    """The rows of a delivery folder in a unified schema, with schema merge statistics.

    Attributes:
        layouts: One row per ``state`` and list of column ``names`` and types, with the number of
            ``files``, how many are ``hidden`` from Spark's scan and the ``first_path``. Sorted by
            path.
        dropped: File count for each column that is missing from the declared schema.
        converted: For each column, the number of files that store it as an incompatible type.
        retyped: Target type of each column whose stored type differs from it in some files.
        changed: Number of values altered or lost per column. Without a declared schema, these can
            only be timestamps truncated to microseconds.
        renamed: File count for each new column name assigned to resolve a collision within a file.
    """

    rows: DataFrame
    layouts: list[Row]
    dropped: dict[str, int]
    converted: dict[str, int]
    retyped: dict[str, str]
    changed: dict[str, int]
    renamed: dict[str, int]

    def _files(self, state: str) -> int:
        return sum(layout.files for layout in self.layouts if layout.state == state)

    @property
    def unreadable(self) -> int:
        """The number of files skipped because they are corrupt or zero bytes long."""
        return self._files(UNREADABLE)

    @property
    def unfinished(self) -> int:
        """The number of files skipped because they are in a writer's staging folder."""
        return self._files(UNFINISHED)


def _collect_layouts(footers_df: DataFrame) -> list[Row]:
    visible_size = when(~col(FILENAME).rlike(HIDDEN_FROM_SPARK), col("size"))
    by_layout = footers_df.groupBy(
        "state", col("file_columns.column_name").alias("names"), "readings"
    )
    layouts_df = by_layout.agg(
        F.count("*").alias("files"),
        count_if(visible_size.isNull()).alias("hidden"),
        F.min(path_sort_key()).alias("first_path"),
        zeroifnull(F.sum(visible_size)).alias("listed_bytes"),
    )
    return sorted(layouts_df.collect(), key=lambda layout: layout.first_path)


def _read_column_variants(
    folder: DeliveryFolder, files_df: DataFrame, variants: Sequence[ColumnVariant]
) -> DataFrame:
    """Read the files with one column per variant, which is null for files that lack it."""
    column_indices = array(*(variant.place() for variant in variants)).cast(
        "array<int>"
    )
    return read_files(
        folder,
        files_df.withColumn("places", column_indices),
        [v.stored for v in variants],
    )


def _count_lossy_casts(
    folder: DeliveryFolder,
    footers_df: DataFrame,
    variants: Sequence[ColumnVariant],
    candidate_types: Mapping[str, list[DataType]],
) -> Counter:
    """Count the values that each cast would change, keyed by (column, candidate type index).

    Values truncated on read are counted under index ``None``. Only columns with potentially lossy
    conversions are read, and usually there are none.
    """

    def is_lossless(variant: ColumnVariant) -> bool:
        return variant.scannable and all(
            is_lossless_cast(dtype, variant.stored)
            for dtype in candidate_types[variant.key]
        )

    unsafe_variants = [variant for variant in variants if not is_lossless(variant)]
    if not unsafe_variants:
        return Counter()
    count_exprs = []
    for i, variant in enumerate(unsafe_variants):
        count_exprs.append(((variant.key, None), zeroifnull(F.sum(f"cut{i}"))))
        for type_index, dtype in enumerate(candidate_types[variant.key]):
            is_changed = is_changed_by_cast(col(f"c{i}"), variant.stored, dtype)
            count_exprs.append(((variant.key, type_index), count_if(is_changed)))
    files_df = footers_df.filter(
        coalesce(*(variant.place() for variant in unsafe_variants)).isNotNull()
    )
    totals = (
        _read_column_variants(folder, files_df, unsafe_variants)
        .agg(*(expr for _, expr in count_exprs))
        .first()
    )
    return sum(
        (Counter({key: total}) for (key, _), total in zip(count_exprs, totals)),
        Counter(),
    )


def _read_with_schema(
    folder: DeliveryFolder,
    footers_df: DataFrame,
    layouts: list[Row],
    variants: Sequence[ColumnVariant],
    schema: StructType,
    numbered: bool,
) -> DataFrame:
    def read_with_arrow(files_df: DataFrame) -> DataFrame:
        columns = {}
        for field in schema:
            matches = [
                (i, v) for i, v in enumerate(variants) if v.key == field.name.lower()
            ]
            cast_cols = (
                converted(col(f"c{i}"), v.stored, field.dataType) for i, v in matches
            )
            columns[field.name] = coalesce(*cast_cols, lit(None).cast(field.dataType))
        df = _read_column_variants(
            folder, files_df.filter(col("state") == LOADED), variants
        )
        return folder.with_provenance(
            df, columns, col(FILENAME), [ROW_INDEX] * numbered
        )

    native_df, listed_bytes = folder.scan(schema, numbered)
    if listed_bytes != sum(layout.listed_bytes for layout in layouts):
        log.info(
            "Files have landed or changed since the check. Only those checked are read."
        )
        return read_with_arrow(footers_df)

    target_types = {field.name.lower(): field.dataType for field in schema}
    unsupported_variants = [
        v
        for v in variants
        if not (v.scannable and can_read_as(v.stored, target_types[v.key]))
    ]
    is_hidden = col(FILENAME).rlike(HIDDEN_FROM_SPARK)
    is_unsupported = coalesce(
        *(v.place() for v in unsupported_variants), lit(None)
    ).isNotNull()
    bucket = pmod(xxhash64(FILENAME), ROUTES).cast("int")
    fallback_buckets = []
    if unsupported_variants or any(layout.state != LOADED for layout in layouts):
        unscannable_df = footers_df.filter(
            ~is_hidden & (is_unsupported | (col("state") != LOADED))
        )
        fallback_buckets = unscannable_df.agg(collect_set(bucket)).first()[0]
    if not fallback_buckets:
        any_hidden = any(layout.hidden for layout in layouts)
        return (
            native_df.union(read_with_arrow(footers_df.filter(is_hidden)))
            if any_hidden
            else native_df
        )
    bucket_flags = bytearray(ROUTES)
    for bucket_id in fallback_buckets:
        bucket_flags[bucket_id] = 1
    is_fallback = substr(lit(bytes(bucket_flags)), bucket + 1, lit(1)) == lit(b"\1")
    return native_df.filter(~is_fallback).union(
        read_with_arrow(footers_df.filter(is_hidden | is_fallback))
    )


def combine(
    folder: DeliveryFolder,
    footers_df: DataFrame,
    schema: StructType | None = None,
    numbered: bool = False,
) -> CombinedDeliveries:
    """Read the files listed in ``footers_df``, using ``schema`` if given.

    Otherwise, merge the file schemas: columns appear in order of first occurrence, each widened to
    a type that holds all its values. ``numbered`` adds each row's index within its file.
    """
    layouts = _collect_layouts(footers_df)
    file_counts, renamed = Counter(), Counter()
    for layout in layouts:
        for name, read_spec in zip(layout.names or (), layout.readings or ()):
            file_counts[ColumnVariant(*read_spec)] += layout.files
            renamed[read_spec.name] += layout.files * (read_spec.name != name)
    if not file_counts:
        raise FileNotFoundError(
            f"There are no readable Parquet files below {folder.root}"
        )

    variants_by_column = defaultdict(list)
    for variant in file_counts:
        variants_by_column[variant.key].append(variant)
    names = {key: group[0].name for key, group in variants_by_column.items()}
    if schema is None:
        candidate_types = {
            key: common_types([v.stored for v in group])
            for key, group in variants_by_column.items()
        }
    else:
        names |= {field.name.lower(): field.name for field in schema}
        candidate_types = {
            field.name.lower(): [field.dataType] for field in schema.toNullable()
        }
    variants = [variant for variant in file_counts if variant.key in candidate_types]
    losses = _count_lossy_casts(folder, footers_df, variants, candidate_types)

    target_types, changed = {}, Counter()
    for key, dtypes in candidate_types.items():
        best_index = min(range(len(dtypes)), key=lambda i: losses[key, i])
        target_types[key], changed[names[key]] = (
            dtypes[best_index],
            losses[key, best_index] + losses[key, None],
        )
    dropped = Counter()
    incompatible = Counter()
    retyped = {}
    for variant, count in file_counts.items():
        name = names[variant.key]
        target_type = target_types.get(variant.key)
        if target_type is None:
            dropped[name] += count
        elif variant.stored not in (target_type, NullType()):
            retyped[name] = target_type.simpleString()
            incompatible[name] += count * (not can_read_as(variant.stored, target_type))
    target_schema = StructType(
        [StructField(names[key], dtype) for key, dtype in target_types.items()]
    )
    df = _read_with_schema(
        folder, footers_df, layouts, variants, target_schema, numbered
    )
    stats = {
        "dropped": dropped,
        "converted": incompatible,
        "changed": changed,
        "renamed": renamed,
    }
    return CombinedDeliveries(
        df, layouts, retyped=retyped, **{k: dict(+v) for k, v in stats.items()}
    )


def read_deliveries(
    folder: DeliveryFolder, schema: StructType | None = None
) -> DataFrame:
    """Read all deliveries into one DataFrame, logging warnings for skipped or altered data."""
    combined = combine(folder, materialize(read_footers(folder), "footers"), schema)
    losses = {
        "Unreadable files": combined.unreadable,
        "Files of unfinished writes": combined.unfinished,
        "Files per column that the schema lacks": combined.dropped,
        "Values per column that were altered": combined.changed,
    }
    for label, counts in losses.items():
        if counts:
            log.warning("%s: %s", label, counts)
    return combined.rows
