"""Helpers for referencing, comparing and fingerprinting columns of any type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quote_identifier(name))


def to_struct(fields: Iterable[StructField]) -> Column:
    """Combine the given columns into a struct."""
    return expr(
        f"struct({', '.join(quote_identifier(field.name) for field in fields)})"
    )


def to_pretty_json(name: str) -> Column:
    """Serialize a struct column as indented JSON, including null fields."""
    return to_json(column(name), {"ignoreNullFields": "false", "pretty": "true"}).alias(
        name
    )


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    return isinstance(data_type, MapType)


def _map_entries_type(data_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively replace maps with sorted entry arrays, since Spark cannot compare maps."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        return sort_array(
            to_comparable(map_entries(value), _map_entries_type(data_type))
        )
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return when(value.isNotNull(), struct(*fields))


def null_safe_equal(left: Column, right: Column, data_type: DataType) -> Column:
    """Compare two columns with null-safe equality, including nested values."""
    return to_comparable(left, data_type).eqNullSafe(to_comparable(right, data_type))


def _hash_terms(value: Column, data_type: DataType, seed: Column) -> list[Column]:
    """Build hash inputs that encode nulls and array boundaries, which Spark's hashes ignore."""
    if isinstance(data_type, StructType):
        field_terms = [_hash_terms(value[f.name], f.dataType, seed) for f in data_type]
        return [isnull(value), *(term for terms in field_terms for term in terms)]
    if isinstance(data_type, MapType):
        *shape, entries = _hash_terms(
            map_entries(value), _map_entries_type(data_type), seed
        )
        return [*shape, sort_array(entries)]
    if isinstance(data_type, ArrayType):
        element_hashes = transform(
            value,
            lambda item: xxhash64(
                seed, *_hash_terms(item, data_type.elementType, seed)
            ),
        )
        return [isnull(value), array_size(value), element_hashes]
    return [isnull(value), value]


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Return a 128-bit hash of the given columns, as a struct of ``high`` and ``low``.

    Used instead of full rows in equality checks, so that a shuffle moves 16 bytes rather than the
    payload. It distinguishes null from empty and is sensitive to null position and array order.
    It is not cryptographic: it resists accidental collisions, but not deliberate ones.
    """
    columns = [(column(field.name), field.dataType) for field in fields]

    def seeded_hash(name: str) -> Column:
        seed = lit(name)
        terms = [
            term for value, dtype in columns for term in _hash_terms(value, dtype, seed)
        ]
        return xxhash64(seed, *terms).alias(name)

    return struct(seeded_hash("high"), seeded_hash("low"))
