"""Type widening, compatibility checks and casts between column types."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    struct,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgersieve.functions.columns import column, null_safe_equal

# Within each chain, a type can be widened losslessly to any later type.
WIDENING_CHAINS = (
    [ByteType(), ShortType(), IntegerType(), LongType()],
    [ByteType(), ShortType(), IntegerType(), DoubleType()],
    [FloatType(), DoubleType()],
    [DateType(), TimestampNTZType()],
    [StringType(), BinaryType()],
)
MAX_PRECISION = 38
INTEGRAL_DECIMAL_TYPE = DecimalType(20, 0)
TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)
NESTED_TYPES = (ArrayType, MapType, StructType)


def widened(first: DataType, other: DataType) -> DataType:
    """Return a lossless common type, recursing into nested types and falling back to string."""
    match first, other:
        case NullType(), _:
            return other
        case _, NullType():
            return first
        case IntegralType(), DecimalType():
            return widened(other, INTEGRAL_DECIMAL_TYPE)
        case DecimalType(), IntegralType():
            return widened(first, INTEGRAL_DECIMAL_TYPE)
        case DecimalType(), DecimalType():
            scale = max(first.scale, other.scale)
            precision = scale + max(
                first.precision - first.scale, other.precision - other.scale
            )
            return (
                DecimalType(precision, scale)
                if precision <= MAX_PRECISION
                else StringType()
            )
        case ArrayType(), ArrayType():
            return ArrayType(widened(first.elementType, other.elementType))
        case MapType(), MapType():
            key_type = widened(first.keyType, other.keyType)
            return MapType(key_type, widened(first.valueType, other.valueType))
        case StructType(), StructType():
            fields = {f.name.lower(): StructField(f.name, f.dataType) for f in first}
            for field in other:
                existing = fields.get(field.name.lower(), field)
                wider_type = widened(existing.dataType, field.dataType)
                fields[field.name.lower()] = StructField(existing.name, wider_type)
            return StructType(list(fields.values()))
    for chain in WIDENING_CHAINS:
        if first in chain and other in chain:
            return max(first, other, key=chain.index)
    return first if first == other else StringType()


def _replace_null_types(data_type: DataType) -> DataType:
    """Recursively replace ``NullType``, which writers infer for all-null data, with string."""
    match data_type:
        case NullType():
            return StringType()
        case ArrayType():
            return ArrayType(_replace_null_types(data_type.elementType))
        case MapType():
            return MapType(
                _replace_null_types(data_type.keyType),
                _replace_null_types(data_type.valueType),
            )
        case StructType():
            return StructType(
                [
                    StructField(f.name, _replace_null_types(f.dataType))
                    for f in data_type
                ]
            )
    return data_type


def common_types(source_types: Sequence[DataType]) -> list[DataType]:
    """Return candidate common types in preference order. Only the last is guaranteed lossless."""
    lossless_type = _replace_null_types(reduce(widened, source_types))
    non_null_types = [
        data_type for data_type in source_types if data_type != NullType()
    ]
    if non_null_types and lossless_type == StringType():
        if all(isinstance(data_type, NumericType) for data_type in non_null_types):
            return [DoubleType(), DecimalType(MAX_PRECISION, 18), lossless_type]
        if all(isinstance(data_type, TEMPORAL_TYPES) for data_type in non_null_types):
            return [TimestampType(), lossless_type]
    return [lossless_type]


def is_lossless_cast(target: DataType, source: DataType) -> bool:
    """Check whether ``target`` can represent every value of ``source``."""
    return widened(target, source).simpleString() == target.simpleString()


def can_read_as(source: DataType, target: DataType) -> bool:
    """Check whether Spark's Parquet reader can read ``source`` as ``target`` without a cast."""
    match source, target:
        case IntegralType() | DecimalType(), DecimalType():
            return is_lossless_cast(target, source)
        case ArrayType(), ArrayType():
            return can_read_as(source.elementType, target.elementType)
        case MapType(), MapType():
            keys_compatible = can_read_as(source.keyType, target.keyType)
            return keys_compatible and can_read_as(source.valueType, target.valueType)
        case StructType(), StructType():
            types = {field.name.lower(): field.dataType for field in source}
            return all(
                can_read_as(types.get(f.name.lower(), f.dataType), f.dataType)
                for f in target
            )
    same_chain = any(source in chain and target in chain for chain in WIDENING_CHAINS)
    return source == target or (same_chain and is_lossless_cast(target, source))


def converted(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` to ``target``, returning null on failure. Struct fields match by name."""
    match source, target:
        case _ if source == target:
            return value
        case ArrayType(), ArrayType():
            item_types = source.elementType, target.elementType
            return transform(value, lambda item: converted(item, *item_types))
        case MapType(), MapType() if is_lossless_cast(target.keyType, source.keyType):
            key_types, item_types = (source.keyType, target.keyType), (
                source.valueType,
                target.valueType,
            )
            with_cast_keys = transform_keys(
                value, lambda key, _: converted(key, *key_types)
            )
            return transform_values(
                with_cast_keys, lambda _, item: converted(item, *item_types)
            )
        case StructType(), StructType():
            fields = {f.name.lower(): (value[f.name], f.dataType) for f in source}
            return when(
                value.isNotNull(), struct(*_align_fields_by_name(fields, target))
            )
        case ArrayType() | MapType() | StructType(), StringType():
            return to_json(value, {"ignoreNullFields": "false"})
    if (
        source == NullType()
        or isinstance(source, NESTED_TYPES)
        or isinstance(target, NESTED_TYPES)
    ):
        return lit(None).cast(target)
    kinds = (NumericType, TEMPORAL_TYPES)
    same_kind = any(
        isinstance(source, kind) and isinstance(target, kind) for kind in kinds
    )
    return (value if same_kind else value.cast("string")).try_cast(target)


def _align_fields_by_name(
    fields: dict[str, tuple[Column, DataType]], target: StructType
) -> list[Column]:
    null_field = (lit(None), NullType())
    return [
        converted(*fields.get(field.name.lower(), null_field), field.dataType).alias(
            field.name
        )
        for field in target
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, matching names case-insensitively. Missing columns become null."""
    columns = {
        field.name.lower(): (column(field.name), field.dataType) for field in df.schema
    }
    return df.select(_align_fields_by_name(columns, schema))


def is_changed_by_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Check whether :func:`converted` loses or alters the value."""
    if is_lossless_cast(target, source):
        return lit(False)
    result = converted(value, source, target)
    if source == StringType():
        is_numeric = isinstance(target, NumericType)
        is_preserved = (
            value.try_cast("double") == result if is_numeric else result.isNotNull()
        )
        return value.isNotNull() & ~is_preserved.eqNullSafe(True)
    # Compare integers as decimals: casting back would clamp and hide a change at the range limits.
    exact_type = (
        INTEGRAL_DECIMAL_TYPE
        if isinstance(source, IntegralType)
        else _replace_null_types(source)
    )
    return ~null_safe_equal(
        converted(result, target, exact_type),
        converted(value, source, exact_type),
        exact_type,
    )
