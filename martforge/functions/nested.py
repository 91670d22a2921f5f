"""Transform arrays, maps and structs and serialize them to JSON."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_sort,
    map_entries,
    map_from_entries,
    map_keys,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

NESTED_TYPES = (ArrayType, MapType, StructType)


def to_json_string(value: Column) -> Column:
    """Serialize a nested value to compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def map_keys_to_json(map_col: Column) -> Column:
    """Serialize a map's keys to a JSON array, preserving their order."""
    return to_json(map_keys(map_col))


def convert_leaves(
    value: Column,
    data_type: DataType,
    convert: Callable[[Column, DataType], Column],
    sort_keys: bool = False,
) -> Column:
    """Recursively apply ``convert`` to every scalar in ``value``. Null containers stay null."""

    def convert_child(child: Column, child_type: DataType) -> Column:
        return convert_leaves(child, child_type, convert, sort_keys)

    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: convert_child(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        converted = transform_values(
            value, lambda _, map_value: convert_child(map_value, data_type.valueType)
        )
        return _sort_map_by_key(converted) if sort_keys else converted
    if isinstance(data_type, StructType):
        field_names = sorted(data_type.names) if sort_keys else data_type.names
        fields = [
            convert_child(value[name], data_type[name].dataType).alias(name)
            for name in field_names
        ]
        return when(value.isNotNull(), struct(*fields))
    return convert(value, data_type)


def _sort_map_by_key(map_col: Column) -> Column:
    def compare_keys(left: Column, right: Column) -> Column:
        return (
            when(left["key"] < right["key"], -1)
            .when(left["key"] > right["key"], 1)
            .otherwise(0)
        )

    return map_from_entries(array_sort(map_entries(map_col), compare_keys))
