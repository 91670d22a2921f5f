"""Strict JSON parsing built on ``from_json``.

On its own, ``from_json`` parses "5" and 5 to the same string, ignores trailing content after the first value, and
discards an entire array if one element has the wrong type. The variant type preserves types, but reorders keys
and rejects duplicates. This module therefore inserts a marker after the opening quote of every string literal and
parses scalars and array elements as strings. The first character of such a *marked value* identifies its JSON type:
the marker for a string, a bracket for an array or object, and so on. Numbers are also quoted, with a separate
marker, because the parser would otherwise convert them through a double.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRING_MARKER = "s"
ALL_FIELDS_SCHEMA = MapType(StringType(), StringType())

# Matches a string literal after its opening quote. Possessive quantifiers keep matching linear in time.
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_NUMBER_MARKER = "#"
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
)
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# These patterns resume at the previous match and find the next one outside a string literal.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_LITERAL_PATTERN})*+)({_NUMBER_PATTERN})'
)
_NEXT_BOOLEAN_PATTERN = rf'\G((?:[^"tf]++|{_STRING_LITERAL_PATTERN})*+)(true|false)'
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Fast path: most short inputs are a flat object without escapes, which a regex recognises far faster than a parser.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_FIELD_PATTERN = rf"{_SIMPLE_STRING_PATTERN}: ?(?:0|[1-9][0-9]{{0,17}}+|{_SIMPLE_STRING_PATTERN}|true|false|null)"
_FLAT_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_FIELD_PATTERN}(?:, ?{_SIMPLE_FIELD_PATTERN})*+\}}\z"
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text``, returning null unless it is exactly one valid JSON object.

    Pass a struct ``schema`` to select fields for ``field``, or ``ALL_FIELDS_SCHEMA`` to read all for ``entries``.
    A field declared as an array, map or struct is null on a type mismatch.
    """

    def extract_valid_object(parsed: Column) -> Column:
        # Spark continues after an error within a field, whether a type mismatch or a syntax error. Reparse
        # only in that rare case, to distinguish the two.
        is_valid = parsed["flawed"].isNull() | is_object(text)
        return when(
            get(parsed["pair"], 1)["end"].isNotNull() & is_valid, parsed["pair"][0]
        )

    return bind_once(
        _parse_with_sentinel(text, _marked_type(schema)), extract_valid_object
    )


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object."""
    parsed_pair = _parse_with_sentinel(text, StructType([]))["pair"]
    is_parsed = bind_once(
        parsed_pair,
        lambda pair: get(pair, 0).isNotNull() & get(pair, 1)["end"].isNotNull(),
    )
    return text.rlike(_FLAT_OBJECT_PATTERN) | is_parsed


def get_field_text(text: Column, name: str) -> Column:
    """Return a top-level field in ``as_text`` format, or '' if it is null or missing or ``text`` is not a JSON object."""
    parsed = field(
        parse_object(text, StructType([StructField(name, StringType())])), name
    )
    last_value = regexp_extract(
        text, rf'(?s)\A.*"{re.escape(name)}": ?(?:null|"?((?<=")[^"]*|\w+))', 1
    )
    return when(text.rlike(_FLAT_OBJECT_PATTERN), last_value).otherwise(
        coalesce(bind_once(parsed, as_text), lit(""))
    )


def parse_nested(value: Column, schema: DataType) -> Column:
    """Parse a marked array or object with ``schema``, returning null on a type mismatch."""
    opening_bracket = "[" if isinstance(schema, ArrayType) else "{"
    return when(
        value.startswith(opening_bracket), from_json(value, _marked_type(schema))
    )


def field(fields: Column, name: str) -> Column:
    """Return a field of a parsed object by name. For duplicate keys, the last value is used."""
    return fields[STRING_MARKER + name]


def entries(fields: Column, convert: Callable[[Column], Column]) -> Column:
    """Return all fields as (key, value) pairs in document order, deduplicating keys by keeping the last value."""

    def build_entry(key: Column, value: Column) -> Column:
        return struct(as_string(key).alias("key"), convert(value).alias("value"))

    def build_entries(field_map: Column) -> Column:
        keys = map_keys(field_map)
        values = map_values(field_map)
        distinct_keys = array_distinct(keys)

        def get_last_entry(key: Column) -> Column:
            return build_entry(
                key, element_at(values, -array_position(reverse(keys), key).cast("int"))
            )

        has_duplicates = size(distinct_keys) < size(keys)
        return when(has_duplicates, transform(distinct_keys, get_last_entry)).otherwise(
            zip_with(keys, values, build_entry)
        )

    return bind_once(fields, build_entries)


def as_string(value: Column) -> Column:
    """Return the decoded content of a marked string, or null for other types."""
    return when(
        value.startswith(STRING_MARKER), substr(value, lit(len(STRING_MARKER) + 1))
    )


def as_number_text(value: Column) -> Column:
    """Return the original literal of a marked number, or null for other types."""
    return when(
        value.startswith(_NUMBER_MARKER), substr(value, lit(len(_NUMBER_MARKER) + 1))
    )


def as_text(value: Column) -> Column:
    """Return the decoded content of a marked string, or compact JSON for other types. Nulls are preserved."""
    unmarked = regexp_replace(
        value,
        f'"{_NUMBER_MARKER}([^"]*+)"|("){STRING_MARKER}{_STRING_TAIL_PATTERN}',
        "$1$2$3",
    )
    return coalesce(
        as_string(value),
        as_number_text(value),
        bind_once(unmarked, _unescape_surrogate_pairs),
    )


def stringify_leaves(nested: Column) -> Column:
    """Convert a marked array or object to compact JSON, quoting its numbers and booleans as strings."""
    quoted = regexp_replace(nested, _NEXT_BOOLEAN_PATTERN, f'$1"{STRING_MARKER}$2"')
    return bind_once(
        regexp_replace(
            quoted, f'"[{STRING_MARKER}{_NUMBER_MARKER}]{_STRING_TAIL_PATTERN}', '"$1'
        ),
        _unescape_surrogate_pairs,
    )


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Unescape the surrogate pairs that the JSON parser emits for characters above U+FFFF."""

    def unescape_token(token: Column) -> Column:
        json_array = to_json(
            from_json(concat(lit("["), token, lit("]")), "array<string>")
        )
        return when(token.contains("\\uD"), btrim(json_array, lit("[]"))).otherwise(
            token
        )

    tokens = regexp_extract_all(text, lit(f'[^"]++|{_STRING_LITERAL_PATTERN}'), 0)
    return when(
        text.contains("\\uD"), array_join(transform(tokens, unescape_token), "")
    ).otherwise(text)


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a marked value: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _marked_type(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(STRING_MARKER + child.name, _marked_type(child.dataType))
                for child in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(StringType())
    return ALL_FIELDS_SCHEMA if isinstance(schema, MapType) else StringType()


def _parse_with_sentinel(text: Column, element_type: StructType | MapType) -> Column:
    """Add type markers to ``text`` and parse it as the first array element, followed by a sentinel.

    The sentinel's key is unmarked, so no input key can collide with it. Finding it in second position proves
    that the input was a single value with no trailing content.
    """
    if isinstance(element_type, StructType):
        element_type = StructType([*element_type, StructField("end", StringType())])
    schema = StructType(
        [
            StructField("pair", ArrayType(element_type)),
            StructField("flawed", StringType()),
        ]
    )
    marked = regexp_replace(text, '"' + _STRING_TAIL_PATTERN, f'"{STRING_MARKER}$1')
    marked = regexp_replace(marked, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return from_json(
        concat(lit('{"pair":['), marked, lit(',{"end":1}]}')), schema, _PARSER_OPTIONS
    )
