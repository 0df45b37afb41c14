"""Predicates, merging and canonical serialization for JSON strings. Null and malformed JSON never match or raise."""

import json
from collections.abc import Iterator, Mapping
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    encode,
    exists,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    lower,
    ltrim,
    map_zip_with,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cardcensus.functions.values import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark returns JSON strings unquoted, which makes them indistinguishable from numbers. Each scalar is therefore first
# rewritten as a type-tagged string: "text" becomes ":text", and 12 or null becomes "12:" or "null:".
_SCALAR_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?|([^\s\[\]{},:"]++)'
_TAGGED_SCALAR_REPLACEMENT = '"$2:$1"'
_NUMBER_PATTERN = r"\A(-?)([0-9]++)\.?([0-9]*+)[eE]?([-+]?[0-9]*+):"

# Characters with a short JSON escape sequence, and a pattern for characters that need no escaping.
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "\b": "b",
    "\f": "f",
    "\n": "n",
    "\r": "r",
    "\t": "t",
}
_UNESCAPED_CHAR_PATTERN = r"[ !#-\[\]-~]"


def has_key(json_col: Column | str, key: str) -> Column:
    """Return true if the JSON is an object with the top-level ``key``, even if its value is null."""
    return (
        _may_contain_key(json_col, key)
        & array_contains(json_object_keys(json_col), key)
        & _is_object(json_col)
    )


def contains(json_col: Column | str, pattern: object) -> Column:
    """Return true if the JSON contains ``pattern``, a JSON value given as a Python object. The result is never null.

    An object matches if it has every key of the pattern and each value contains the pattern's value. An array
    matches if each element of the pattern is contained in one of its elements. A scalar matches only an equal
    scalar: numbers are compared by exact value and never equal strings. Types must match, except that a
    top-level array also contains its scalar elements. For duplicate keys, the last value wins.

    The pattern compiles to a single expression that parses only the nesting levels it references. VARIANT isn't
    used because it rejects duplicate keys and rounds long numbers. Spark treats JSON nested over 1000 levels
    deep as malformed, and needs up to two analyzer passes for each level of the pattern.
    """

    def matches_pattern(root: Column) -> Column:
        is_scalar = not isinstance(pattern, Mapping | list)
        return (
            _value_contains(root, pattern) | _value_contains(root, [pattern])
            if is_scalar
            else _value_contains(root, pattern)
        )

    tagged_json = concat(
        lit("["),
        regexp_replace(json_col, _SCALAR_PATTERN, _TAGGED_SCALAR_REPLACEMENT),
        lit("]"),
    )
    prefilters = (
        _may_contain_key(json_col, literal)
        for literal in dict.fromkeys(_iter_pattern_strings(pattern))
    )
    return reduce(
        and_,
        [
            *prefilters,
            bind_once(get(_parse_array(tagged_json), 0), matches_pattern),
            _is_valid_json(json_col),
        ],
    ).eqNullSafe(True)


def merge_objects(base: Column, overrides: Column) -> Column:
    """Shallow-merge two JSON objects. Values in ``overrides`` win, including nulls, whose keys are kept."""
    base_map, overrides_map = (
        coalesce(
            from_json(json_col, "map<string, variant>", _STRICT_JSON_OPTIONS),
            create_map().cast("map<string, variant>"),
        )
        for json_col in (base, overrides)
    )
    return to_json(
        map_zip_with(base_map, overrides_map, lambda _, old, new: coalesce(new, old))
    )


def to_canonical_json(value: Column, data_type: DataType) -> Column:
    """Serialize nested strings and integers to the canonical JSON used for checksums.

    Keys are sorted, nulls are kept, commas and colons are followed by a space, and all but printable ASCII is escaped.
    """
    if isinstance(data_type, StructType):
        members = (
            concat(
                lit(f"{json.dumps(name)}: "),
                to_canonical_json(value[name], data_type[name].dataType),
            )
            for name in sorted(data_type.names)
        )
        serialized = when(
            value.isNotNull(), concat(lit("{"), concat_ws(", ", *members), lit("}"))
        )
    elif isinstance(data_type, ArrayType):
        elements = transform(
            value, lambda element: to_canonical_json(element, data_type.elementType)
        )
        serialized = concat(lit("["), array_join(elements, ", "), lit("]"))
    elif isinstance(data_type, StringType):
        segments = transform(
            regexp_extract_all(value, lit(f"(?s){_UNESCAPED_CHAR_PATTERN}+|."), 0),
            _escape_segment,
        )
        escaped = when(
            value.rlike(rf"\A{_UNESCAPED_CHAR_PATTERN}*\z"), value
        ).otherwise(array_join(segments, ""))
        serialized = concat(lit('"'), escaped, lit('"'))
    else:
        serialized = value.cast("string")
    return coalesce(serialized, lit("null"))


def _escape_segment(piece: Column) -> Column:
    """Escape a single special character, or return a run of plain characters unchanged."""
    escaped = when(piece.rlike(_UNESCAPED_CHAR_PATTERN), piece)
    for char, escape_char in _SHORT_ESCAPES.items():
        escaped = escaped.when(piece == char, f"\\{escape_char}")
    return escaped.otherwise(
        regexp_replace(lower(F.hex(encode(piece, "UTF-16BE"))), "(....)", r"\\u$1")
    )


def _may_contain_key(json_col: Column | str, key: str) -> Column:
    """Prefilter cheaply so that most rows skip parsing: a key must appear either verbatim or escaped."""
    return F.contains(json_col, lit(key)) | F.contains(json_col, lit("\\"))


def _is_object(json_col: Column | str) -> Column:
    return regexp_like(json_col, lit(r"\A\s*\{")) & _is_valid_json(json_col)


def _is_valid_json(json_col: Column | str) -> Column:
    # Spark stops parsing after the first value, so it would accept '{} junk'. Wrap the input in an array,
    # followed by a sentinel that the input cannot forge, and require the sentinel to be the second element.
    sentinel = xxhash64(json_col).cast("string")
    return get(
        _parse_array(concat(lit("["), json_col, lit(',"'), sentinel, lit('"]'))), 1
    ).eqNullSafe(sentinel)


def _parse_array(json_array: Column) -> Column:
    """Parse a JSON array, unescaping strings and leaving other elements as JSON. Return null for any other input."""
    return from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS)


def _value_contains(value: Column, pattern: object) -> Column:
    """Check whether a JSON value with type-tagged scalars contains ``pattern``."""
    if isinstance(pattern, Mapping):
        field_conditions = [
            _value_contains(_get_field(value, f":{key}"), subpattern)
            for key, subpattern in pattern.items()
        ]
        return (
            reduce(and_, field_conditions)
            if field_conditions
            else value.startswith("{")
        )
    if isinstance(pattern, list):
        element_conditions = [
            _any_element_contains(_parse_array(value), subpattern)
            for subpattern in pattern
        ]
        return (
            reduce(and_, element_conditions)
            if element_conditions
            else value.startswith("[")
        )
    if isinstance(pattern, str):
        return value == f":{pattern}"
    if isinstance(pattern, bool | None):
        return value == f"{json.dumps(pattern)}:"
    return bind_once(
        value, lambda number: _equals_number(number, Decimal(str(pattern)))
    )


def _get_field(value: Column, key: str) -> Column:
    return from_json(value, StructType([StructField(key, StringType())]))[key]


def _any_element_contains(elements: Column, pattern: object) -> Column:
    return exists(elements, lambda element: _value_contains(element, pattern))


def _equals_number(value: Column, expected: Decimal) -> Column:
    """Compare arbitrary-precision numbers by sign, significant digits and order of magnitude."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(value, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = concat(integer_part, fraction)
    expected_digits = "".join(map(str, expected.as_tuple().digits)).strip("0")
    same_digits = (integer_part != "") & (btrim(digits, lit("0")) == expected_digits)
    leading_digit_place = length(ltrim(digits, lit("0"))) - length(fraction) - 1
    exponent_value = when(exponent == "", 0).otherwise(exponent.try_cast("long"))
    same_sign_and_magnitude = ((sign == "-") == expected.is_signed()) & (
        exponent_value == expected.adjusted() - leading_digit_place
    )
    return same_digits & same_sign_and_magnitude if expected_digits else same_digits


def _iter_pattern_strings(pattern: object) -> Iterator[str]:
    """Recursively yield all keys and string values in a pattern."""
    if isinstance(pattern, str):
        yield pattern
    elif isinstance(pattern, Mapping | list):
        for subpattern in (
            [*pattern, *pattern.values()] if isinstance(pattern, Mapping) else pattern
        ):
            yield from _iter_pattern_strings(subpattern)
