"""Parsing and type conversion for JSON with quoted or unquoted numbers and inconsistently typed fields.

A value is first read as its *wire type*, the declared type with untyped leaves, and then each leaf is cast
separately. A leaf that fails to cast becomes null without affecting the other fields.
"""

import json
from collections.abc import Collection, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    concat,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_END_SENTINEL = "end of the JSON text"
_MAX_NUMBER_LITERAL_LENGTH = 1_000
_CHUNK_BYTES = 1 << 20

_INTEGER_PATTERN = r"([+-]?[0-9]++)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"

# Accepted format for each leaf type. Only the capture group is cast, so time zone offsets are ignored.
_LEAF_PATTERNS = {
    BooleanType: r"(true|false)",
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,3})?)",
    DateType: rf"({_DATE_PATTERN}){_TIME_PATTERN}{_TIMEZONE_PATTERN}",
    TimestampNTZType: rf"({_DATE_PATTERN}{_TIME_PATTERN}){_TIMEZONE_PATTERN}",
}


def parse_container(text: Column) -> Column:
    """Parse ``text`` as a variant if it is exactly one well-formed JSON object or array; otherwise return null.

    Spark also rejects oversized values and, in most sessions, duplicate keys. Use ``simplified`` as a fallback.
    """
    # Spark's parser ignores trailing content after the first value. When the text is wrapped in an array ending
    # in a sentinel, trailing content either causes a syntax error or displaces the sentinel.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    valid_pairs = F.filter(
        array(wrapped.try_cast("array<variant>")),
        lambda pair: (array_size(pair) == 2)
        & (get(pair, 1).cast("string") == _END_SENTINEL),
    )
    return when(text.rlike(r"\A[ \t\r\n]*+[\[{]"), get(get(valid_pairs, 0), 0))


def simplified(text: Column, fields: Collection[str]) -> Column:
    """Re-serialise a well-formed JSON object or array, keeping only the last occurrence of each key in ``fields``.

    Returns null for any other input. This is a Python UDF, so apply it only to text that ``parse_container`` rejected.
    """

    @arrow_udf(StringType())
    def simplify_refused_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _simplify_json_in_chunks(texts, fields)

    return simplify_refused_json(text)


def _simplify_json_in_chunks(
    texts: pa.Array, fields: Collection[str]
) -> Iterator[pa.Array]:
    """Yield simplified JSON in input order, flushing at ``_CHUNK_BYTES`` to avoid buffering a whole batch's output."""
    chunk, chunk_bytes = [], 0
    for text in (value.as_py() for value in texts):
        result = _simplify_json(text, fields) if text else None
        chunk.append(result)
        chunk_bytes += len(result or "")
        if chunk_bytes >= _CHUNK_BYTES:
            yield pa.array(chunk, pa.string())
            chunk, chunk_bytes = [], 0
    if chunk:
        yield pa.array(chunk, pa.string())


def _simplify_json(text: str, fields: Collection[str]) -> str | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def serialize(value: Any) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f'"{key}":{serialize(item)}'
                    for key, item in value.items()
                    if key in fields
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        if isinstance(value, bytes):
            return (
                value.decode()
                if len(value) <= _MAX_NUMBER_LITERAL_LENGTH
                else f'"{value.decode()}"'
            )
        return json.dumps(value)

    try:
        # Keep numeric literals as raw bytes to avoid precision loss and parser length limits.
        parsed = json.loads(
            text,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=reject_constant,
        )
        return serialize(parsed) if isinstance(parsed, (dict, list)) else None
    except (ValueError, RecursionError):
        return None


def field_names(declared: DataType) -> set[str]:
    """Return the names of all fields in a data type, including nested fields."""
    if isinstance(declared, StructType):
        return {name for f in declared for name in (f.name, *field_names(f.dataType))}
    return (
        field_names(declared.elementType) if isinstance(declared, ArrayType) else set()
    )


def wire_type(declared: DataType, integer_leaf: DataType = StringType()) -> DataType:
    """Return ``declared`` with integer leaves replaced by ``integer_leaf`` and all other leaves by strings."""
    if isinstance(declared, StructType):
        return StructType(
            [StructField(f.name, wire_type(f.dataType, integer_leaf)) for f in declared]
        )
    if isinstance(declared, ArrayType):
        return ArrayType(wire_type(declared.elementType, integer_leaf))
    return integer_leaf if isinstance(declared, IntegralType) else StringType()


def convert_from_wire_type(value: Column, wire: DataType, declared: DataType) -> Column:
    """Convert ``value`` from its wire type to the declared type."""
    if wire == declared:
        return value
    if isinstance(declared, StructType):
        fields = [
            convert_from_wire_type(
                value[f.name], wire[f.name].dataType, f.dataType
            ).alias(f.name)
            for f in declared
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(declared, ArrayType):
        return transform(
            value,
            lambda element: convert_from_wire_type(
                element, wire.elementType, declared.elementType
            ),
        )
    if isinstance(wire, VariantType):
        # Casting the variant 7.0 to a string gives "7", so check its type to distinguish integers from decimals.
        value = when(
            schema_of_variant(value).isin("BIGINT", "STRING"), value.cast("string")
        )
    matches = regexp_extract_all(
        value, lit(rf"\A{_LEAF_PATTERNS[type(declared)]}\z"), 1
    )
    return get(matches, 0).try_cast(declared)
