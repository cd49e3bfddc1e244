"""Expressions for parsing CSV text with an unknown number of columns and normalising its header names.

Spark's CSV reader requires a single schema for all files; these expressions require no schema. The regexes use
possessive quantifiers, so they run in linear time and constant stack space on cells of any length.
"""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

_CELL = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD = rf"(?:\A\uFEFF)?+(?!\A\uFEFF)(?=[^\r\n])({_CELL}(?:,{_CELL})*+)"
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_LINE_WITH_OPEN_QUOTE = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def ends_within_quotes(line: Column, begins_within_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted cell. A quote within an unquoted cell is treated as a literal."""
    prefixed_line = concat(lit('"'), line) if begins_within_quotes else line
    return when(
        line.contains('"'), prefixed_line.rlike(_LINE_WITH_OPEN_QUOTE)
    ).otherwise(begins_within_quotes)


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records, dropping line endings and the byte-order mark."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def header_record(text: Column) -> Column:
    """Return the first record of ``split_records`` without scanning the rest, or null if there is none."""
    return nullif(regexp_extract(text, _RECORD, 1), lit(""))


def cells(record: Column) -> Column:
    """Split a record into unquoted cells, preserving whitespace."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1), _unquote
    )


def _unquote(cell: Column) -> Column:
    inner = substring(cell, lit(2), length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)


def normalize_name(raw_name: str) -> str:
    """Convert a header name to ASCII snake case: ``Mês`` becomes ``mes``, ``Price (BRL)`` becomes ``price_brl``."""
    unaccented = "".join(filter(str.isascii, unicodedata.normalize("NFKD", raw_name)))
    return re.sub("[^a-z0-9_]", "", "_".join(unaccented.lower().split()))


def normalize_names(raw_names: Column) -> Column:
    """Apply ``normalize_name`` to each name in a header. Uses a Python UDF because Spark cannot decompose Unicode."""

    @arrow_udf(ArrayType(StringType()))
    def normalize_headers(headers: pa.Array) -> pa.Array:
        names = [
            [normalize_name(raw_name) for raw_name in header]
            for header in headers.to_pylist()
        ]
        return pa.array(names, pa.list_(pa.string()))

    return normalize_headers(raw_names)
