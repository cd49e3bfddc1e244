"""Expressions for tokenising free text, matching substrings and handling missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    sort_array,
    transform,
    when,
)

# Strings that spreadsheet and dataframe tools use to represent a missing value.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(cell: Column) -> Column:
    """Replace exact matches of a missing-value token with null, leaving other values unchanged."""
    return when(~cell.isin(*MISSING_VALUE_TOKENS), cell)


def first_word(text: Column) -> Column:
    """Return the first token delimited by Unicode whitespace, or null for blank text."""
    return regexp_substr(text, lit(r"\P{IsWhite_Space}+"))


def contains_marker(text: Column, marker: str) -> Column:
    """Return whether ``text`` contains ``marker`` (case-insensitive); false for null text."""
    return coalesce(lower(text).contains(marker.lower()), lit(False))


def word_set(text: Column) -> Column:
    """Return the distinct lower-case alphanumeric tokens, sorted so that equal sets compare equal."""
    words = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(transform(words, lower)))
