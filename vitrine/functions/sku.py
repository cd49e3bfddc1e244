"""Expressions for parsing SKUs of the form ``BASE``, ``BASE-Size`` or ``BASE-Colour-Size``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lower,
    regexp_extract,
    split,
    substring_index,
    when,
)

# Garment sizes recognised in a SKU: letter sizes, one-size codes and numeric sizes.
SIZES = ("pp", "p", "m", "g", "gg", "xg", "un", "u", "36", "38", "40", "42", "44", "46")

_SIZE_TOKEN = rf"(?i)-({'|'.join(SIZES)})(?=-|\z)"


def extract_base_code(sku: Column) -> Column:
    """Return the first token, which is never treated as a size."""
    return substring_index(sku, "-", 1)


def has_size(sku: Column) -> Column:
    return sku.rlike(_SIZE_TOKEN)


def size(sku: Column) -> Column:
    """Return the first size token after the base code, in lower case."""
    return when(has_size(sku), lower(regexp_extract(sku, _SIZE_TOKEN, 1)))


def extract_colour(sku: Column) -> Column:
    """Return the text between the base code and the size, preserving hyphens and case; null if there is no size."""
    before_size = get(split(sku, _SIZE_TOKEN, 2), 0)
    return when(has_size(sku), get(split(before_size, "-", 2), 1))
