"""Expressions for extracting identifiers from the API's resource URIs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)


def last_segment(uri: Column) -> Column:
    """The last path segment as text: ``/api/v1/cliente/77/`` gives ``77``."""
    return substring_index(btrim(uri, lit("/")), "/", -1)


def product_id(uri: Column) -> Column:
    """Extract the numeric ID after ``/produto/``; null if it is missing or overflows a bigint."""
    return get(regexp_extract_all(uri, lit("/produto/([0-9]+)"), 1), 0).try_cast(
        "bigint"
    )


def natural_sort_key(uri: Column) -> Column:
    """Return the numbers in a file name as an array sort key, so that ``page_9`` sorts before ``page_10``."""
    file_name = regexp_replace(last_segment(uri), "%[0-9A-Fa-f]{2}", " ")
    return regexp_extract_all(file_name, lit("[0-9]{1,18}"), 0).cast("array<bigint>")
