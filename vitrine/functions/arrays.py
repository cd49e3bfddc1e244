"""Array expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, sequence, transform, when


def sub_array(array: Column | str, start: Column, length: Column) -> Column:
    """Return ``length`` elements from the 1-based index ``start``. The range must be within bounds.

    Use this instead of ``slice`` inside a lambda, where Spark would copy the whole array for every slice.
    """
    elements = transform(
        sequence(start - 1, start + length - 2), lambda index: get(array, index)
    )
    return when(length > 0, elements).otherwise(F.array())
