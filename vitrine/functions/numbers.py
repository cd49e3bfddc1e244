"""Brazilian currency (BRL) parsing and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    translate,
    try_divide,
    when,
)

from vitrine.schemas import MONEY

_PADDED_NUMBER = (
    r"\A\p{IsWhite_Space}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))\p{IsWhite_Space}*+\z"
)


def parse_brl(text: Column, strict: bool = False) -> Column:
    """Parse an amount such as ``R$ 1.234,56`` to 1234.56, rounded half up to cents.

    A dot is always a thousands separator, so ``12.50`` is 1250. Malformed input returns null, or fails the job if
    ``strict`` is set.
    """
    normalized = translate(replace(text, lit("R$")), ",.", ".")
    amount = regexp_extract(normalized, _PADDED_NUMBER, 1).try_cast(MONEY)
    if not strict:
        return amount
    parse_error = raise_error(concat(lit("Malformed amount in reais: "), text))
    return when(text.isNotNull(), coalesce(amount, parse_error))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def scale_down(value: Column, divisor: float) -> Column:
    """Cast ``value`` to double and divide by ``divisor``, returning null if it is not numeric."""
    return value.try_cast("double") / divisor


def zero_if_null(value: Column) -> Column:
    return coalesce(value, lit(0))


def list_length(array: Column) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return zero_if_null(array_size(array))
