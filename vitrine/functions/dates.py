"""Expressions for calendar month arithmetic and Portuguese date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    lit,
    lower,
    map_from_arrays,
    replace,
    sequence,
    transform,
    trunc,
    try_element_at,
    when,
)

# Portuguese month names in calendar order, without accents.
MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "marco",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)


def month_number(name: Column, fold_accents: bool = True) -> Column:
    """Map a full month name (case-insensitive) to ``'01'`` through ``'12'``, or null if it is not recognised.

    ``março`` is recognised only when ``fold_accents`` is enabled.
    """
    normalized_name = (
        replace(lower(name), lit("ç"), lit("c")) if fold_accents else lower(name)
    )
    month_numbers = [f"{number:02}" for number in range(1, 13)]
    return try_element_at(
        map_from_arrays(lit(list(MONTH_NAMES)), lit(month_numbers)), normalized_name
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from a four-digit year, two-digit month and one- or two-digit day; null if it is invalid."""
    iso_date = concat(year, lit("-"), month, lit("-"), day)
    return when(
        year.rlike(r"\A(?!0000)[0-9]{4}\z") & day.rlike(r"\A[0-9]{1,2}\z"), iso_date
    ).try_cast("date")


def month_start(timestamp: Column) -> Column:
    """Truncate a date or local timestamp to the first day of its month, without time zone conversion."""
    return trunc(timestamp.cast("date"), "month")


def month_index(date: Column) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def month_range(start: Column, end: Column) -> Column:
    """Return an array of all month starts from ``start`` to ``end``, inclusive."""
    offsets = sequence(lit(0), month_index(end) - month_index(start))
    return transform(offsets, lambda offset: add_months(start, offset))
