"""Helpers for minutes, money and numeric string parsing. Monetary amounts are always decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    format_number,
    greatest,
    lit,
    when,
    zeroifnull,
)

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
RATE = "decimal(18,4)"


def whole_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounding toward positive infinity. Nulls are preserved."""
    return ceil(seconds / 60).cast("bigint")


def is_digits(text: Column, at_most: int | None = None) -> Column:
    """Return whether the text is non-empty and contains only ASCII digits."""
    return text.rlike(rf"\A[0-9]{{1,{at_most or ''}}}\z")


def minutes_cell(text: Column) -> Column:
    """Parse a usage file's minutes value; return null unless it consists of 1 to 9 digits."""
    return when(is_digits(text, at_most=9), text.try_cast("bigint"))


def number_or_zero(text: Column) -> Column:
    """Parse a user-entered number with up to 9 integer digits and 4 decimals, defaulting to 0."""
    is_valid = text.rlike(r"\A[0-9]{1,9}(\.[0-9]{1,4})?\z")
    return when(is_valid, text).otherwise("0").cast(RATE)


def whole_number_or_zero(text: Column) -> Column:
    """Parse with :func:`number_or_zero` and truncate to an integer."""
    return number_or_zero(text).cast("bigint")


def overage_minutes(total: Column, included: Column) -> Column:
    """Return the minutes exceeding the included allowance, floored at 0."""
    return greatest(total - included, lit(0))


def round_to_cents(amount: Column) -> Column:
    """Round to cents, with ties away from zero; return null if the result overflows ``MONEY``."""
    return F.round(amount, 2).try_cast(MONEY)


def money_total(amounts: Column) -> Column:
    """Sum an array of amounts, treating null elements and null arrays as 0."""

    def add(acc: Column, amount: Column) -> Column:
        return (acc + zeroifnull(amount)).cast(MONEY_SUM)

    return zeroifnull(aggregate(amounts, lit(0).cast(MONEY_SUM), add))


def format_money(amount: Column | str) -> Column:
    """Format an amount like ``1,234.50``, regardless of locale."""
    return format_number(amount, 2)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(value))
