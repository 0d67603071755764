"""Arithmetic expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000


def as_double(value: Column | str) -> Column:
    """Cast a column, given as an expression or by name, to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is 0."""
    return F.try_divide(as_double(numerator), denominator)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part * 100 / total``, with the same null handling as :func:`safe_divide`."""
    return F.try_divide(as_double(part) * 100, total)


def round_half_away(value: Column, decimals: int) -> Column:
    """Round a double based on its binary value, with ties rounded away from zero.

    ``F.round(value, decimals)`` uses the double's shortest decimal representation instead, so it rounds 1.005 (actually
    1.00499...) to 1.01. Scaling first avoids that, which matters when a report ranks on the result.
    """
    scale = 10**decimals
    return F.round(value * scale) / scale


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to an inclusive range, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def add_known(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does. The result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def sum_micros(amount: Column | str) -> Column:
    """Sum amounts in micros exactly, using a decimal because a large shop's total overflows a bigint."""
    return F.sum(
        (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(28,0)")
    )


def from_micros(amount: Column | str) -> Column:
    """Convert micros (millionths of a currency unit) to currency units."""
    return as_double(amount) / MICROS_PER_UNIT
