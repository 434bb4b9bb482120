"""Guards for floating-point columns. Spark sorts NaN above every number, so ``NaN > 0`` is true."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite; return null for null input."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that it never satisfies a comparison and is ignored by ``max``."""
    return F.nanvl(value, F.lit(None).cast("double"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers exactly, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide like ``floor_div``, but round up."""
    return floor_div(dividend + divisor - 1, divisor)
