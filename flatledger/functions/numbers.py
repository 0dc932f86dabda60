"""Column expressions for lenient numeric parsing and exact rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, signum, when

# Matches a plain decimal number. Spark's cast alone would also accept "12F", "NaN" and "0x1p3".
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Fast path: nearly all integers match this pattern and can be cast directly.
_SHORT_INTEGER_PATTERN = r"\A\d{1,9}\z"


def lenient_double(text: Column) -> Column:
    """Parse a string as a double, returning 0 if it is invalid or out of range."""
    parsed = text.try_cast("double")
    return when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(parsed) < math.inf), parsed
    ).otherwise(0.0)


def lenient_int(text: Column) -> Column:
    """Parse like :func:`lenient_double` and truncate toward zero; null on 32-bit overflow."""
    truncated_double = lenient_double(text).try_cast("int")
    return when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        truncated_double
    )


def round_half_up(value: Column, decimals: int = 0) -> Column:
    """Round a double to ``decimals`` places by scaling it, with ties rounded away from zero.

    Spark's ``round`` works on the decimal representation, which is slower and gives a different
    result when the double is just below a tie, as 1.005 is.
    """
    scale = 10.0**decimals
    scaled = value * scale if decimals else value
    nearest = rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    rounded = when(is_tie, scaled + signum(scaled) * 0.5).otherwise(nearest)
    return rounded / scale if decimals else rounded


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value_col = col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(when(condition, value_col)))
