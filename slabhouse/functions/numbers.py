"""Arithmetic on decimal values stored as doubles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

# Digits more than this many places past the rounding scale are treated as floating-point error.
_GUARD_DECIMALS = 6
# Leaves headroom for a short formula within Spark's maximum decimal precision of 38 digits.
_EXACT_DECIMAL_TYPE = "decimal(27,12)"


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def round_half_away(value: Column, scale: int) -> Column:
    """Round a double half away from zero, including ties that are slightly off due to floating-point error."""
    return F.round(F.round(value, scale + _GUARD_DECIMALS), scale) + 0.0


def evaluate_as_decimal(formula: Callable[..., Column], *values: Column) -> Column:
    """Evaluate `formula` on doubles using decimal arithmetic, and return the nearest double.

    Comparing two such results is equivalent to comparing the underlying decimals.
    Falls back to double arithmetic if a value has too many digits for the decimal type.
    """
    decimals = [
        when(
            v.try_cast(_EXACT_DECIMAL_TYPE).cast("double") == v,
            v.try_cast(_EXACT_DECIMAL_TYPE),
        )
        for v in values
    ]
    return coalesce(formula(*decimals).cast("double"), formula(*values).cast("double"))


def mean_in_hundredths(total: Column, count: Column) -> Column:
    """Return the decimal mean `total / count` in integer hundredths, rounded half away from zero.

    Integer division is exact, whereas rounding a decimal quotient would round twice.
    """
    count = count.cast("int")
    magnitude = call_function("div", F.abs(total) * 200 + count, count * 2)
    return when(total < 0, -magnitude).otherwise(magnitude)
