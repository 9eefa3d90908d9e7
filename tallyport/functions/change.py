"""Day-over-day change of a total."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, signum, when

# Sentinel returned instead of a percentage when the previous total is zero.
CHANGE_FROM_ZERO = 999999.99


def pct_change(current: Column, previous: Column) -> Column:
    """Return the percent change between two integers, rounded half away from zero to two decimals.

    Equal totals return 0. A change from zero to any other value, including null, returns
    ``CHANGE_FROM_ZERO``. Rounding uses integer division, so ties such as 10.005 round
    consistently at every magnitude.
    """
    base = previous.cast("decimal(20,0)")
    delta = current.cast("decimal(20,0)") - base
    rounding_offset = signum(delta).cast("int") * F.abs(base)
    basis_points = call_function("div", delta * 20000 + rounding_offset, base * 2)
    return (
        when(previous == current, 0.0)
        .when(previous == 0, CHANGE_FROM_ZERO)
        .otherwise(basis_points / 100.0)
    )


def exceeds_threshold(change: Column, threshold: float) -> Column:
    """Check whether the absolute change strictly exceeds the threshold. Null returns false."""
    return coalesce(F.abs(change) > threshold, lit(False))
