"""Column expressions for measure aggregations and reporting periods."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, lit, trunc

from tallyport.layout import day_column, measure_columns
from tallyport.settings import RECURRING_FEED


def sum_or_zero(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def measure_total(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of the measures in ``columns``, treating nulls as 0."""
    terms = [f"coalesce({name}, 0)" for name in measure_columns(columns)]
    return F.expr(" + ".join(["0L", *terms]))


def day_value(columns: Sequence[str]) -> Column:
    """Return the date column among ``columns``, or a null date if there is none."""
    return F.expr(day_column(columns) or "CAST(NULL AS DATE)")


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month").alias("month_start")


def is_recurring() -> Column:
    return F.col("feed") == RECURRING_FEED


def in_both_feeds() -> Column:
    """Aggregate to true if the group has rows from both the history and recurring feeds."""
    return bool_or(is_recurring()) & ~bool_and(is_recurring())


def has_conflicting_values(columns: Sequence[str]) -> Column:
    """Aggregate to true if any of these int columns has multiple distinct values, counting null."""
    null_safe_exprs = (f"coalesce({name}, {2**31})" for name in columns)
    return F.expr(" OR ".join(f"min({expr}) < max({expr})" for expr in null_safe_exprs))
