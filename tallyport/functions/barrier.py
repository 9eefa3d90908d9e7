"""Optimization barrier that prevents re-evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters reference it.

    Predicate pushdown inlines the expressions a filter references, but Spark cannot push such
    a filter through a generator. Use at most one barrier per projection.
    """
    return explode(array(expr))
