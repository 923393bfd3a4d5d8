"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator that emits one row per input row, for `select` or `withColumn`.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate. It never inlines a generator.
    """
    return explode(array(expr))
