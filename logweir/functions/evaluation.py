"""Helpers to prevent Spark from re-evaluating expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row, regardless of how many downstream filters and projections use it.

    Predicate pushdown inlines a projected expression into each filter, but a generator acts as an
    optimization barrier. Use the result as a top-level expression in `select` or `withColumn`.
    """
    return F.explode(F.array(expr))
