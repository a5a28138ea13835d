"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so downstream filters and projections reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot
    inline generator output, so this uses a generator that yields exactly one row.
    """
    return F.explode_outer(F.array(expr))
