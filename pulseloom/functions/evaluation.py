"""Prevent the optimizer from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so downstream filters and joins reuse its value instead of recomputing it.

    Predicate pushdown inlines a projected expression at every reference in the predicate. The
    optimizer cannot do this through a generator such as ``explode``.
    """
    return explode(array(expr))
