"""Variance and covariance aggregates that return exactly 0 for constant columns.

The built-in versions accumulate floating-point error when merging partial aggregates across tasks,
which could be mistaken for real variation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def variance(column: str) -> Column:
    return expr(f"IF(min({column}) = max({column}), 0D, var_pop({column}))")


def covariance(a: str, b: str) -> Column:
    return expr(
        f"IF(min({a}) = max({a}) OR min({b}) = max({b}), 0D, covar_pop({a}, {b}))"
    )
