"""Aggregates over monthly returns. They ignore nulls and return null when a statistic is undefined.

A constant series is detected by comparing its min and max, because floating-point error can
leave its computed standard deviation slightly above 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_samp,
    expr,
    lit,
    product,
    try_divide,
)

MONTHS_PER_YEAR = 12


def _zero_if_constant(name: str, min_count: int, formula: str) -> Column:
    return expr(f"""CASE WHEN count({name}) < {min_count} THEN NULL
                 WHEN min({name}) = max({name}) THEN 0D
                 ELSE {formula} END""")


def return_std(name: str = "ret") -> Column:
    """Compute the sample standard deviation, not annualised."""
    return _zero_if_constant(name, 2, f"stddev_samp({name})")


def annual_sharpe(name: str = "ret") -> Column:
    """Compute the annualised Sharpe ratio, ``mean / sample std * sqrt(12)``, with no risk-free rate."""
    return try_divide(avg(name), return_std(name)) * MONTHS_PER_YEAR**0.5


def return_skew(name: str = "ret") -> Column:
    """Compute bias-corrected sample skewness. Spark's ``skewness`` is the population form."""
    n = f"double(count({name}))"
    return _zero_if_constant(
        name, 3, f"skewness({name}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    )


def return_kurtosis(name: str = "ret") -> Column:
    """Compute bias-corrected sample excess kurtosis. Spark's ``kurtosis`` is the population form."""
    n = f"double(count({name}))"
    formula = (
        f"(({n} + 1) * kurtosis({name}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"
    )
    return _zero_if_constant(name, 4, formula)


def correlation(left: str, right: str) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant."""
    return try_divide(covar_samp(left, right), return_std(left) * return_std(right))


def compound_growth(name: str = "ret") -> Column:
    """Compute the product of ``1 + ret``, or 1 if there are no returns."""
    return coalesce(product(col(name) + 1), lit(1.0))
