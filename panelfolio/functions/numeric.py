"""Helpers for missing values, rounding and floating-point comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, lit, rint, try_multiply, when

METRIC_DECIMALS = 3
COMPARISON_DECIMALS = 12
EPSILON = 1e-12


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Handles dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinity with null.

    Spark sorts NaN above every number, so all inputs go through this function before being compared.
    """
    value = f"try_cast({quoted(name)} AS DOUBLE)"
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def round_metric(value: Column | str) -> Column:
    """Round a reported metric, using half-even rounding."""
    return bround(value, METRIC_DECIMALS)


def round_for_comparison(value: Column | str) -> Column:
    """Return a sort key that ignores trailing digits, which vary with the order of a sum or product."""
    return rint(try_multiply(value, lit(10.0**COMPARISON_DECIMALS)))


def difference(left: str, right: str) -> Column:
    """Return ``left - right``, or exactly 0 if they differ only by floating-point error."""
    diff = col(left) - col(right)
    return when(F.abs(diff) <= EPSILON, 0.0).otherwise(diff)


def uniform_hash_sql(*values: object) -> str:
    """Return SQL for a uniform hash between 0 and 1. Unlike ``rand``, it is stable across task retries."""
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, values))}), 12) + 0.5D) / pow(2, 52))"
