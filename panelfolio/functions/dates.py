"""Column expressions that label time periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, col, format_string, lit, when


def segment(date_col: str, cutoff: date) -> Column:
    """Label dates on or before the cutoff ``train`` and the rest ``test``."""
    return when(col(date_col) <= cutoff, "train").otherwise("test")


def year_and_all_spans(year_col: str) -> Column:
    """Return the two reporting periods a year rolls up into: the four-digit year and ``all``."""
    return array(format_string("%04d", year_col), lit("all"))
