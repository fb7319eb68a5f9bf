"""Expressions for double arrays whose length is known at planning time.

Unrolling the elements instead of using a higher-order function keeps them in whole-stage codegen.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from panelfolio.functions.numeric import quoted


def pack_columns(names: Iterable[str]) -> Column:
    """Pack the named columns into one array, which is empty if no names are given."""
    return expr(f"CAST(array({', '.join(map(quoted, names))}) AS ARRAY<DOUBLE>)")


def entries(name: str, width: int) -> list[str]:
    """Return SQL for each of an array's first ``width`` elements. Out-of-bounds elements are null."""
    return [f"get({quoted(name)}, {index})" for index in range(width)]


def compound_array_returns(name: str, width: int) -> Column:
    """Compute the product of ``1 + ret`` over an array, ignoring nulls, or 1 if there are no returns."""
    return expr(" * ".join(f"coalesce(1 + {ret}, 1D)" for ret in entries(name, width)))
