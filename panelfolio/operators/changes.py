"""Change detection between two releases of the panels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, struct, when

from panelfolio.functions.numeric import quoted
from panelfolio.operators.cleaning import PANEL_KEY, Panels
from panelfolio.sources.tables import create_small_table


def changed_rows(old: Panels, new: Panels) -> DataFrame:
    """Union the :func:`panel_changes` of the price and ratio panels, labeled by ``source``."""
    prices = panel_changes(old.prices, new.prices)
    ratios = panel_changes(old.ratios, new.ratios)
    return prices.selectExpr("'prices' AS source", "*").union(
        ratios.selectExpr("'ratios'", "*")
    )


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two panels by key, returning ``change`` (added, removed or restated) and ``changed_columns``.

    Only columns present in both panels are compared. Null equals only null, NaN equals only NaN, and -0
    equals 0; strings must match exactly.
    """
    shared_cols = sorted(set(old.columns) & set(new.columns) - set(PANEL_KEY))
    before, after = (
        panel.select(*PANEL_KEY, struct(*map(quoted, shared_cols)).alias(side))
        for side, panel in [("before", old), ("after", new)]
    )
    diffs = [
        when(~col("before")[name].eqNullSafe(col("after")[name]), name)
        for name in shared_cols
    ]
    change = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'restated' END"
    diff_cols = when(
        col("change") == "restated", array_compact(array(*diffs))
    ).otherwise(array())
    return (
        before.join(after, PANEL_KEY, "full")
        .filter("NOT before <=> after")
        .withColumn("change", expr(change))
        .select(
            *PANEL_KEY,
            "change",
            diff_cols.cast("array<string>").alias("changed_columns")
        )
    )


def changed_ratios(old: Panels, new: Panels) -> DataFrame:
    """List each ``ratio`` column retained in only one release, labeled ``added`` or ``removed``."""
    changes = [
        (name, "added") for name in new.ratio_names if name not in old.ratio_names
    ]
    changes += [
        (name, "removed") for name in old.ratio_names if name not in new.ratio_names
    ]
    return create_small_table(
        new.ratios.sparkSession, changes, "ratio string, change string"
    )
