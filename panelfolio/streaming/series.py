"""Streaming risk metrics for monthly return series that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from panelfolio.functions.statistics import MONTHS_PER_YEAR
from panelfolio.operators.curves import clean_series, drawdown, latest_value
from panelfolio.sources.changelog import merge_by_latest_batch
from panelfolio.sources.tables import SERIES_FEED_COLUMNS, to_schema_string
from panelfolio.streaming.feeds import StreamJob

RISK_METRIC_COLUMNS = [
    "n_months",
    "last_date",
    "growth",
    "peak",
    "drawdown",
    "max_drawdown",
    "sharpe",
]

# The last four columns are running aggregates that allow incremental updates without rereading history.
RISK_SCHEMA = (
    "series_id bigint, n_months bigint, last_date date, growth double, peak double, drawdown double, "
    "max_drawdown double, sharpe double, mean double, squares double, lowest double, highest double"
)


class SeriesRiskJob(StreamJob):
    """Maintains each series' growth, drawdown and Sharpe ratio in the ``risk`` table.

    Months after a series' latest month are merged incrementally into its stored state. A late month can
    change an earlier peak, so the affected series is fully recomputed from ``history``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._latest = merge_by_latest_batch(["series_id"])
        self._history = self.table(
            "history", to_schema_string(SERIES_FEED_COLUMNS), clean_series, "series_id"
        )
        self._risk = self.table(
            "risk", f"{RISK_SCHEMA}, batch_id int", self._latest, "series_id"
        )

    def prepare(self, series: DataFrame) -> DataFrame:
        return series.select(*SERIES_FEED_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.append(batch_df, batch_id)
        min_dates = batch_df.groupBy("series_id").agg(F.min("date").alias("earliest"))
        stored_risk = self._latest(
            self._risk.changes(batch_id - 1).join(min_dates, "series_id", "semi")
        )
        previous_state = stored_risk.selectExpr("series_id", "struct(*) AS before")
        affected_series = self.for_this_batch(
            min_dates.join(previous_state, "series_id", "left").selectExpr(
                "series_id",
                "before",
                "(earliest <= before.last_date) IS TRUE AS is_late",
            )
        )
        returns = clean_series(batch_df).join(
            affected_series.filter("NOT is_late"), "series_id"
        )
        if not (late_series := affected_series.filter("is_late")).isEmpty():
            full_history = clean_series(
                self._history.changes(batch_id).join(late_series, "series_id", "semi")
            )
            returns = returns.unionByName(full_history, allowMissingColumns=True)
        self._risk.append(
            _update_risk_state(returns).withColumn("batch_id", lit(batch_id)),
            batch_id,
            is_merged=True,
        )

    def result(self) -> DataFrame:
        return self._risk.read().select("series_id", *RISK_METRIC_COLUMNS)


def _update_risk_state(returns: DataFrame) -> DataFrame:
    """Merge each series' new monthly returns with its previous state in the nullable ``before`` column."""
    curves = drawdown(
        returns, ["series_id"], start=(col("before.growth"), col("before.peak"))
    )
    batch_stats = curves.groupBy("series_id").agg(
        expr("any_value(before) AS before"),
        expr("coalesce(max(before.n_months), 0) AS n_before"),
        expr("count(ret) AS n"),
        *[latest_value(name).alias(name) for name in ("date", "growth", "peak")],
        expr("min(drawdown) AS max_drawdown"),
        expr("avg(ret) AS mean"),
        expr("count(ret) * var_pop(ret) AS squares"),
        expr("min(ret) AS lowest"),
        expr("max(ret) AS highest"),
    )
    mean_delta = "(mean - before.mean)"
    batch_weight = "try_divide(n, n_before + n)"
    between_group_squares = f"{mean_delta} * {mean_delta} * n_before * {batch_weight}"
    stddev = "IF(lowest < highest, sqrt(squares / (n_months - 1)), NULL)"
    return batch_stats.selectExpr(
        "series_id",
        "n_before + n AS n_months",
        "coalesce(date, before.last_date) AS last_date",
        "coalesce(growth, before.growth) AS growth",
        "coalesce(peak, before.peak) AS peak",
        "least(max_drawdown, before.max_drawdown) AS max_drawdown",
        f"coalesce(before.mean + {mean_delta} * {batch_weight}, mean, before.mean) AS mean",
        f"coalesce(before.squares + squares + {between_group_squares}, squares, before.squares) AS squares",
        "least(lowest, before.lowest) AS lowest",
        "greatest(highest, before.highest) AS highest",
    ).selectExpr(
        "*",
        "try_divide(growth - peak, peak) AS drawdown",
        f"try_divide(mean, {stddev}) * sqrt({MONTHS_PER_YEAR}) AS sharpe",
    )
