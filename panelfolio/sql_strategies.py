"""SQL-defined strategies, and table functions (UDTFs) that let them score securities in Python.

The UDTF input is partitioned by rebalance date and by either security or lane (a group of securities). Each
partition therefore holds both lookback windows of a security, and no task needs an entire snapshot.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from string import Formatter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udtf

from panelfolio.operators.snapshots import Snapshots
from panelfolio.strategies import Strategy, tilt_weights

TABLES = ("securities", "universe", "prices", "ratios", "lookbacks", "lanes")


def sql_strategy(query: str) -> Strategy:
    """Create a strategy from a SQL query that returns ``buy_date``, ``permno`` and ``weight``.

    Reference snapshot tables with placeholders such as ``{securities}``. Only referenced tables are built.
    """
    table_names = {
        name for _, name, _, _ in Formatter().parse(query) if name is not None
    }
    if unknown := table_names - set(TABLES):
        raise ValueError(
            f"Snapshots have {', '.join(TABLES)}, but not {', '.join(sorted(unknown))}"
        )

    def strategy(snapshots: Snapshots) -> DataFrame:
        tables = {name: getattr(snapshots, name) for name in table_names}
        return snapshots.windows.sparkSession.sql(query, **tables)

    return strategy


def register_scorer(
    spark: SparkSession,
    name: str,
    score_fn: Callable[[pa.Table, pa.Table], float | None],
) -> None:
    """Make ``name(TABLE({lookbacks}) PARTITION BY (buy_date, permno))`` give each one's ``score``.

    ``score`` gets a security's price rows and its ratio rows, oldest first, with the columns of both panels.
    It costs a Python call per rebalance and security, so it is for what SQL can't say.

    Spark's own cost per partition is far higher than that call's. So with many securities, write
    ``name(TABLE({lanes}) PARTITION BY (buy_date, _lane))``, which gives the same scores.
    """
    output_schema = pa.schema(
        {"buy_date": pa.date32(), "permno": pa.int64(), "score": pa.float64()}
    )

    def split_by_permno(
        permnos: pa.Array, rows: pa.Table, panel: str
    ) -> Iterator[pa.Table]:
        panel_rows = rows.filter(pc.equal(rows["panel"], panel))
        offsets = (
            panel_rows["permno"].to_numpy().searchsorted(permnos.to_numpy()).tolist()
        )
        return (
            panel_rows.slice(start, end - start)
            for start, end in pairwise([*offsets, len(panel_rows)])
        )

    @arrow_udtf(returnType="buy_date date, permno bigint, score double")
    class Scorer:
        def __init__(self):
            self.batches = []

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            self.batches.append(rows)
            return iter(())

        def terminate(self) -> Iterator[pa.Table]:
            if not self.batches:
                return
            sort_keys = [("permno", "ascending"), ("date", "ascending")]
            rows = pa.Table.from_batches(self.batches).sort_by(sort_keys)
            partition_col = "_lane" if "_lane" in rows.schema.names else "permno"
            if any(
                len(rows[column].unique()) > 1 for column in ("buy_date", partition_col)
            ):
                raise ValueError(
                    f"The table of {name} must be partitioned by buy_date and {partition_col}"
                )
            permnos = rows["permno"].unique()
            scores = map(
                score_fn,
                split_by_permno(permnos, rows, "prices"),
                split_by_permno(permnos, rows, "ratios"),
            )
            yield pa.table(
                [rows["buy_date"][: len(permnos)], permnos, list(scores)],
                schema=output_schema,
            )

    spark.udtf.register(name, Scorer)


def scored_profit_tilt(snapshots: Snapshots) -> DataFrame:
    """Compute :func:`~panelfolio.strategies.profit_tilt` with a UDTF, as an example for custom scorers."""
    has_roa = "roa" in snapshots.ratio_names

    def profit_and_trend(prices: pa.Table, ratios: pa.Table) -> float:
        mean_roa = pc.mean(ratios["roa"]).as_py() if has_roa else 0.0
        return mean_roa + (pc.mean(prices["ret"]).as_py() or 0.0)

    register_scorer(
        snapshots.windows.sparkSession, "profit_and_trend", profit_and_trend
    )
    input_sql = f"SELECT buy_date, _lane, permno, panel, date, ret{', roa' if has_roa else ''} FROM {{lanes}}"
    scores_sql = f"SELECT * FROM profit_and_trend(TABLE({input_sql}) PARTITION BY (buy_date, _lane))"
    return tilt_weights(snapshots, sql_strategy(scores_sql)(snapshots))
