"""DuckDB reference queries for the deterministic jobs in :mod:`panelfolio.queries.series`."""

from panelfolio.queries.shared_sql import (
    METRICS,
    SERIES,
    curves,
    prices,
    rounded,
    sharpe,
    build_query,
)

_CURVES = [SERIES, curves("curve", "series", "series_id")]

SERIES_METRICS = build_query(
    prices(),
    SERIES,
    f"SELECT series_id, {METRICS} FROM series LEFT JOIN market USING (date) GROUP BY series_id",
)

SERIES_GROWTH_DRAWDOWN = build_query(
    *_CURVES, "SELECT series_id, date, ret, growth, peak, drawdown FROM curve"
)

SERIES_ROLLING_SHARPE = build_query(
    *_CURVES,
    "SELECT series_id, date, rolling_mean, rolling_std, rolling_sharpe FROM curve",
)

DRAWDOWN_EPISODES = build_query(
    *_CURVES,
    """
under_water AS (
    SELECT series_id, date, drawdown,
           min(date) FILTER (drawdown >= -1e-12)
               OVER (PARTITION BY series_id ORDER BY date DESC) AS recovery_date
    FROM curve QUALIFY drawdown < -1e-12)""",
    """
spells AS (
    SELECT *, min(drawdown) OVER (PARTITION BY series_id, recovery_date) AS max_drawdown
    FROM under_water)""",
    """
SELECT series_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_months, max_drawdown,
       min(date) FILTER (drawdown - max_drawdown <= 1e-12) AS trough_date, recovery_date
FROM spells GROUP BY ALL""",
)

WALK_FORWARD_SELECTION = build_query(
    SERIES,
    f"""
candidates AS (
    SELECT year, series_id, count(ret) AS train_months, {rounded(sharpe())} AS train_sharpe
    FROM (SELECT DISTINCT year(date)::INT AS year FROM series)
    JOIN series ON year(date) BETWEEN year - 3 AND year - 1
    GROUP BY ALL HAVING count(ret) >= 24 AND min(ret) < max(ret))""",
    """
outcomes AS (
    SELECT year(date) AS year, series_id, count(ret) AS n, product(1 + ret) AS growth
    FROM series GROUP BY ALL)""",
    """
SELECT candidates.year,
       (row_number() OVER (PARTITION BY year ORDER BY train_sharpe DESC, series_id))::INT AS place,
       series_id, train_months, train_sharpe, coalesce(n, 0) AS test_months,
       coalesce(growth, 1) AS test_growth
FROM candidates LEFT JOIN outcomes USING (year, series_id) QUALIFY place <= 10""",
)

SHARPE_CORRELATION_FRONTIER = build_query(
    prices(),
    SERIES,
    f"""
figures AS (
    SELECT series_id, count(*) AS n_months, {rounded(sharpe())} AS sharpe,
           {rounded("corr(ret, market_ret)")} AS correlation
    FROM series JOIN market USING (date) WHERE ret IS NOT NULL AND market_ret IS NOT NULL GROUP BY ALL
    HAVING count(*) >= 12 AND min(ret) < max(ret) AND min(market_ret) < max(market_ret))""",
    """
SELECT *, NOT EXISTS (
    FROM figures rival WHERE rival.sharpe >= own.sharpe AND rival.correlation <= own.correlation
    AND (rival.sharpe > own.sharpe OR rival.correlation < own.correlation)) AS on_frontier
FROM figures own""",
)

SECURITY_METRICS = build_query(
    prices(),
    curves("curve", "prices", "permno"),
    f"""
SELECT permno, {METRICS}, last(growth ORDER BY date) FILTER (growth IS NOT NULL) AS growth,
       min(drawdown) AS max_drawdown
FROM curve JOIN market USING (date) GROUP BY permno""",
)
