"""DuckDB SQL equivalents of the jobs in :mod:`panelfolio.queries.market` that have exact results."""

from panelfolio.queries.shared_sql import (
    EQUAL_WEIGHTS,
    METRICS,
    RETURNS,
    TRAINING_CUTOFF_SQL,
    curves,
    panels,
    periods,
    prices,
    schedule,
    snapshots,
    build_query,
)

_SANITY_RUN = [
    panels(TRAINING_CUTOFF_SQL),
    snapshots(schedule(1, 1, 1)),
    EQUAL_WEIGHTS,
    RETURNS,
]
_SEVEN_MONTH_RUN = [panels(), snapshots(schedule(9, 1, 7)), EQUAL_WEIGHTS, RETURNS]


def _difference_sql(left: str, right: str) -> str:
    return f"IF(abs({left} - {right}) <= 1e-12, 0, {left} - {right})"


MARKET_RETURNS = build_query(
    prices(),
    """
SELECT *, IF(market_ret IS NULL, NULL, product(1 + market_ret) OVER (ORDER BY date)) AS growth
FROM market""",
)

RETURNS_MATRIX_EXPORT = build_query(
    prices(),
    "cells AS (SELECT permno, date FROM (SELECT DISTINCT permno FROM prices), market)",
    """
SELECT permno, min(prices.date) AS first_date, max(prices.date) AS last_date,
       count(prices.date) AS n_rows, count(ret) AS n_returns,
       list(ret ORDER BY cells.date) AS monthly_returns
FROM cells LEFT JOIN prices USING (permno, date) GROUP BY permno""",
)

REBALANCE_SCHEDULES = build_query(
    panels(),
    periods(
        """SELECT run_id, n::BIGINT AS n_prices, 1 AS n_ratios, f AS frequency, 0 AS phase
           FROM trials WHERE n >= 1 AND f >= 1"""
    ),
    """
SELECT run_id, buy_date, buy_no::INT AS calendar_no, sell_date,
       (SELECT date FROM calendar WHERE date_no = buy_no - n_prices) AS lookback_start,
       (SELECT date FROM calendar WHERE date_no = buy_no - 1) AS lookback_end,
       (SELECT count(*) FROM market WHERE date > buy_date AND date <= sell_date) AS n_months
FROM periods""",
)

POINT_IN_TIME_SNAPSHOTS = build_query(
    panels(),
    """
lookbacks AS (
    SELECT request_id, date, row_number() OVER newest_first <= n_prices AS in_prices,
           row_number() OVER newest_first <= n_ratios AS in_ratios
    FROM snapshot_requests JOIN calendar ON date < asof_date WHERE n_prices >= 1 AND n_ratios >= 1
    WINDOW newest_first AS (PARTITION BY request_id ORDER BY date DESC)
    QUALIFY in_prices OR in_ratios)""",
    "wanted AS (SELECT lookbacks.*, permno FROM lookbacks, sectors)",
    """
SELECT request_id, permno, date, in_prices, in_ratios, IF(in_prices, p.ret, NULL) AS ret,
       IF(in_ratios, r.sic2, NULL) AS sic2, IF(in_ratios, r.ratios, NULL) AS ratios
FROM wanted LEFT JOIN prices p USING (permno, date) LEFT JOIN ratios r USING (permno, date)
QUALIFY NOT bool_or(in_prices AND p.date IS NULL OR in_ratios AND r.date IS NULL)
            OVER (PARTITION BY request_id, permno)""",
)

UNIVERSE_ATTRITION = build_query(
    panels(),
    snapshots(schedule(9, 1, 1)),
    """
candidates AS (
    SELECT buy_date, permno, sum(is_price) = 9 AS complete, min(is_price) = 0 AS has_ratios
    FROM (SELECT buy_date, permno, 1 AS is_price FROM price_lookback
          UNION ALL SELECT buy_date, permno, 0 FROM ratio_lookback)
    GROUP BY ALL)""",
    "earlier AS (SELECT sell_date AS buy_date, permno FROM eligible JOIN periods USING (buy_date))",
    "leavers AS (FROM earlier ANTI JOIN eligible USING (buy_date, permno))",
    """
SELECT buy_date, count(c.permno) AS n_candidates, count(*) FILTER (NOT complete) AS n_short_history,
       count(*) FILTER (complete AND NOT has_ratios) AS n_no_ratios,
       count(*) FILTER (complete AND has_ratios) AS n_eligible,
       count(*) FILTER (complete AND has_ratios AND earlier.permno IS NULL) AS n_entered,
       (SELECT count(*) FROM leavers WHERE leavers.buy_date = periods.buy_date) AS n_left,
       count(*) FILTER (complete AND has_ratios AND prices.permno IS NULL) AS n_vanished
FROM periods LEFT JOIN candidates c USING (buy_date) LEFT JOIN earlier USING (buy_date, permno)
LEFT JOIN prices ON prices.permno = c.permno AND prices.date = sell_date
GROUP BY buy_date""",
)

WHOLE_MARKET_HOLDINGS = build_query(
    *_SEVEN_MONTH_RUN,
    "SELECT buy_date, sell_date, permno, weight FROM holdings JOIN periods USING (buy_date)",
)

WHOLE_MARKET_BACKTEST = build_query(
    *_SANITY_RUN, "SELECT date, buy_date, n_positions, ret, market_ret FROM returns"
)

WHOLE_MARKET_METRICS = build_query(
    *_SANITY_RUN,
    f"""
SELECT 'strategy' AS series, {METRICS} FROM returns
UNION ALL
SELECT 'market', {METRICS} FROM (SELECT market.market_ret AS ret, NULL::DOUBLE AS market_ret FROM market)
""",
)

MARKET_GAP_ATTRIBUTION = build_query(
    *_SANITY_RUN,
    """
outside AS (
    FROM months JOIN prices USING (date) ANTI JOIN holdings USING (buy_date, permno)
    WHERE ret IS NOT NULL)""",
    f"""
SELECT date, n_positions, n_priced,
       (SELECT count(*) FROM outside WHERE outside.date = returns.date) AS n_outside, priced_ret,
       {_difference_sql("ret", "market_ret")} AS gap, {_difference_sql("ret", "priced_ret")} AS missing_effect,
       {_difference_sql("priced_ret", "market_ret")} AS universe_effect
FROM returns""",
)

CAP_WEIGHTED_BACKTEST = build_query(
    panels(),
    snapshots(schedule(1, 1, 1)),
    """
holdings AS (
    SELECT n_prices, buy_date, permno, size / sum(size) OVER (PARTITION BY buy_date) AS weight
    FROM (SELECT *, abs(prc) * shrout AS size FROM price_lookback)
    SEMI JOIN eligible USING (buy_date, permno) WHERE isfinite(size) AND size > 0)""",
    RETURNS,
    """
equal AS (
    SELECT date, avg(coalesce(ret, 0)) AS equal_ret
    FROM months LEFT JOIN eligible USING (buy_date) LEFT JOIN prices USING (permno, date)
    GROUP BY date)""",
    """
SELECT date, buy_date, n_positions, max_weight, ret, equal_ret
FROM returns JOIN equal USING (date)""",
)

CUSTOM_STRATEGY_BACKTEST = build_query(
    panels(),
    snapshots(schedule(6, 3, 3)),
    """
scores AS (
    SELECT n_prices, buy_date, permno, coalesce(profit, 0) + coalesce(trend, 0) AS score FROM eligible
    JOIN (SELECT buy_date, permno, avg(ret ORDER BY date) AS trend FROM price_lookback GROUP BY ALL)
        USING (buy_date, permno)
    LEFT JOIN (SELECT buy_date, permno, avg(all_ratios[entry] ORDER BY date) AS profit
               FROM ratio_lookback, kept WHERE ratio = 'roa' GROUP BY ALL)
        USING (buy_date, permno))""",
    """
tilts AS (
    SELECT *, IF(min(score) OVER w < max(score) OVER w, score - avg(score) OVER w, 0) AS tilt
    FROM scores WINDOW w AS (PARTITION BY buy_date))""",
    """
holdings AS (
    SELECT *, IF(tilt = 0, 0, tilt / sum(abs(tilt)) OVER (PARTITION BY buy_date)) AS weight FROM tilts)
""",
    RETURNS,
    "SELECT date, buy_date, n_positions, max_weight, ret, market_ret FROM returns",
)

TABLE_FUNCTION_BACKTEST = CUSTOM_STRATEGY_BACKTEST

EXTEND_BACKTEST = build_query(
    *_SEVEN_MONTH_RUN,
    f"""
SELECT date, buy_date, sell_date, n_positions, ret, product(1 + ret) OVER (ORDER BY date) AS growth,
       IF(sell_date <= {TRAINING_CUTOFF_SQL}, 1, 2) AS run_no
FROM returns""",
)

TRADING_CALENDAR = build_query(
    panels(),
    """
SELECT date, date_no::INT AS calendar_no, coalesce(n_securities, 0) AS n_price_rows,
       (SELECT count(*) FROM ratios WHERE ratios.date = calendar.date) AS n_ratio_rows
FROM market FULL JOIN calendar USING (date)""",
)

WHOLE_MARKET_REPORT = build_query(
    *_SANITY_RUN,
    """
stacked AS (
    SELECT 'strategy' AS series, date, n_positions, ret FROM returns
    UNION ALL SELECT 'market', date, NULL, market_ret FROM market)""",
    curves("curve", "stacked", "series"),
    "SELECT series, date, n_positions, ret, growth, drawdown, rolling_sharpe FROM curve",
)

LEGACY_DECIMAL_BACKTEST = f"""
SELECT 'exact' AS reading, * FROM ({WHOLE_MARKET_METRICS})
UNION ALL (
    WITH raw_prices AS (SELECT * REPLACE (replace(ret, '.', '0.') AS ret) FROM main.raw_prices)
    SELECT 'legacy', * FROM ({WHOLE_MARKET_METRICS}))"""
