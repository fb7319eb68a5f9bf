"""DuckDB reference queries for the jobs in :mod:`panelfolio.queries.momentum`."""

from panelfolio.queries.shared_sql import (
    BETA,
    MEAN_STD_SHARPE,
    RETURNS,
    TRAINING_CUTOFF_SQL,
    curves,
    panels,
    schedule,
    snapshots,
    build_query,
)

# A pair of securities contributes to the basket covariance from the depth equal to its larger rank.
_DEPTH_SEARCH = """
members AS (
    SELECT n_prices, buy_date, permno, place, date, ret
    FROM placed JOIN price_lookback USING (n_prices, buy_date, permno)),
pairs AS (
    SELECT n_prices, buy_date, greatest(a.place, b.place) AS depth, covar_samp(a.ret, b.ret) AS cov
    FROM members a JOIN members b USING (n_prices, buy_date, date)
    GROUP BY n_prices, buy_date, a.permno, b.permno, a.place, b.place),
means AS (
    SELECT n_prices, buy_date, place AS depth, avg(ret) AS mean
    FROM members GROUP BY n_prices, buy_date, permno, place),
baskets AS (
    SELECT n_prices, buy_date, depth, (sum(n) OVER w)::BIGINT AS n_members,
           sum(mean_sum) OVER w / nullif(sum(n_means) OVER w, 0) AS mean_ret,
           CASE WHEN bool_and(defined) OVER w AND sum(cov) OVER w >= 0
                THEN sqrt(abs(sum(cov) OVER w)) / sum(n) OVER w END AS volatility
    FROM (SELECT n_prices, buy_date, depth, sum(cov) AS cov, count(cov) = count(*) AS defined
          FROM pairs GROUP BY ALL)
    JOIN (SELECT n_prices, buy_date, depth, count(*) AS n, count(mean) AS n_means, sum(mean) AS mean_sum
          FROM means GROUP BY ALL) USING (n_prices, buy_date, depth)
    WINDOW w AS (PARTITION BY n_prices, buy_date ORDER BY depth)),
depths AS (
    SELECT *, mean_ret / nullif(volatility, 0) AS sharpe,
           IF(volatility = 0 AND mean_ret != 0, mean_ret * 'inf'::DOUBLE, round(sharpe, 12)) AS merit
    FROM baskets),
stops AS (
    SELECT DISTINCT ON (n_prices, buy_date) * FROM depths
    QUALIFY (lead(merit) OVER (PARTITION BY n_prices, buy_date ORDER BY depth) > merit) IS NOT TRUE
    ORDER BY depth),
holdings AS (
    SELECT n_prices, buy_date, permno, sic2, place, depth, sharpe, 1 / n_members AS weight
    FROM placed JOIN stops USING (n_prices, buy_date) WHERE place <= depth)"""

_THREE_MONTHS = [panels(), snapshots(schedule(3, 1, 1))]
_NINE_MONTHS = [panels(), snapshots(schedule(9, 1, 7))]

MOMENTUM_SCORES = build_query(
    *_THREE_MONTHS, "SELECT buy_date, permno, n_returns, momentum FROM eligible"
)

SECTOR_LEADERS = build_query(
    *_THREE_MONTHS,
    """
SELECT buy_date, permno, sic2, place, momentum, 1 / count(*) OVER (PARTITION BY buy_date) AS weight
FROM placed WHERE place <= 3""",
)

LEADER_COVARIANCES = build_query(
    *_NINE_MONTHS,
    "members AS (FROM placed JOIN price_lookback USING (buy_date, permno) WHERE place <= 3)",
    """
SELECT buy_date, a.permno AS permno_a, b.permno AS permno_b, count(a.ret + b.ret) AS n_shared,
       covar_samp(a.ret, b.ret) AS covariance
FROM members a JOIN members b USING (buy_date, date) WHERE a.permno <= b.permno GROUP BY ALL""",
)

GREEDY_DEPTH_SELECTION = build_query(
    *_THREE_MONTHS, _DEPTH_SEARCH, "SELECT * EXCLUDE (n_prices) FROM holdings"
)

DEPTH_SHARPE_CURVE = build_query(
    *_NINE_MONTHS,
    _DEPTH_SEARCH,
    """
SELECT buy_date, d.depth, d.n_members, d.sharpe, d.depth = stops.depth AS is_chosen,
       d.sharpe IS NOT NULL AND row_number() OVER (
           PARTITION BY buy_date ORDER BY round(d.sharpe, 12) DESC NULLS LAST, d.depth) = 1 AS is_best
FROM depths d JOIN stops USING (buy_date)""",
)

SECTOR_MOMENTUM_BACKTEST = build_query(
    *_NINE_MONTHS,
    _DEPTH_SEARCH,
    RETURNS,
    curves("curve", "returns"),
    """
SELECT date, buy_date, depth, n_positions, ret, market_ret, growth, drawdown
FROM curve LEFT JOIN stops USING (buy_date)""",
)

LOOKBACK_FREQUENCY_GRID = build_query(
    panels(TRAINING_CUTOFF_SQL),
    snapshots(
        """SELECT n.range::INT AS n_prices, 1 AS n_ratios, f.range::INT AS frequency, 0 AS phase
           FROM range(2, 13) n, range(1, 13) f"""
    ),
    _DEPTH_SEARCH,
    RETURNS,
    f"""
figures AS (
    SELECT n_prices, frequency,
           (SELECT count(*) FROM periods p
            WHERE p.n_prices = s.n_prices AND p.frequency = s.frequency) AS n_periods,
           {MEAN_STD_SHARPE}
    FROM schedules s LEFT JOIN returns USING (n_prices, frequency) GROUP BY n_prices, frequency)""",
    """
SELECT *, (row_number() OVER (ORDER BY sharpe DESC NULLS LAST, n_prices, frequency))::INT AS place
FROM figures""",
)

REBALANCE_PHASE_SENSITIVITY = build_query(
    panels(),
    snapshots(
        "SELECT 9 AS n_prices, 1 AS n_ratios, 7 AS frequency, range::INT AS phase FROM range(7)"
    ),
    _DEPTH_SEARCH,
    RETURNS,
    """
extents AS (
    SELECT phase, min(buy_date) AS first_buy_date, count(buy_date) AS n_periods
    FROM schedules LEFT JOIN periods USING (phase) GROUP BY phase)""",
    f"""
SELECT phase, first_buy_date, n_periods, {MEAN_STD_SHARPE}, {BETA} AS beta,
       coalesce(product(1 + ret), 1) AS growth
FROM extents LEFT JOIN returns USING (phase) GROUP BY phase, first_buy_date, n_periods""",
)

LONG_SHORT_MOMENTUM_BACKTEST = build_query(
    *_THREE_MONTHS,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY buy_date, sic2) AS size FROM placed)",
    """
sides AS (
    SELECT buy_date, permno, place <= least(3, size // 2) AS bought,
           place > size - least(3, size // 2) AS shorted
    FROM sized)""",
    """
legs AS (
    SELECT date, buy_date, market_ret, count(*) FILTER (bought) AS n_long,
           coalesce(avg(coalesce(ret, 0)) FILTER (bought), 0) AS long_ret,
           coalesce(avg(coalesce(ret, 0)) FILTER (shorted), 0) AS short_ret
    FROM months LEFT JOIN sides USING (buy_date) LEFT JOIN prices USING (permno, date) GROUP BY ALL)""",
    """
SELECT date, buy_date, n_long, long_ret, short_ret, long_ret - short_ret AS ret, market_ret
FROM legs""",
)

MOMENTUM_DECILE_RETURNS = build_query(
    panels(),
    snapshots(schedule(9, 1, 1)),
    """
deciles AS (
    SELECT *, row_number() OVER (PARTITION BY buy_date ORDER BY round(momentum, 12), permno) - 1 AS i,
           1 + 10 * i // count(*) OVER (PARTITION BY buy_date) AS decile
    FROM eligible)""",
    """
SELECT date, decile::INT AS decile, buy_date, count(*) AS n_positions, avg(momentum) AS mean_momentum,
       coalesce(sum(ret), 0) / count(*) AS ret
FROM months JOIN deciles USING (buy_date) LEFT JOIN prices USING (permno, date) GROUP BY ALL""",
)

LOOKAHEAD_AUDIT = build_query(
    panels(),
    snapshots(schedule(3, 1, 1)),
    """
known_prices AS (
    SELECT buy_date, buy_no, permno, date, ret, sic2
    FROM periods JOIN price_records ON loaded_at::DATE <= buy_date
    WHERE permno IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buy_date, permno, date ORDER BY record_id DESC) = 1),
known_ratios AS (
    SELECT buy_date, permno, list_count(list_select(all_ratios, entries)) = len(entries) AS is_complete
    FROM ratio_records JOIN calendar USING (date)
    JOIN periods ON buy_no = date_no + 1 AND loaded_at::DATE <= buy_date, kept_list
    QUALIFY row_number() OVER (PARTITION BY buy_date, permno ORDER BY record_id DESC) = 1),
known AS (
    SELECT buy_date, permno, first(sic2 ORDER BY date) FILTER (sic2 IS NOT NULL) AS sic2,
           coalesce(product(1 + ret) FILTER (buy_no - date_no IN (1, 2, 3)), 1) AS momentum
    FROM known_prices JOIN known_ratios USING (buy_date, permno) LEFT JOIN calendar USING (date)
    WHERE is_complete GROUP BY ALL HAVING count(*) FILTER (buy_no - date_no IN (1, 2, 3)) = 3),
picked AS (
    SELECT *, sic2 IS NOT NULL AND 3 >= row_number() OVER (
        PARTITION BY version, buy_date, sic2 ORDER BY round(momentum, 12) DESC, permno) AS is_picked
    FROM (SELECT 'known' AS version, * FROM known
          UNION ALL SELECT 'final', buy_date, permno, sic2, momentum FROM eligible)),
weighted AS (
    SELECT *, IF(is_picked, 1 / count_if(is_picked) OVER (PARTITION BY version, buy_date), 0) AS weight
    FROM picked),
earned AS (SELECT buy_date, permno, sum(ret) AS ret FROM months JOIN prices USING (date) GROUP BY ALL)""",
    """
SELECT buy_date, permno, k.momentum AS known_momentum, f.momentum AS final_momentum,
       coalesce(k.weight, 0) AS known_weight, coalesce(f.weight, 0) AS final_weight,
       (final_weight - known_weight) * coalesce(ret, 0) AS hindsight_gain
FROM (FROM weighted WHERE version = 'known') k
FULL JOIN (FROM weighted WHERE version = 'final') f USING (buy_date, permno)
LEFT JOIN earned USING (buy_date, permno)""",
)
