"""DuckDB reference queries for the deterministic jobs in :mod:`panelfolio.queries.portfolios`."""

from panelfolio.queries import fundamentals_sql, market_sql, momentum_sql
from panelfolio.queries.shared_sql import (
    BOOK,
    BOOK_RETURNS,
    LATEST_RATIOS,
    TRAINING_CUTOFF_SQL,
    curves,
    panels,
    prices,
    rounded,
    sharpe,
    build_query,
)

_BACKTEST = [prices(), BOOK, BOOK_RETURNS]

ALLOCATION_PERIODS = build_query(
    BOOK,
    """
SELECT portfolio_id, buy_date, sell_date, count(permno) AS n_positions,
       sum(greatest(weight, 0)) AS long_weight, sum(least(weight, 0)) AS short_weight
FROM periods LEFT JOIN positions USING (portfolio_id, buy_date) GROUP BY ALL""",
)

ALLOCATION_BACKTEST = build_query(
    *_BACKTEST,
    """
SELECT portfolio_id, date, buy_date, n_positions, n_positions - n_priced AS n_unpriced, ret
FROM returns""",
)

PORTFOLIO_PERFORMANCE_REPORT = build_query(
    *_BACKTEST,
    curves("own", "returns", "portfolio_id"),
    curves("benchmark", "(SELECT date, market_ret AS ret FROM market)"),
    """
SELECT portfolio_id, date, own.ret, n_positions, own.growth, own.drawdown, own.rolling_sharpe,
       benchmark.growth AS market_growth, benchmark.drawdown AS market_drawdown,
       benchmark.rolling_sharpe AS market_rolling_sharpe
FROM own JOIN benchmark USING (date)""",
)

PORTFOLIO_HOLDOUT_RANKS = build_query(
    *_BACKTEST,
    f"""
sides AS (
    SELECT portfolio_id, IF(date <= {TRAINING_CUTOFF_SQL}, ret, NULL) AS train,
           IF(date > {TRAINING_CUTOFF_SQL}, ret, NULL) AS test
    FROM returns)""",
    f"""
figures AS (
    SELECT portfolio_id, count(train) AS train_months, count(test) AS test_months,
           {rounded(sharpe("train"))} AS train_sharpe, {rounded(sharpe("test"))} AS test_sharpe
    FROM sides GROUP BY ALL)""",
    """
ranks AS (
    SELECT portfolio_id, rank() OVER (ORDER BY train_sharpe DESC) AS train_rank,
           rank() OVER (ORDER BY test_sharpe DESC) AS test_rank
    FROM figures WHERE train_sharpe IS NOT NULL AND test_sharpe IS NOT NULL)""",
    "SELECT * FROM figures LEFT JOIN ranks USING (portfolio_id)",
)

PORTFOLIO_TURNOVER = build_query(
    BOOK,
    """
carried AS (
    SELECT portfolio_id, sell_date AS buy_date, permno, weight
    FROM positions JOIN periods USING (portfolio_id, buy_date))""",
    """
trades AS (
    SELECT portfolio_id, buy_date, coalesce(positions.weight, 0) AS new_weight,
           coalesce(carried.weight, 0) AS old_weight
    FROM positions FULL JOIN carried USING (portfolio_id, buy_date, permno))""",
    """
SELECT portfolio_id, buy_date, sum(greatest(new_weight - old_weight, 0)) AS bought,
       sum(greatest(old_weight - new_weight, 0)) AS sold,
       count(*) FILTER (old_weight = 0 AND new_weight != 0) AS n_opened,
       count(*) FILTER (old_weight != 0 AND new_weight = 0) AS n_closed
FROM periods LEFT JOIN trades USING (portfolio_id, buy_date) GROUP BY ALL""",
)

SECTOR_ATTRIBUTION = build_query(
    *_BACKTEST,
    """
SELECT portfolio_id, year(date)::INT AS year, coalesce(sic2::VARCHAR, 'unknown') AS sector,
       count(*) AS position_months, count(DISTINCT permno) AS n_securities,
       coalesce(sum(weight * ret), 0) AS contribution
FROM held_months LEFT JOIN sectors USING (permno) WHERE permno IS NOT NULL GROUP BY ALL""",
)

BASKET_SHARPE = build_query(
    panels(),
    BOOK,
    """
lookbacks AS (
    SELECT buy_date, date, least(count(*) OVER (PARTITION BY buy_date), 9) AS n_dates
    FROM (SELECT DISTINCT buy_date FROM periods) JOIN calendar ON date < buy_date
    QUALIFY row_number() OVER (PARTITION BY buy_date ORDER BY date DESC) <= 9)""",
    """
members AS (
    SELECT portfolio_id, buy_date, permno, date, ret
    FROM positions JOIN lookbacks USING (buy_date) JOIN prices USING (permno, date)
    QUALIFY count(*) OVER (PARTITION BY portfolio_id, buy_date, permno) = n_dates)""",
    """
means AS (
    SELECT portfolio_id, buy_date, count(*) AS n, avg(mean) AS mean_ret
    FROM (SELECT portfolio_id, buy_date, permno, avg(ret) AS mean FROM members GROUP BY ALL)
    GROUP BY ALL)""",
    """
variances AS (
    SELECT portfolio_id, buy_date, IF(count(cov) = count(*) AND sum(cov) >= 0, sum(cov), NULL) AS total
    FROM (SELECT portfolio_id, buy_date, covar_samp(a.ret, b.ret) AS cov
          FROM members a JOIN members b USING (portfolio_id, buy_date, date)
          GROUP BY portfolio_id, buy_date, a.permno, b.permno)
    GROUP BY ALL)""",
    """
SELECT portfolio_id, buy_date, coalesce(n, 0) AS n_members, mean_ret, sqrt(total) / n AS volatility,
       mean_ret / nullif(volatility, 0) AS sharpe
FROM periods LEFT JOIN means USING (portfolio_id, buy_date)
LEFT JOIN variances USING (portfolio_id, buy_date)""",
)

APPROX_CROWDED_SECURITIES = build_query(
    BOOK,
    "counts AS (SELECT year(buy_date)::INT AS year, permno, count(*) AS n FROM positions GROUP BY ALL)",
    """
SELECT year, permno, (sum(n) OVER (PARTITION BY year))::BIGINT AS year_positions, n AS n_positions
FROM counts QUALIFY n * 200 >= year_positions""",
)

TRADING_COST_BACKTEST = build_query(
    prices(),
    BOOK,
    """
grown AS (
    SELECT portfolio_id, buy_date, sell_date, held.permno, weight, coalesce(product(1 + ret), 1) AS factor
    FROM periods JOIN positions held USING (portfolio_id, buy_date)
    LEFT JOIN prices ON prices.permno = held.permno AND date > buy_date AND date <= sell_date
    GROUP BY ALL),
gross AS (
    SELECT portfolio_id, buy_date, sell_date, 1 + coalesce(sum(weight * (factor - 1)), 0) AS gross_factor
    FROM periods LEFT JOIN grown USING (portfolio_id, buy_date, sell_date) GROUP BY ALL),
closed AS (
    SELECT portfolio_id, sell_date AS buy_date, permno,
           IF(gross_factor < 1e-9, 0, weight * factor / gross_factor) AS closing
    FROM grown JOIN gross USING (portfolio_id, sell_date)),
trades AS (
    SELECT portfolio_id, buy_date, sum(abs(coalesce(weight, 0) - coalesce(closing, 0))) AS amount
    FROM positions FULL JOIN closed USING (portfolio_id, buy_date, permno) GROUP BY ALL),
net AS (
    SELECT gross.*, IF(amount >= 1e-9, amount, 0) AS traded, gross_factor - 0.001 * traded AS net_factor
    FROM gross LEFT JOIN trades USING (portfolio_id, buy_date))""",
    "SELECT *, product(net_factor) OVER (PARTITION BY portfolio_id ORDER BY buy_date) AS net_growth FROM net",
)

PORTFOLIO_FACTOR_ALPHA = build_query(
    f"""
spreads AS (
    SELECT date, arg_max(ret, decile) - arg_min(ret, decile) AS momentum
    FROM ({momentum_sql.MOMENTUM_DECILE_RETURNS}) GROUP BY date)""",
    f"sizes AS (SELECT date, equal_ret - ret AS size FROM ({market_sql.CAP_WEIGHTED_BACKTEST}))",
    f"""
samples AS (
    SELECT portfolio_id, ret, market_ret AS a, momentum AS b, size AS c
    FROM ({ALLOCATION_BACKTEST}) JOIN ({market_sql.MARKET_RETURNS}) USING (date)
    JOIN spreads USING (date) JOIN sizes USING (date) WHERE market_ret IS NOT NULL)""",
    """
moments AS (
    SELECT portfolio_id, count(*) AS n_months, avg(ret) AS mean, var_samp(ret) AS variance,
           [avg(a), avg(b), avg(c)] AS means,
           [covar_samp(a, ret), covar_samp(b, ret), covar_samp(c, ret)] AS with_ret,
           var_samp(a) AS aa, var_samp(b) AS bb, var_samp(c) AS cc,
           covar_samp(a, b) AS ab, covar_samp(a, c) AS ac, covar_samp(b, c) AS bc
    FROM samples GROUP BY ALL HAVING n_months >= 12)""",
    """
inverted AS (
    SELECT *, [[bb * cc - bc * bc, ac * bc - ab * cc, ab * bc - ac * bb],
               [ac * bc - ab * cc, aa * cc - ac * ac, ab * ac - aa * bc],
               [ab * bc - ac * bb, ab * ac - aa * bc, aa * bb - ab * ab]] AS adjugate,
           list_inner_product(adjugate[1], [aa, ab, ac]) AS determinant
    FROM moments)""",
    """
fitted AS (
    SELECT *, CASE WHEN least(aa, bb, cc) >= 1e-18 AND determinant / (aa * bb * cc) >= 1e-9
                   THEN [list_inner_product(line, with_ret) / determinant FOR line IN adjugate] END AS betas
    FROM inverted)""",
    """
SELECT portfolio_id, n_months, mean - list_inner_product(betas, means) AS alpha,
       betas[1] AS market_beta, betas[2] AS momentum_beta, betas[3] AS size_beta,
       CASE WHEN variance * (n_months - 1) >= 1e-18 THEN list_inner_product(betas, with_ret) / variance END
           AS r_squared
FROM fitted""",
)

PORTFOLIO_RATIO_EXPOSURES = build_query(
    f"scores AS ({fundamentals_sql.STANDARDISED_RATIOS})",
    f"width AS ({build_query(LATEST_RATIOS, 'SELECT count(*) AS n_kept FROM kept')})",
    BOOK,
    """
taken AS (
    SELECT positions.*, date, z_scores
    FROM positions ASOF LEFT JOIN scores ON positions.permno = scores.permno AND buy_date > date)""",
    """
listed AS (
    SELECT portfolio_id, buy_date, count(permno) AS n_positions, count(date) AS n_covered,
           max(buy_date - date)::INT AS max_age_days, list([weight * z FOR z IN z_scores]) AS terms
    FROM periods LEFT JOIN taken USING (portfolio_id, buy_date) GROUP BY ALL)""",
    """
SELECT listed.* EXCLUDE (terms),
       [coalesce(list_sum([term[entry] FOR term IN terms]), 0) FOR entry IN range(1, n_kept + 1)] AS exposures
FROM listed, width""",
)

CONCENTRATED_POSITION_RETURNS = build_query(
    *_BACKTEST,
    """
SELECT portfolio_id, buy_date, permno, weight, count(*) AS n_months, count(ret) AS n_priced,
       coalesce(product(1 + ret), 1) AS growth, min(ret) AS worst_ret,
       coalesce(sum(weight * ret), 0) AS contribution
FROM held_months WHERE permno IS NOT NULL GROUP BY portfolio_id, buy_date, permno, weight
QUALIFY count(*) OVER (PARTITION BY portfolio_id, buy_date) <= 10""",
)

REBALANCE_FEED_AGE = build_query(
    "days AS (SELECT loaded_at::DATE AS day, count(DISTINCT record_id) AS n FROM raw_prices GROUP BY ALL)",
    """
recent AS (
    FROM (SELECT DISTINCT portfolio_id, buy_date FROM allocations) JOIN days ON day < buy_date
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, buy_date ORDER BY day DESC) <= 5)""",
    """
SELECT portfolio_id, buy_date, min(day) AS first_day, max(day) AS last_day,
       (buy_date - max(day))::INT AS age_days, sum(n)::BIGINT AS n_records
FROM recent GROUP BY portfolio_id, buy_date""",
)
