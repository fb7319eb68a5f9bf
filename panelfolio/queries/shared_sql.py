"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries deliberately use naive methods, such as all-pairs and range joins, so that they validate
the Spark jobs independently. They expect each input table to be registered as a view of the same name.
"""

FULL_CUTOFF_SQL = "DATE '2023-01-01'"
TRAINING_CUTOFF_SQL = "DATE '2017-01-01'"
NO_CUTOFF_SQL = "DATE '9999-12-31'"

# The ratio columns of the standard feed, in schema order.
RATIO_NAMES = "bm pe ps pcf npm gpm roa roe de_ratio curr_ratio at_turn div_yield peg rd_sale".split()


def build_query(*parts: str) -> str:
    """Build a ``WITH`` query from CTE definitions followed by the final ``SELECT``."""
    return (
        "WITH "
        + ",\n".join(part.strip() for part in parts[:-1])
        + "\n"
        + parts[-1].strip()
    )


def month_end(column: str) -> str:
    """Return SQL that parses a vendor date string to its month end, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({column}, ' *[0-9]{{1,2}}[A-Za-z]{{3}}[0-9]{{4}} *')
               THEN last_day(try_strptime(trim({column}), '%d%b%Y')::DATE) END"""


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinity with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(column: str) -> str:
    """Return SQL that parses a vendor decimal string to a finite double, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite(f"try_cast({column} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {value} END"


def rounded(value: str) -> str:
    """Return SQL that rounds a metric half to even at the reporting precision of three decimals."""
    return f"round_even({value}, 3) + 0"


def sharpe(ret: str = "ret") -> str:
    """Return a SQL aggregate for the annualised Sharpe ratio."""
    return f"CASE WHEN min({ret}) < max({ret}) THEN avg({ret}) / stddev_samp({ret}) * sqrt(12) END"


def _moment_sql(agg_func: str, min_count: int) -> str:
    return rounded(
        f"""CASE WHEN count(ret) < {min_count} THEN NULL WHEN min(ret) = max(ret) THEN 0
                 ELSE {agg_func}(ret) END"""
    )


MEAN_STD_SHARPE = f"""count(ret) AS n_months, {rounded("avg(ret)")} AS mean,
    {_moment_sql("stddev_samp", 2)} AS std, {rounded(sharpe())} AS sharpe"""
BETA = rounded(
    "covar_samp(ret, market_ret) / (SELECT nullif(var_samp(market_ret), 0) FROM market)"
)
METRICS = f"""{MEAN_STD_SHARPE}, {_moment_sql("skewness", 3)} AS skew,
    {_moment_sql("kurtosis", 4)} AS kurtosis, {BETA} AS beta"""


def prices(cutoff: str = FULL_CUTOFF_SQL) -> str:
    """Return the CTEs that parse and deduplicate the price feed and derive tables from it.

    Defines ``price_records``, ``price_winners`` (the latest record per security and month), the
    ``prices`` panel, ``sectors`` and ``market``.
    """
    return f"""
price_records AS (
    SELECT * REPLACE ({month_end("date")} AS date, {number("ret")} AS ret), raw_prices.ret AS raw_ret
    FROM raw_prices),
price_winners AS (
    SELECT * FROM price_records WHERE permno IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY record_id DESC) = 1),
prices AS (SELECT * EXCLUDE (sic2, year, month) FROM price_winners WHERE date <= {cutoff}),
sectors AS (
    SELECT permno, first(sic2 ORDER BY date) FILTER (sic2 IS NOT NULL) AS sic2
    FROM price_winners GROUP BY permno),
market AS (
    SELECT date, count(*) AS n_securities, count(ret) AS n_returns, avg(ret) AS market_ret
    FROM prices GROUP BY date)"""


LATEST_RATIOS = f"""
ratio_names AS (SELECT unnest({RATIO_NAMES}) AS ratio, generate_subscripts({RATIO_NAMES}, 1) AS entry),
ratio_records AS (
    SELECT record_id, permno, {month_end("public_date")} AS date, loaded_at,
           [{", ".join(map(finite, RATIO_NAMES))}] AS all_ratios
    FROM raw_ratios),
ratio_winners AS (
    SELECT * FROM ratio_records WHERE permno IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY record_id DESC) = 1),
ratio_gaps AS (
    SELECT ratio, entry, count(permno) FILTER (all_ratios[entry] IS NULL) AS n_missing
    FROM ratio_names LEFT JOIN ratio_winners ON true GROUP BY ALL),
kept AS (SELECT ratio, entry FROM ratio_gaps WHERE n_missing <= 20000),
kept_list AS (SELECT coalesce(list(entry ORDER BY entry), []) AS entries FROM kept)"""


def panels(cutoff: str = FULL_CUTOFF_SQL) -> str:
    """Return the :func:`prices` CTEs plus the ``ratios`` panel and its ``calendar``."""
    return f"""{prices(cutoff)}, {LATEST_RATIOS},
ratios AS (
    SELECT permno, date, sic2, all_ratios, list_select(all_ratios, entries) AS ratios
    FROM ratio_winners JOIN sectors USING (permno), kept_list
    WHERE date <= {cutoff} AND list_count(list_select(all_ratios, entries)) = len(entries)),
calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) - 1 AS date_no FROM ratios GROUP BY date)"""


def schedule(n_prices: int, n_ratios: int, frequency: int) -> str:
    """Return a single-row ``SELECT`` that defines one rebalance schedule."""
    return f"SELECT {n_prices} AS n_prices, {n_ratios} AS n_ratios, {frequency} AS frequency, 0 AS phase"


def periods(schedules_sql: str) -> str:
    """Return CTEs for the ``schedules``, their holding ``periods`` and the ``months`` in each period."""
    return f"""
schedules AS ({schedules_sql}),
periods AS (
    SELECT schedules.*, buy.date AS buy_date, buy.date_no AS buy_no, sell.date AS sell_date
    FROM schedules
    JOIN calendar buy ON buy.date_no >= greatest(n_prices, n_ratios) + phase
                     AND (buy.date_no - greatest(n_prices, n_ratios) - phase) % frequency = 0
    JOIN calendar sell ON sell.date_no = buy.date_no + frequency),
months AS (SELECT * FROM periods JOIN market ON date > buy_date AND date <= sell_date)"""


def snapshots(schedules_sql: str) -> str:
    """Return the :func:`periods` CTEs plus the security snapshots at each rebalance.

    Adds the price and ratio lookback windows, the ``eligible`` securities and their momentum rank
    within each sector (``placed``).
    """
    return f"""{periods(schedules_sql)},
windows AS (SELECT DISTINCT n_prices, n_ratios, buy_date, buy_no FROM periods),
price_lookback AS (
    SELECT n_prices, buy_date, prices.*
    FROM windows JOIN calendar ON date_no BETWEEN buy_no - n_prices AND buy_no - 1
    JOIN prices USING (date)),
ratio_lookback AS (
    SELECT n_prices, n_ratios, buy_date, ratios.*
    FROM windows JOIN calendar ON date_no BETWEEN buy_no - n_ratios AND buy_no - 1
    JOIN ratios USING (date)),
eligible AS (
    SELECT * FROM (
        SELECT n_prices, buy_date, permno, count(ret) AS n_returns,
               coalesce(product(1 + ret), 1) AS momentum
        FROM price_lookback GROUP BY ALL HAVING count(*) = n_prices)
    JOIN (
        SELECT n_prices, buy_date, permno, sic2
        FROM ratio_lookback GROUP BY ALL HAVING count(*) = max(n_ratios))
    USING (n_prices, buy_date, permno)),
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY n_prices, buy_date, sic2
                                  ORDER BY round(momentum, 12) DESC, permno))::INT AS place
    FROM eligible WHERE sic2 IS NOT NULL)"""


EQUAL_WEIGHTS = """
holdings AS (SELECT *, 1 / count(*) OVER (PARTITION BY n_prices, buy_date) AS weight FROM eligible)"""

RETURNS = """
returns AS (
    SELECT n_prices, frequency, phase, date, buy_date, sell_date, market_ret,
           count(holdings.permno) AS n_positions, count(prices.ret) AS n_priced,
           max(weight) AS max_weight, avg(prices.ret) AS priced_ret,
           coalesce(sum(weight * prices.ret), 0) AS ret
    FROM months LEFT JOIN holdings USING (n_prices, buy_date) LEFT JOIN prices USING (permno, date)
    GROUP BY ALL)"""

BOOK = f"""
periods AS (
    SELECT portfolio_id, buy_date,
           lead(buy_date) OVER (PARTITION BY portfolio_id ORDER BY buy_date) AS sell_date
    FROM allocations GROUP BY portfolio_id, buy_date QUALIFY sell_date IS NOT NULL),
positions AS (
    SELECT DISTINCT portfolio_id, buy_date, permno, coalesce({finite("weight")}, 0) AS weight
    FROM allocations WHERE permno IS NOT NULL)"""

BOOK_RETURNS = """
held_months AS (
    SELECT portfolio_id, date, buy_date, positions.permno, weight, prices.ret
    FROM periods JOIN market ON date > buy_date AND date <= sell_date
    LEFT JOIN positions USING (portfolio_id, buy_date) LEFT JOIN prices USING (permno, date)),
returns AS (
    SELECT portfolio_id, date, buy_date, count(permno) AS n_positions, count(ret) AS n_priced,
           coalesce(sum(weight * ret), 0) AS ret
    FROM held_months GROUP BY ALL)"""

SERIES = f"series AS (SELECT DISTINCT series_id, date, {finite('ret')} AS ret FROM return_series)"


def curves(cte_name: str, source: str, partition_key: str = "1") -> str:
    """Return a CTE that adds growth, peak, drawdown and rolling statistics to ``source``."""
    return f"""
{cte_name} AS (
    SELECT *, (growth - peak) / nullif(peak, 0) AS drawdown,
           rolling_mean / nullif(rolling_std, 0) * sqrt(12) AS rolling_sharpe
    FROM (
        SELECT *, IF(ret IS NULL, NULL, max(growth) OVER (PARTITION BY {partition_key} ORDER BY date)) AS peak
        FROM (
            SELECT *, IF(ret IS NULL, NULL, product(1 + ret) OVER so_far) AS growth,
                   IF(count(ret) OVER frame = 12, avg(ret) OVER frame, NULL) AS rolling_mean,
                   CASE WHEN count(ret) OVER frame < 12 THEN NULL
                        WHEN min(ret) OVER frame = max(ret) OVER frame THEN 0
                        ELSE stddev_samp(ret) OVER frame END AS rolling_std
            FROM {source}
            WINDOW so_far AS (PARTITION BY {partition_key} ORDER BY date),
                   frame AS (PARTITION BY {partition_key} ORDER BY date ROWS 11 PRECEDING))))"""
