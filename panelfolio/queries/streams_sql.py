"""DuckDB SQL for the expected final output of each job in :mod:`panelfolio.queries.streams`."""

from panelfolio.queries.shared_sql import (
    BOOK,
    BOOK_RETURNS,
    NO_CUTOFF_SQL,
    LATEST_RATIOS,
    SERIES,
    curves,
    prices,
    sharpe,
    build_query,
)

STREAM_PRICE_PANEL = build_query(
    prices(),
    """
SELECT permno, date, record_id, ret, (loaded_at::DATE - date)::INT AS delay_days FROM price_winners""",
)

STREAM_MARKET_RETURNS = build_query(
    prices(),
    """
reports AS (
    SELECT date, count(DISTINCT record_id) AS n_records, first(ret ORDER BY record_id) AS earliest,
           last(ret ORDER BY record_id) AS latest
    FROM price_records WHERE permno IS NOT NULL AND date IS NOT NULL GROUP BY permno, date)""",
    """
SELECT date, count(*) AS n_securities, count(*) FILTER (n_records > 1) AS n_restated,
       count(latest) AS n_returns, avg(latest) AS market_ret, avg(earliest) AS first_ret
FROM reports GROUP BY date""",
)

STREAM_LATEST_MOMENTUM = build_query(
    prices(),
    "dated AS (SELECT *, max(date) OVER (PARTITION BY permno) AS last_date FROM price_winners)",
    """
SELECT permno, last_date, count(*) AS n_rows, count(ret) AS n_returns,
       IF(count(*) = 9, coalesce(product(1 + ret), 1), NULL) AS momentum
FROM dated WHERE date_diff('month', date, last_date) < 9 GROUP BY ALL""",
)

STREAM_PORTFOLIO_RETURNS = build_query(
    prices(NO_CUTOFF_SQL),
    BOOK,
    BOOK_RETURNS,
    "SELECT portfolio_id, date, n_priced, ret FROM returns",
)

STREAM_RATIO_CLEANING = build_query(
    prices(),
    LATEST_RATIOS,
    """
counted AS (
    SELECT DISTINCT record_id, permno, date,
           (len(entries) - list_count(list_select(all_ratios, entries)))::INT AS n_missing
    FROM ratio_records, kept_list)""",
    """
SELECT counted.*,
       CASE WHEN permno IS NULL THEN 'no_permno' WHEN date IS NULL THEN 'bad_date'
            WHEN n_missing > 0 THEN 'incomplete' WHEN sectors.permno IS NULL THEN 'no_prices'
            ELSE 'ok' END AS status,
       IF(status = 'ok', sectors.sic2, NULL) AS sic2
FROM counted LEFT JOIN sectors USING (permno)""",
)

STREAM_PANEL_MATCH = build_query(
    prices(),
    LATEST_RATIOS,
    "price_days AS (SELECT permno, date, min(loaded_at)::DATE AS day FROM price_records GROUP BY ALL)",
    "ratio_days AS (SELECT permno, date, min(loaded_at)::DATE AS day FROM ratio_records GROUP BY ALL)",
    """
SELECT permno, date, p.day AS price_day, r.day AS ratio_day,
       CASE WHEN p.day > r.day THEN p.day WHEN p.day <= r.day THEN r.day END AS ready_day,
       CASE WHEN r.day IS NULL THEN 'prices_only' WHEN p.day IS NULL THEN 'ratios_only'
            ELSE 'matched' END AS status
FROM price_days p FULL JOIN ratio_days r USING (permno, date)
WHERE permno IS NOT NULL AND date IS NOT NULL""",
)

STREAM_SERIES_RISK = build_query(
    SERIES,
    curves("curve", "(FROM series WHERE ret IS NOT NULL)", "series_id"),
    f"""
SELECT series_id, count(ret) AS n_months, max(date) AS last_date,
       last(growth ORDER BY date) AS growth, last(peak ORDER BY date) AS peak,
       last(drawdown ORDER BY date) AS drawdown, min(curve.drawdown) AS max_drawdown,
       {sharpe()} AS sharpe
FROM (SELECT DISTINCT series_id FROM series) LEFT JOIN curve USING (series_id) GROUP BY series_id""",
)
