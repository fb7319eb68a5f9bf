"""DuckDB SQL equivalents of the jobs in :mod:`panelfolio.queries.fundamentals` that have exact results."""

from panelfolio.queries.shared_sql import panels, schedule, snapshots, build_query


def _correlation_sql(left: str, right: str) -> str:
    has_variance = f"min({left}) < max({left}) AND min({right}) < max({right})"
    return f"CASE WHEN {has_variance} THEN corr({left}, {right}) END"


def _mean_rank_sql(column: str) -> str:
    return f"""rank() OVER (PARTITION BY buy_date, ratio ORDER BY {column})
               + (count(*) OVER (PARTITION BY buy_date, ratio, {column}) - 1) / 2"""


FEATURE_VECTORS = build_query(
    panels(),
    "vectors AS (SELECT *, list_append(r.ratios, sic2) AS raw FROM ratios r WHERE sic2 IS NOT NULL)",
    "measured AS (SELECT *, sqrt(list_inner_product(raw, raw)) AS norm FROM vectors)",
    "SELECT permno, date, norm, [IF(norm = 0, 0, x / norm) FOR x IN raw] AS features FROM measured",
)

STANDARDISED_RATIOS = build_query(
    panels(),
    "cells AS (SELECT permno, date, entry, all_ratios[entry] AS x FROM ratios LEFT JOIN kept ON true)",
    """
scored AS (
    SELECT *, IF(min(x) OVER w < max(x) OVER w, (x - avg(x) OVER w) / stddev_pop(x) OVER w, 0) AS z
    FROM cells WINDOW w AS (PARTITION BY date, entry))""",
    """
SELECT permno, date, coalesce(list(z ORDER BY entry) FILTER (entry IS NOT NULL), []) AS z_scores
FROM scored GROUP BY ALL""",
)

RATIO_CORRELATION_MATRIX = build_query(
    panels(),
    f"""
SELECT year(date)::INT AS year, a.ratio AS ratio_a, b.ratio AS ratio_b, count(*) AS n_rows,
       {_correlation_sql("all_ratios[a.entry]", "all_ratios[b.entry]")} AS correlation
FROM ratios, kept a, kept b WHERE a.ratio < b.ratio GROUP BY ALL""",
)

RATIO_RETURN_CORRELATION = build_query(
    panels(),
    snapshots(schedule(1, 1, 1)),
    """
examples AS (
    SELECT buy_date, ratio, all_ratios[entry] AS x, ret
    FROM eligible JOIN ratio_lookback USING (buy_date, permno) JOIN periods USING (buy_date)
    JOIN prices ON prices.permno = eligible.permno AND prices.date = sell_date, kept
    WHERE ret IS NOT NULL)""",
    f"ranks AS (SELECT *, {_mean_rank_sql('x')} AS x_rank, {_mean_rank_sql('ret')} AS ret_rank FROM examples)",
    f"""
SELECT buy_date, ratio, count(*) AS n_securities,
       {_correlation_sql("x_rank", "ret_rank")} AS rank_correlation
FROM ranks GROUP BY ALL""",
)
