"""DuckDB SQL equivalents of the jobs in :mod:`panelfolio.queries.cleaning`."""

from panelfolio.queries.shared_sql import (
    FULL_CUTOFF_SQL,
    NO_CUTOFF_SQL,
    LATEST_RATIOS,
    RATIO_NAMES,
    TRAINING_CUTOFF_SQL,
    month_end,
    number,
    panels,
    prices,
    build_query,
)


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, {name})]"


def _validated_lines_sql(table: str, date_column: str, required: list[str]) -> str:
    permno_sql = _field_sql("'permno'")
    return rf"""
split_lines AS (
    SELECT file_id, line_no, line_text,
           [trim(field, ' ') FOR field IN split(regexp_replace(line_text, '\r$', ''), chr(9))] AS fields
    FROM {table}),
checked AS (
    SELECT file_id, line_no, names, fields, try_cast({permno_sql} AS BIGINT) AS permno,
           {month_end(_field_sql(repr(date_column)))} AS date,
           CASE WHEN names IS NULL OR NOT list_has_all(names, {required}) THEN 'bad_header'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                WHEN regexp_full_match({permno_sql}, '[0-9]{{1,18}}') IS NOT TRUE THEN 'bad_permno'
                WHEN date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM split_lines
    LEFT JOIN (SELECT file_id, fields AS names FROM split_lines WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1 AND line_text NOT IN ('', chr(13)))"""


PRICE_UPDATES = f"""{_validated_lines_sql("price_lines", "date", ["permno", "date", "ret"])},
updates AS (
    SELECT file_id, line_no, status, permno, date, {number(_field_sql("'ret'"))} AS ret,
           IF(regexp_full_match({_field_sql("'sic2'")}, '[0-9]{{1,9}}'), {_field_sql("'sic2'")}, NULL)::INT
               AS sic2
    FROM checked WHERE status = 'ok')"""

_RATIO_UPDATES = f"""{_validated_lines_sql("ratio_lines", "public_date", ["permno", "public_date"])},
updates AS (
    SELECT file_id, line_no, ratio, permno, date, {number(_field_sql("ratio"))} AS ratio_value
    FROM (SELECT *, unnest(list_distinct(names)) AS ratio FROM checked WHERE status = 'ok')
    WHERE ratio NOT IN ('', 'permno', 'adate', 'qdate', 'public_date'))"""


def _column_profile_sql(
    table: str, required: list[str], leaving_out: tuple[str, ...] = ()
) -> str:
    return f"""{_validated_lines_sql(table, required[1], required)},
winners AS (
    FROM checked WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY file_id DESC, line_no DESC) = 1),
named AS (
    SELECT column_name, count(*) AS n_files
    FROM (SELECT unnest(list_distinct(fields)) AS column_name FROM split_lines
          WHERE line_no = 1 AND list_has_all(fields, {required}))
    WHERE column_name NOT IN {("", *required, *leaving_out)} GROUP BY ALL),
cells AS (
    SELECT permno, date, column_name, {_field_sql("column_name")} AS cell, {number("cell")} AS value,
           lower(coalesce(cell, '')) IN ('', '.', 'na', 'n/a', 'nan', 'null', 'inf', '-inf') AS is_missing
    FROM winners, named),
profile AS (
    SELECT column_name, n_files, count(*) FILTER (is_missing) AS n_missing, count(value) AS n_numbers,
           count(permno) - n_missing - n_numbers AS n_texts, IF(n_texts > 0, 'text', 'number') AS kind,
           n_missing > 20000 AS is_sparse
    FROM named LEFT JOIN cells USING (column_name) GROUP BY column_name, n_files)"""


def _release_rows_sql(load_cutoff: str, cutoff: str) -> str:
    """Build a query for both panels' rows, with the compared columns' names and values as text arrays."""
    feed_ctes = (
        f"{feed} AS (FROM main.{feed} WHERE loaded_at::DATE <= {load_cutoff})"
        for feed in ("raw_prices", "raw_ratios")
    )
    return build_query(
        *feed_ctes,
        panels(cutoff),
        f"""
SELECT 'prices' AS source, permno, date, ['ret', 'comnam', 'prc', 'shrout'] AS names,
       [(ret + 0.0)::TEXT, comnam, IF(isnan(prc), 'NaN', (prc + 0.0)::TEXT), shrout::TEXT] AS cells
FROM prices
UNION ALL
SELECT 'ratios', permno, date, ['sic2'] || list_select({RATIO_NAMES}, entries),
       [sic2::TEXT] || [(x + 0.0)::TEXT FOR x IN r.ratios]
FROM ratios r, kept_list""",
    )


DELIVERED_RATIOS = _column_profile_sql("ratio_lines", ["permno", "public_date"])

INFER_RATIO_COLUMNS = build_query(DELIVERED_RATIOS, "SELECT * FROM profile")

TYPE_PRICE_COLUMNS = build_query(
    _column_profile_sql(
        "price_lines", ["permno", "date", "ret"], ("year", "month", "sic2")
    ),
    f"""
SELECT permno, date, {number(_field_sql("'ret'"))} AS ret,
       coalesce(list(column_name ORDER BY column_name) FILTER (kind = 'number'), []) AS number_names,
       coalesce(list(value ORDER BY column_name) FILTER (kind = 'number'), []) AS numbers,
       coalesce(list(column_name ORDER BY column_name) FILTER (kind = 'text'), []) AS text_names,
       coalesce(list(IF(is_missing, NULL, cell) ORDER BY column_name) FILTER (kind = 'text'), []) AS texts
FROM winners LEFT JOIN (cells JOIN profile USING (column_name)) USING (permno, date)
WHERE date <= {FULL_CUTOFF_SQL} GROUP BY ALL""",
)

REPUBLISH_PANELS = build_query(
    f"earlier AS ({_release_rows_sql(TRAINING_CUTOFF_SQL, TRAINING_CUTOFF_SQL)})",
    f"later AS ({_release_rows_sql(NO_CUTOFF_SQL, FULL_CUTOFF_SQL)})",
    """
compared AS (
    SELECT source, permno, date,
           IF(e.names IS NULL, 'added', IF(l.names IS NULL, 'removed', 'restated')) AS change,
           coalesce(list_sort([
               name FOR name IN list_intersect(e.names, l.names)
               IF e.cells[list_position(e.names, name)] IS DISTINCT FROM l.cells[list_position(l.names, name)]
           ]), []) AS changed_columns
    FROM earlier e FULL JOIN later l USING (source, permno, date))""",
    "SELECT * FROM compared WHERE change != 'restated' OR changed_columns != []",
)

CLEAN_PRICE_PANEL = build_query(
    prices(), "SELECT permno, date, ret, comnam, prc, shrout FROM prices"
)

_KEPT_COLUMNS = ", ".join(
    f"IF(list_contains(entries, {index}), all_ratios[{index}], NULL) AS {name}"
    for index, name in enumerate(RATIO_NAMES, start=1)
)
CLEAN_RATIO_PANEL = build_query(
    panels(), f"SELECT permno, date, {_KEPT_COLUMNS}, sic2 FROM ratios, kept_list"
)

LEAK_FREE_TRAINING_SET = build_query(
    panels(TRAINING_CUTOFF_SQL),
    f"early AS (SELECT * FROM ratio_winners WHERE date <= {TRAINING_CUTOFF_SQL})",
    """
early_kept AS (
    SELECT coalesce(list(entry ORDER BY entry), []) AS entries FROM ratio_names
    WHERE (SELECT count(*) FROM early WHERE all_ratios[entry] IS NULL) <= 20000)""",
    f"""
early_sectors AS (
    SELECT permno, first(sic2 ORDER BY date) FILTER (sic2 IS NOT NULL) AS sic2
    FROM price_winners WHERE date <= {TRAINING_CUTOFF_SQL} GROUP BY permno)""",
    """
leak_free AS (
    SELECT permno, date, sic2, list_select(all_ratios, entries) AS ratios
    FROM early JOIN early_sectors USING (permno), early_kept)""",
    """
SELECT l.*, CASE WHEN o.date IS NULL THEN 'added'
                 WHEN l.sic2 IS NULL AND o.sic2 IS NOT NULL THEN 'sector_lost' ELSE 'same' END AS effect
FROM leak_free l LEFT JOIN ratios o USING (permno, date)
WHERE list_count(l.ratios) = len(l.ratios)""",
)

INGEST_PRICE_FILES = build_query(
    PRICE_UPDATES,
    """
SELECT * FROM updates
UNION ALL BY NAME SELECT file_id, line_no, status FROM checked WHERE status != 'ok'""",
)

INGEST_RATIO_FILES = build_query(_RATIO_UPDATES, "SELECT * FROM updates")

MERGE_PRICE_FILES = build_query(
    prices(),
    PRICE_UPDATES,
    """
latest AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY file_id DESC, line_no DESC) = 1)""",
    """
SELECT permno, date, IF(file_id IS NULL, target.ret, latest.ret) AS ret, target.ret AS old_ret,
       CASE WHEN record_id IS NULL THEN 'inserted' WHEN file_id IS NULL THEN 'untouched'
            WHEN target.ret IS DISTINCT FROM latest.ret THEN 'updated' ELSE 'confirmed' END AS action
FROM price_winners target FULL JOIN latest USING (permno, date)""",
)

MERGE_RATIO_FILES = build_query(
    LATEST_RATIOS,
    _RATIO_UPDATES,
    """
versions AS (
    SELECT * FROM updates UNION ALL BY NAME
    SELECT permno, date, ratio, all_ratios[entry] AS ratio_value FROM ratio_winners, ratio_names)""",
    """
latest AS (
    SELECT *, bool_or(file_id IS NULL) OVER (PARTITION BY permno, date) AS in_target FROM versions
    QUALIFY row_number() OVER (PARTITION BY permno, date, ratio
                               ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1)""",
    """
SELECT permno, date,
       coalesce(list(ratio ORDER BY ratio) FILTER (ratio_value IS NOT NULL), []) AS ratio_names,
       coalesce(list(ratio_value ORDER BY ratio) FILTER (ratio_value IS NOT NULL), []) AS ratio_values,
       CASE WHEN NOT bool_or(in_target) THEN 'inserted'
            WHEN count(file_id) > 0 THEN 'updated' ELSE 'untouched' END AS action
FROM latest GROUP BY permno, date""",
)

VALIDATE_PANEL_KEYS = build_query(
    prices(),
    LATEST_RATIOS,
    """
records AS (
    SELECT 'prices' AS source, record_id, permno, date, [ret] AS content FROM price_records
    UNION ALL SELECT 'ratios', record_id, permno, date, all_ratios FROM ratio_records)""",
    """
SELECT source, permno, date, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       max(record_id) AS winner_id, count(DISTINCT content) > 1 AS has_conflict
FROM records WHERE permno IS NOT NULL AND date IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
)

CLEANING_AUDIT = build_query(
    panels(),
    """
records AS (
    SELECT 'prices' AS source, record_id, permno, date, ret IS NULL AS lacking FROM price_records
    UNION ALL
    SELECT 'ratios', record_id, permno, date,
           list_count(list_select(all_ratios, entries)) < len(entries)
    FROM ratio_records, kept_list)""",
    f"""
outcomes AS (
    SELECT source, permno,
           CASE WHEN row_number() OVER (PARTITION BY source, record_id) > 1 THEN 'repeat'
                WHEN permno IS NULL THEN 'no_permno'
                WHEN date IS NULL THEN 'bad_date'
                WHEN record_id < max(record_id) OVER (PARTITION BY source, permno, date)
                    THEN 'superseded'
                WHEN source = 'ratios' AND lacking THEN 'incomplete'
                WHEN permno NOT IN (SELECT permno FROM sectors) THEN 'no_prices'
                WHEN date > {FULL_CUTOFF_SQL} THEN 'after_cutoff'
                WHEN lacking THEN 'kept_null_ret' ELSE 'kept' END AS outcome
    FROM records)""",
    """
SELECT source, outcome, count(*) AS n_rows, count(DISTINCT permno) AS n_securities
FROM outcomes GROUP BY ALL""",
)

SECURITY_SECTORS = build_query(
    prices(),
    """
SELECT permno, sectors.sic2, min(date) AS sector_date, last(known.sic2 ORDER BY date) AS latest_sic2,
       count(DISTINCT known.sic2) AS n_sectors
FROM sectors LEFT JOIN (FROM price_winners WHERE sic2 IS NOT NULL) known USING (permno)
GROUP BY ALL""",
)

RATIO_NULL_PROFILE = build_query(
    LATEST_RATIOS,
    """
limits AS (
    SELECT own.ratio, own.n_missing, list(other.entry) AS entries
    FROM ratio_gaps own JOIN ratio_gaps other ON other.n_missing <= own.n_missing GROUP BY ALL)""",
    """
SELECT ratio, count(permno) AS n_rows, n_missing, n_missing <= 20000 AS kept,
       n_missing * 10 <= count(permno) AS kept_at_tenth, len(entries) AS columns_at_limit,
       count(*) FILTER (list_count(list_select(all_ratios, entries)) = len(entries)) AS rows_at_limit
FROM limits LEFT JOIN ratio_winners ON true GROUP BY ratio, n_missing, entries""",
)

LEGACY_DECIMAL_AUDIT = build_query(
    prices(),
    f"""
SELECT permno, date, raw_ret, ret, {number("replace(raw_ret, '.', '0.')")} AS legacy_ret
FROM prices WHERE ret IS DISTINCT FROM legacy_ret""",
)
