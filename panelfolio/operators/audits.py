"""Data quality reports on the effects of cleaning."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, isnull, when

from panelfolio.functions.gaps import NullBitmask
from panelfolio.functions.numeric import quoted
from panelfolio.functions.parsing import legacy_number
from panelfolio.operators.cleaning import (
    HAS_KEY,
    PANEL_KEY,
    MarkedRatios,
    Panels,
    filter_valid_records,
    dense_columns,
    latest_prices,
    rejection_reason,
    apply_cutoff,
)
from panelfolio.session import run_concurrently
from panelfolio.sources.scratch import materialize, materialize_with_metrics
from panelfolio.sources.tables import create_small_table


def find_duplicate_keys(records: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Find the security-month keys with more than one row, and flag those with conflicting values."""
    quoted_cols = [quoted(name) for name in value_cols]
    # Use NaN as the null sentinel: in Spark it equals itself and no other number.
    filled = [f"coalesce({name}, double('nan'))" for name in quoted_cols]
    has_conflict = " OR ".join(
        ["false", *(f"min({value}) != max({value})" for value in filled)]
    )
    return (
        _deduplicate_with_counts(filter_valid_records(records), quoted_cols)
        .groupBy(PANEL_KEY)
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("count(*) AS n_records"),
            expr("max(record_id) AS winner_id"),
            expr(f"{has_conflict} AS has_conflict"),
        )
        .filter("n_rows > 1")
    )


def cleaning_outcomes(
    price_records: DataFrame,
    ratio_records: DataFrame,
    ratio_names: Sequence[str],
    cutoff: date,
    max_missing: int,
) -> DataFrame:
    """Count the rows and securities of both feeds by the first cleaning step that drops them, if any."""
    mask = NullBitmask(ratio_names)
    ratio_keys = _counts_by_key(
        ratio_records.select("*", *mask.marks()), list(mask.columns)
    )
    prices, (ratios, (missing_counts,)) = run_concurrently(
        price_records.sparkSession,
        lambda: materialize(_counts_by_key(price_records, ["ret"]), "price_keys"),
        lambda: materialize_with_metrics(
            ratio_keys, "ratio_keys", mask.missing_counts(HAS_KEY)
        ),
    )
    retained_cols = dense_columns(
        dict(zip(ratio_names, missing_counts, strict=True)), max_missing
    )
    priced_securities = (
        filter_valid_records(prices)
        .selectExpr("permno", "true AS has_prices")
        .distinct()
    )
    is_after_cutoff = col("date") > cutoff
    price_outcome = when(is_after_cutoff, "after_cutoff").when(
        isnull("ret"), "kept_null_ret"
    )
    ratio_outcome = (
        when(~mask.has_all(retained_cols), "incomplete")
        .when(isnull("has_prices"), "no_prices")
        .when(is_after_cutoff, "after_cutoff")
    )
    outcomes = _count_row_outcomes(prices, "prices", price_outcome).unionByName(
        _count_row_outcomes(
            ratios.join(priced_securities, "permno", "left"), "ratios", ratio_outcome
        )
    )
    return outcomes.groupBy("source", "outcome").agg(
        F.sum("n_rows").alias("n_rows"), count_distinct("permno").alias("n_securities")
    )


def sector_changes(prices: DataFrame) -> DataFrame:
    """Return each security's first sector, latest sector and number of distinct sectors."""
    return (
        prices.groupBy("permno", "sic2")
        .agg(
            expr("IF(sic2 IS NULL, NULL, min(date)) AS first_date"),
            expr("IF(sic2 IS NULL, NULL, max(date)) AS last_date"),
        )
        .groupBy("permno")
        .agg(
            expr("min_by(sic2, first_date) AS sic2"),
            expr("min(first_date) AS sector_date"),
            expr("max_by(sic2, last_date) AS latest_sic2"),
            expr("count(sic2) AS n_sectors"),
        )
    )


def null_profile(ratios: MarkedRatios, max_missing: int) -> DataFrame:
    """Report each ratio's null count, and the columns and rows retained if that count were the limit."""
    missing = ratios.missing
    cols_at_limit = [
        [name for name in missing if missing[name] <= limit]
        for limit in missing.values()
    ]
    complete_counts = [count_if(ratios.mask.has_all(cols)) for cols in cols_at_limit]
    n_rows, *n_complete = ratios.rows.agg(F.count("*"), *complete_counts).first()
    profiles = [
        (
            name,
            n_rows,
            count,
            count <= max_missing,
            10 * count <= n_rows,
            len(cols),
            n_retained,
        )
        for (name, count), cols, n_retained in zip(
            missing.items(), cols_at_limit, n_complete, strict=True
        )
    ]
    schema = (
        "ratio string, n_rows bigint, n_missing bigint, kept boolean, kept_at_tenth boolean, "
        "columns_at_limit bigint, rows_at_limit bigint"
    )
    return create_small_table(ratios.rows.sparkSession, profiles, schema)


def legacy_decimal_errors(raw_prices: DataFrame, cutoff: date) -> DataFrame:
    """Find the panel's returns for which the legacy decimal parser gives a different value."""
    raw = raw_prices.selectExpr("record_id", "permno", "date", "ret AS raw_ret", "ret")
    return (
        apply_cutoff(latest_prices(raw), cutoff)
        .withColumn("legacy_ret", legacy_number("raw_ret"))
        .filter("NOT ret <=> legacy_ret")
    )


def classify_leakage_effects(leak_free: DataFrame, baseline: DataFrame) -> DataFrame:
    """Label each leak-free ratio row with its ``effect`` versus the baseline: added, sector_lost or same."""
    effect = """CASE WHEN in_ordinary IS NULL THEN 'added'
                     WHEN sic2 IS NULL AND ordinary_sic2 IS NOT NULL THEN 'sector_lost'
                     ELSE 'same' END"""
    baseline_sectors = baseline.selectExpr(
        *PANEL_KEY, "true AS in_ordinary", "sic2 AS ordinary_sic2"
    )
    compared = leak_free.join(baseline_sectors, PANEL_KEY, "left").withColumn(
        "effect", expr(effect)
    )
    return compared.drop("in_ordinary", "ordinary_sic2")


def calendar_coverage(panels: Panels) -> DataFrame:
    """Count each panel's rows per month, adding ``calendar_no`` for months that are on the calendar."""
    rows = panels.prices.selectExpr("date", "true AS is_price").union(
        panels.ratios.selectExpr("date", "false")
    )
    counts = rows.groupBy("date").agg(
        expr("count_if(is_price) AS n_price_rows"),
        expr("count_if(NOT is_price) AS n_ratio_rows"),
    )
    calendar_no = when(col("n_ratio_rows") > 0, panels.calendar.count_before("date"))
    return counts.select(
        "date", calendar_no.alias("calendar_no"), "n_price_rows", "n_ratio_rows"
    )


def _deduplicate_with_counts(
    records: DataFrame, quoted_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate records, adding each record's row count as ``copies``."""
    values = [expr(f"any_value({name}) AS {name}") for name in quoted_cols]
    return records.groupBy(*PANEL_KEY, "record_id").agg(
        F.count("*").alias("copies"), *values
    )


def _counts_by_key(records: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return row counts, record counts and latest values per security and month, including null keys."""
    quoted_cols = [quoted(name) for name in value_cols]
    latest_values = [
        expr(f"max_by({name}, record_id) AS {name}") for name in quoted_cols
    ]
    return (
        _deduplicate_with_counts(records, quoted_cols)
        .groupBy(PANEL_KEY)
        .agg(
            expr("sum(copies) AS n_rows"), expr("count(*) AS n_records"), *latest_values
        )
    )


def _count_row_outcomes(
    key_counts: DataFrame, source: str, latest_outcome: Column
) -> DataFrame:
    """Split each key's row count into duplicates, superseded records and the latest record."""
    return (
        key_counts.withColumns(
            {"rejection": rejection_reason(), "fate": latest_outcome.otherwise("kept")}
        )
        .selectExpr(
            f"'{source}' AS source",
            "permno",
            """stack(3, 'repeat', n_rows - n_records,
                        coalesce(rejection, 'superseded'), n_records - 1,
                        coalesce(rejection, fate), 1L) AS (outcome, n_rows)""",
        )
        .filter("n_rows > 0")
    )
