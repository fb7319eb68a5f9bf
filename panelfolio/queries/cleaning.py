"""Jobs that clean the vendor's feeds, ingest its update files, and audit both."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, to_date

from panelfolio.functions.numeric import quoted
from panelfolio.functions.vectors import pack_columns
from panelfolio.operators import audits
from panelfolio.operators.cleaning import (
    PANEL_KEY,
    MarkedRatios,
    latest_prices,
    latest_ratios,
    parse_price_records,
    ratio_names,
    parse_ratio_records,
)
from panelfolio.operators.deliveries import Delivery, header_name
from panelfolio.plans import panels, updates
from panelfolio.plans.releases import PanelStore
from panelfolio.queries import inputs
from panelfolio.sources.storage import write_table
from panelfolio.sources.tables import ratio_columns, read_table
from panelfolio.study import FULL_CUTOFF, MAX_MISSING, TRAINING_CUTOFF


def clean_price_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FULL_CUTOFF,
) -> DataFrame:
    """Clean the raw monthly returns and write the price panel."""
    path = f"{inputs.resolve_output_dir(spark, output_dir)}/prices"
    return panels.store_price_panel(
        read_table(spark, data_dir, "raw_prices"), path, cutoff
    )


def clean_ratio_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FULL_CUTOFF,
    max_missing: int = MAX_MISSING,
) -> DataFrame:
    """Clean the raw ratios and write the ratio panel.

    Ratios dropped as too sparse are returned as null columns, so the output schema doesn't depend on the data.
    """
    raw_prices, raw_ratios = inputs.read_raw_feeds(spark, data_dir)
    path = f"{inputs.resolve_output_dir(spark, output_dir)}/ratios"
    stored = panels.store_ratio_panel(raw_ratios, raw_prices, path, cutoff, max_missing)
    all_names = ratio_columns(raw_ratios)
    stored_names = ratio_names(stored)
    null_columns = {
        name: lit(None).cast("double") for name in all_names if name not in stored_names
    }
    return stored.withColumns(null_columns).select(
        *PANEL_KEY, *map(quoted, all_names), "sic2"
    )


def republish_panels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the panels from the full history and return the changed rows.

    If nothing is published yet, first publish an initial release from the data loaded as of the training cutoff.
    """
    base_dir = inputs.resolve_output_dir(spark, output_dir)
    feeds = inputs.read_raw_feeds(spark, data_dir)
    paths = panels.panel_paths(base_dir)
    if not PanelStore(spark, *paths).current():
        feeds_as_of_cutoff = (
            feed.filter(to_date("loaded_at") <= TRAINING_CUTOFF) for feed in feeds
        )
        panels.store_panels(*feeds_as_of_cutoff, *paths, TRAINING_CUTOFF)
    return panels.republish_panels(*feeds, base_dir, FULL_CUTOFF)


def leak_free_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training ratios with the cutoff applied first to prevent leakage, and report the differences."""
    deduplicated = inputs.winners(spark, data_dir)
    path = f"{inputs.resolve_output_dir(spark, output_dir)}/ratios"
    stored = panels.write_panel(
        deduplicated.known_by(TRAINING_CUTOFF).ratio_panel(TRAINING_CUTOFF), path
    )
    leak_free = stored.select(
        *PANEL_KEY, "sic2", pack_columns(ratio_names(stored)).alias("ratios")
    )
    return audits.classify_leakage_effects(
        leak_free, deduplicated.ratio_panel(TRAINING_CUTOFF)
    )


def ingest_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the return update files and report each line's validation status."""
    lines = read_table(spark, data_dir, "price_lines")
    return updates.ingest_prices(lines, inputs.resolve_output_dir(spark, output_dir))


def ingest_ratio_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the ratio update files, taking each file's columns from its header."""
    lines = read_table(spark, data_dir, "ratio_lines")
    return updates.ingest_ratios(lines, inputs.resolve_output_dir(spark, output_dir))


def infer_ratio_columns(
    spark: SparkSession, data_dir: str, max_missing: int = MAX_MISSING
) -> DataFrame:
    """Profile the columns of the ratio files, inferring each as numeric or text and flagging sparse ones."""
    profile = Delivery.of_ratios(
        read_table(spark, data_dir, "ratio_lines"), plain=True
    ).profile(max_missing)
    return profile.select(
        "column_name",
        "n_files",
        "n_missing",
        "n_numbers",
        "n_texts",
        "kind",
        "is_sparse",
    )


def type_price_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the return files' panel with inferred types, and return its extra columns as arrays by type."""
    path = f"{inputs.resolve_output_dir(spark, output_dir)}/prices"
    stored = panels.store_prices_from_lines(
        read_table(spark, data_dir, "price_lines"), path, plain=True
    )
    extra_dtypes = stored.drop(*PANEL_KEY, "ret").dtypes
    array_columns = []
    for kind, spark_type in [("number", "double"), ("text", "string")]:
        columns = sorted(
            (name for name, dtype in extra_dtypes if dtype == spark_type),
            key=header_name,
        )
        array_columns.append(
            lit(list(map(header_name, columns)))
            .cast("array<string>")
            .alias(f"{kind}_names")
        )
        array_columns.append(
            array(*map(quoted, columns)).cast(f"array<{spark_type}>").alias(f"{kind}s")
        )
    return stored.select(*PANEL_KEY, "ret", *array_columns)


def merge_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned returns and upsert the update files into them."""
    base_dir = inputs.resolve_output_dir(spark, output_dir)
    history = updates.PriceHistory(spark, f"{base_dir}/prices")
    history.create(latest_prices(read_table(spark, data_dir, "raw_prices")))
    history.merge(read_table(spark, data_dir, "price_lines"), base_dir)
    return history.read()


def merge_ratio_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned ratios and upsert the update files into them, including any new ratios."""
    base_dir = inputs.resolve_output_dir(spark, output_dir)
    history = updates.RatioHistory(spark, f"{base_dir}/ratios")
    history.create(latest_ratios(read_table(spark, data_dir, "raw_ratios")))
    history.merge(read_table(spark, data_dir, "ratio_lines"), base_dir)
    return history.read()


def validate_panel_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report duplicate (security, month) keys, distinguishing identical values from conflicting ones."""
    raw_prices, raw_ratios = inputs.read_raw_feeds(spark, data_dir)
    prices = audits.find_duplicate_keys(parse_price_records(raw_prices), ["ret"])
    ratios = audits.find_duplicate_keys(
        parse_ratio_records(raw_ratios), ratio_columns(raw_ratios)
    )
    duplicates = prices.selectExpr("'prices' AS source", "*").union(
        ratios.selectExpr("'ratios'", "*")
    )
    return write_table(
        duplicates, f"{inputs.resolve_output_dir(spark, output_dir)}/key_report"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts: how many rows reach the panels, and why the rest are dropped."""
    raw_prices, raw_ratios = inputs.read_raw_feeds(spark, data_dir)
    records = parse_price_records(raw_prices), parse_ratio_records(raw_ratios)
    return audits.cleaning_outcomes(
        *records, ratio_columns(raw_ratios), FULL_CUTOFF, MAX_MISSING
    )


def security_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each security its first reported sector, and report later sector changes."""
    return audits.sector_changes(
        latest_prices(read_table(spark, data_dir, "raw_prices"))
    )


def ratio_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ratio's missing values, and report what each missing-value threshold would retain."""
    ratios = MarkedRatios.of(read_table(spark, data_dir, "raw_ratios"), values=[])
    return audits.null_profile(ratios, MAX_MISSING)


def legacy_decimal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the returns that the legacy decimal repair parses incorrectly, to reconcile earlier results."""
    return audits.legacy_decimal_errors(
        read_table(spark, data_dir, "raw_prices"), FULL_CUTOFF
    )
