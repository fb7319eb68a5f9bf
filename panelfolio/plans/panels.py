"""Build the stored price and ratio panels, and load them for a backtest.

A pair of panels is published as one release, bucketed by security. A standalone panel is an unbucketed table
sorted by date. Invalid rows and lines are quarantined next to each panel, in
``<path>_rejected``.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, last_day

from panelfolio.operators.calendar import Calendar
from panelfolio.operators.changes import changed_ratios, changed_rows
from panelfolio.operators.cleaning import (
    PANEL_KEY,
    MarkedRatios,
    Panels,
    ParsedFeed,
    first_sector,
    partition_by_panel_key,
    latest_prices,
    price_panel,
    apply_cutoff,
)
from panelfolio.operators.deliveries import FISCAL_DATES, Delivery
from panelfolio.plans.releases import Draft, PanelStore
from panelfolio.session import run_concurrently
from panelfolio.sources.buckets import (
    bucket_count,
    repartition_by_bucket,
    read_bucketed_table,
    write_buckets,
)
from panelfolio.sources.scratch import materialize, scratch_path, scratch_scope
from panelfolio.sources.storage import Folder, write_table, write_tables
from panelfolio.sources.tables import require_columns
from panelfolio.sources.vendor_files import read_lines
from panelfolio.study import FULL_CUTOFF, MAX_MISSING


def panel_paths(folder: str) -> tuple[str, str]:
    """Return the paths of the price and ratio panels under a shared folder."""
    return f"{folder}/prices", f"{folder}/ratios"


def write_panel(panel: DataFrame, path: str) -> DataFrame:
    """Overwrite a panel. Files are range-partitioned by date, so date filters can skip files."""
    return write_table(partition_by_panel_key(panel), path)


def store_price_panel(
    raw_prices: DataFrame,
    path: str,
    cutoff: date | None = FULL_CUTOFF,
    legacy_decimal: bool = False,
) -> DataFrame:
    """Clean the raw returns, write the panel to ``path``, and return the stored table."""
    with scratch_scope(raw_prices.sparkSession):
        prices = ParsedFeed.of_prices(raw_prices, cutoff, legacy_decimal)
        return _overwrite_panel(prices.price_panel(cutoff), prices.rejected, path)


def store_ratio_panel(
    raw_ratios: DataFrame,
    raw_prices: DataFrame,
    path: str,
    cutoff: date | None = FULL_CUTOFF,
    max_missing: int = MAX_MISSING,
) -> DataFrame:
    """Clean the raw ratios, join sectors from the raw prices, and write the panel to ``path``."""
    sector_feed = raw_prices.selectExpr(
        "record_id", *PANEL_KEY, "sic2", "string(NULL) AS ret"
    )
    with scratch_scope(raw_ratios.sparkSession):
        sectors, ratios = run_concurrently(
            raw_ratios.sparkSession,
            partial(materialize, first_sector(latest_prices(sector_feed)), "sectors"),
            partial(
                MarkedRatios.of, raw_ratios, values_until=cutoff, keep_rejected=True
            ),
        )
        panel = apply_cutoff(ratios.complete_rows(max_missing), cutoff).join(
            sectors, "permno"
        )
        return _overwrite_panel(partition_by_panel_key(panel), ratios.rejected, path)


def store_prices_from_lines(
    lines: DataFrame,
    path: str,
    cutoff: date | None = FULL_CUTOFF,
    plain: bool = False,
    texts: Collection[str] = (),
) -> DataFrame:
    """Clean the lines of return files and write the panel to ``path``, keeping all extra columns.

    Each extra column is inferred as numeric or string from the deduplicated lines, unless listed in ``texts``.
    Rows from an export also keep their ``record_id`` and their source line count, ``n_lines``.
    """
    with scratch_scope(lines.sparkSession):
        delivery = Delivery.of_prices(lines, plain)
        panel = price_panel(delivery.prices(texts=texts, traced=True), cutoff)
        return _overwrite_panel(partition_by_panel_key(panel), delivery.rejected, path)


def store_panels(
    raw_prices: DataFrame,
    raw_ratios: DataFrame,
    price_path: str,
    ratio_path: str,
    cutoff: date | None = FULL_CUTOFF,
    max_missing: int = MAX_MISSING,
    legacy_decimal: bool = False,
) -> None:
    """Clean both feeds and atomically replace the published panels. A failed run keeps the old pair."""
    draft = stage_panels(
        raw_prices,
        raw_ratios,
        price_path,
        ratio_path,
        cutoff,
        max_missing,
        legacy_decimal,
    )
    draft.publish()


def stage_panels(
    raw_prices: DataFrame,
    raw_ratios: DataFrame,
    price_path: str,
    ratio_path: str,
    cutoff: date | None = FULL_CUTOFF,
    max_missing: int = MAX_MISSING,
    legacy_decimal: bool = False,
) -> Draft:
    """Write the next release of both panels without publishing it.

    Each feed is parsed once. Deduplication, sector lookup and the join then share the bucketing shuffle.
    """
    with scratch_scope(raw_prices.sparkSession):
        builder = PanelBuilder(raw_prices, raw_ratios, cutoff, legacy_decimal)
        return builder.stage(price_path, ratio_path, cutoff, max_missing)


class PanelBuilder:
    """Builds pairs of panels for any cutoff up to ``last_cutoff``, from one pass over each raw feed.

    The parsed feeds are cached as intermediate tables, and parsed again if their scratch scope has ended.
    """

    def __init__(
        self,
        raw_prices: DataFrame,
        raw_ratios: DataFrame,
        last_cutoff: date | None = FULL_CUTOFF,
        legacy_decimal: bool = False,
    ):
        require_columns(raw_prices, ["sic2"], "the raw prices")
        self._spark = raw_prices.sparkSession
        self._last_cutoff = last_cutoff
        self._parsers = [
            partial(ParsedFeed.of_prices, raw_prices, last_cutoff, legacy_decimal),
            partial(
                MarkedRatios.of,
                raw_ratios,
                values_until=last_cutoff,
                keep_rejected=True,
            ),
        ]
        self._feeds = self._scratch = None

    def store(
        self, price_path: str, ratio_path: str, cutoff: date | None, max_missing: int
    ) -> None:
        """Stage and publish both panels. See :func:`store_panels`."""
        self.stage(price_path, ratio_path, cutoff, max_missing).publish()

    def stage(
        self, price_path: str, ratio_path: str, cutoff: date | None, max_missing: int
    ) -> Draft:
        """Write the next release without publishing it. See :func:`stage_panels`."""
        if (cutoff or date.max) > (self._last_cutoff or date.max):
            raise ValueError(
                f"The feeds are read up to {self._last_cutoff}, so no cutoff can be later"
            )
        spark, (prices, ratios) = self._spark, self._parsed()

        def stage_release() -> Draft:
            n_buckets = bucket_count(spark, prices.figure)
            complete_ratios = apply_cutoff(ratios.complete_rows(max_missing), cutoff)
            ratio_panel = _with_sectors(
                complete_ratios, prices.sectors(n_buckets), n_buckets
            )
            store = PanelStore(spark, price_path, ratio_path)
            return store.stage(
                prices.price_panel(cutoff, n_buckets), ratio_panel, n_buckets
            )

        return _write_with_quarantine(
            stage_release, {price_path: prices.rejected, ratio_path: ratios.rejected}
        )

    def _parsed(self) -> tuple[ParsedFeed, MarkedRatios]:
        if self._scratch is None or not self._scratch.has("parsed"):
            self._feeds = tuple(run_concurrently(self._spark, *self._parsers))
            self._scratch = Folder(self._spark, scratch_path(self._spark, "feeds"))
            Folder(self._spark, f"{self._scratch.location}/parsed").create()
        return self._feeds


def republish_panels(
    raw_prices: DataFrame,
    raw_ratios: DataFrame,
    folder: str,
    cutoff: date | None = FULL_CUTOFF,
) -> DataFrame:
    """Replace the panels published in a folder, and return the changed rows.

    These are written to ``changed_rows``, and ratios present in only one release to ``changed_ratios``.
    Publishing comes last, so a rerun after a failure at any step completes all the outputs.
    """
    paths = panel_paths(folder)
    old_panels = load_panels(raw_prices.sparkSession, *paths)
    draft = stage_panels(raw_prices, raw_ratios, *paths, cutoff)
    new_panels = draft.panels()
    changes = {
        "changed_rows": changed_rows(old_panels, new_panels),
        "changed_ratios": changed_ratios(old_panels, new_panels),
    }
    changes = write_tables(changes, folder)
    draft.publish()
    return changes["changed_rows"]


def store_panels_from_files(
    spark: SparkSession,
    price_files: str,
    ratio_files: str,
    price_path: str,
    ratio_path: str,
    cutoff: date | None = FULL_CUTOFF,
    max_missing: int = MAX_MISSING,
    legacy_decimal: bool = False,
    discarded: Collection[str] = FISCAL_DATES,
    numbers: Collection[str] = (),
    plain: bool = False,
) -> Panels:
    """Build, publish and load both panels from tab-separated vendor files. This is the cleaning entry point.

    Each input is a file, or a folder of files whose headers may differ. An extra column is typed as string if
    any deduplicated line has text in it, unless it is a ratio listed in ``numbers``. The ``discarded`` ratios
    are dropped. In ``plain`` files, quotes, a byte order mark and a ``record_id`` column have no
    special meaning. Otherwise this works like :func:`store_panels`.
    """

    def parse_price_files() -> tuple[Delivery, DataFrame]:
        delivery = Delivery.of_prices(
            read_lines(spark, price_files, keep_mark=plain), plain
        )
        return delivery, delivery.prices(legacy_decimal)

    def parse_ratio_files() -> tuple[Delivery, DataFrame]:
        delivery = Delivery.of_ratios(
            read_lines(spark, ratio_files, keep_mark=plain), plain
        )
        return delivery, apply_cutoff(
            delivery.ratios(max_missing, discarded, numbers), cutoff
        )

    with scratch_scope(spark):
        (price_delivery, prices), (ratio_delivery, ratios) = run_concurrently(
            spark, parse_price_files, parse_ratio_files
        )
        n_buckets = bucket_count(spark, price_delivery.n_winners)
        prices = repartition_by_bucket(prices, n_buckets)
        panels = price_panel(prices, cutoff), _with_sectors(
            ratios, first_sector(prices), n_buckets
        )
        stage_release = partial(
            PanelStore(spark, price_path, ratio_path).stage, *panels, n_buckets
        )
        _write_with_quarantine(
            stage_release,
            {price_path: price_delivery.rejected, ratio_path: ratio_delivery.rejected},
        ).publish()
    return load_panels(spark, price_path, ratio_path)


def rebuild_panels(
    raw_prices: DataFrame,
    raw_ratios: DataFrame,
    folder: str,
    cutoff: date | None = FULL_CUTOFF,
) -> Panels:
    """Store both panels in one folder, and load them."""
    paths = panel_paths(folder)
    store_panels(raw_prices, raw_ratios, *paths, cutoff)
    return load_panels(raw_prices.sparkSession, *paths)


def load_panels(
    spark: SparkSession, price_path: str, ratio_path: str, check_keys: bool = False
) -> Panels:
    """Load the latest published panels. ``check_keys`` validates their keys in one scan, without a shuffle."""
    panels = PanelStore(spark, price_path, ratio_path).load()
    if check_keys:
        check_panel_keys(panels)
    return panels


def check_panel_keys(panels: Panels) -> None:
    """Raise ``ValueError`` if either panel has duplicate, null or non-month-end keys."""
    run_concurrently(
        panels.prices.sparkSession,
        partial(checked_calendar, panels.prices, "the price panel"),
        partial(checked_calendar, panels.ratios, "the ratio panel"),
    )


def adopt_panels(prices: DataFrame, ratios: DataFrame) -> Panels:
    """Validate the columns and keys of two externally cleaned panels, and wrap them in ``Panels``."""
    require_columns(prices, [*PANEL_KEY, "ret"], "the price panel")
    require_columns(ratios, [*PANEL_KEY, "sic2"], "the ratio panel")
    price_dates = checked_calendar(prices, "the price panel")
    return Panels(
        prices, ratios, price_dates, checked_calendar(ratios, "the ratio panel")
    )


def co_bucket_panels(panels: Panels) -> Panels:
    """Materialize both panels as co-bucketed intermediate tables, so strategy snapshots avoid a shuffle."""
    if panels.share_buckets:
        return panels
    spark = panels.prices.sparkSession
    n_buckets = bucket_count(spark, panels.prices.count())

    def materialize_bucketed(panel: DataFrame) -> DataFrame:
        path = Folder(spark, scratch_path(spark, "panel")).location
        write_buckets(repartition_by_bucket(panel, n_buckets), path, n_buckets)
        return read_bucketed_table(spark, path, panel.schema, n_buckets)

    prices, ratios = run_concurrently(
        spark,
        partial(materialize_bucketed, panels.prices),
        partial(materialize_bucketed, panels.ratios),
    )
    return replace(panels, prices=prices, ratios=ratios, share_buckets=True)


def checked_calendar(panel: DataFrame, description: str) -> Calendar:
    """Return a panel's calendar, after checking that its keys are unique, non-null and at month ends."""
    is_valid_key = "count = 1 AND permno IS NOT NULL AND date IS NOT NULL AND date = last_day(date)"
    monthly_counts = (
        panel.groupBy(PANEL_KEY)
        .count()
        .groupBy(last_day("date").alias("month"))
        .agg(expr(f"count_if(NOT ({is_valid_key})) AS n_faulty"))
        .collect()
    )
    n_invalid_keys = sum(row.n_faulty for row in monthly_counts)
    if n_invalid_keys:
        raise ValueError(
            f"{n_invalid_keys} keys of {description} are repeated, null or not at a month end"
        )
    return Calendar(row.month for row in monthly_counts)


def _with_sectors(ratios: DataFrame, sectors: DataFrame, n_buckets: int) -> DataFrame:
    return repartition_by_bucket(ratios, n_buckets).join(
        sectors.hint("shuffle_hash"), "permno"
    )


def _overwrite_panel(panel: DataFrame, rejected_df: DataFrame, path: str) -> DataFrame:
    return _write_with_quarantine(
        partial(write_table, panel, path), {path: rejected_df}
    )


def _write_with_quarantine[Stored](
    write_fn: Callable[[], Stored], rejected_by_path: Mapping[str, DataFrame]
) -> Stored:
    """Run ``write_fn`` and return its result, concurrently writing each panel's rejected rows."""
    quarantine_writes = [
        partial(write_table, df, f"{path.rstrip('/')}_rejected")
        for path, df in rejected_by_path.items()
    ]
    return run_concurrently(
        next(iter(rejected_by_path.values())).sparkSession, write_fn, *quarantine_writes
    )[0]
