"""Streaming jobs for raw return records, handling late data, duplicates and restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from panelfolio.functions.statistics import compound_growth
from panelfolio.operators.allocations import PORTFOLIO, Book
from panelfolio.operators.calendar import Calendar, expand_to_return_dates
from panelfolio.operators.cleaning import (
    PANEL_KEY,
    filter_valid_records,
    latest_records,
    parse_price_records,
    rejection_reason,
)
from panelfolio.operators.portfolio import join_months_held
from panelfolio.session import run_concurrently
from panelfolio.sources.changelog import merge_by_latest_batch
from panelfolio.streaming.feeds import StreamJob

RECORD_COLUMNS = [*PANEL_KEY, "record_id", "ret"]
RECORD_SCHEMA = "permno bigint, date date, record_id bigint, ret double"


def _parse_valid_returns(raw_prices: DataFrame) -> DataFrame:
    return filter_valid_records(parse_price_records(raw_prices)).select(RECORD_COLUMNS)


class PricePanelJob(StreamJob):
    """Upserts the latest record per security and month into ``panel``; invalid rows go to ``rejected``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._panel = self.table(
            "panel", f"{RECORD_SCHEMA}, delay_days int", latest_records, "date"
        )

    def prepare(self, raw_prices: DataFrame) -> DataFrame:
        """Parse and validate records, keeping the ``raw`` row of rejected ones for quarantine."""
        records = parse_price_records(raw_prices.withColumn("raw", struct("*")))
        return records.withColumn("reason", rejection_reason()).selectExpr(
            *RECORD_COLUMNS,
            "datediff(date(loaded_at), date) AS delay_days",
            "reason",
            "IF(reason IS NULL, NULL, raw) AS raw",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("reason IS NULL").drop("reason", "raw")
        rejected_df = batch_df.filter("reason IS NOT NULL").select("raw.*", "reason")
        run_concurrently(
            self.spark,
            lambda: self._panel.append(valid_df, batch_id),
            lambda: self.append("rejected", rejected_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self._panel.read()


class MarketReturnsJob(StreamJob):
    """Maintains current and first-reported market returns in the ``benchmark`` table.

    Only the months present in a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        reports_schema = f"{RECORD_SCHEMA}, first_id bigint, first_ret double"
        benchmark_schema = (
            "date date, n_securities bigint, n_restated bigint, n_returns bigint, "
            "market_ret double, first_ret double, batch_id int"
        )
        self._reports = self.table(
            "reports", reports_schema, self._first_and_latest, "date"
        )
        self._benchmark = self.table(
            "benchmark", benchmark_schema, merge_by_latest_batch(["date"]), "date"
        )

    def prepare(self, raw_prices: DataFrame) -> DataFrame:
        return _parse_valid_returns(raw_prices).selectExpr(
            "*", "record_id AS first_id", "ret AS first_ret"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._reports.append(batch_df, batch_id)
        reports = self._reports.changes(batch_id).filter(
            Calendar.of(batch_df).holds("date")
        )
        by_month = self._first_and_latest(reports).groupBy("date")
        benchmark = by_month.agg(
            expr("count(*) AS n_securities"),
            expr("count_if(first_id < record_id) AS n_restated"),
            expr("count(ret) AS n_returns"),
            expr("avg(ret) AS market_ret"),
            expr("avg(first_ret) AS first_ret"),
            lit(batch_id).alias("batch_id"),
        )
        self._benchmark.append(benchmark, batch_id, is_merged=True)

    def result(self) -> DataFrame:
        return self._benchmark.read().drop("batch_id")

    @staticmethod
    def _first_and_latest(reports: DataFrame) -> DataFrame:
        return reports.groupBy(PANEL_KEY).agg(
            expr("max(record_id) AS record_id"),
            expr("max_by(ret, record_id) AS ret"),
            expr("min(first_id) AS first_id"),
            expr("min_by(first_ret, first_id) AS first_ret"),
        )


class LatestMomentumJob(StreamJob):
    """Maintains each security's momentum over its trailing ``months`` calendar months in ``scores``.

    Only the securities present in a batch are rescored. A security's latest month never decreases,
    so records outside the lookback window are never needed again and compaction drops them.
    """

    def __init__(self, spark: SparkSession, output_dir: str, months: int = 9):
        super().__init__(spark, output_dir)
        schema = "permno bigint, last_date date, n_rows bigint, n_returns bigint, momentum double"
        self._months = months
        self._frames = self.table(
            "frames", RECORD_SCHEMA, self._latest_frames, "permno"
        )
        self._scores = self.table(
            "scores",
            f"{schema}, batch_id int",
            merge_by_latest_batch(["permno"]),
            "permno",
        )

    def prepare(self, raw_prices: DataFrame) -> DataFrame:
        return _parse_valid_returns(raw_prices)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._frames.append(batch_df, batch_id)
        records = self._frames.changes(batch_id).join(
            batch_df.select("permno").distinct(), "permno", "semi"
        )
        by_security = self._latest_frames(records).groupBy("permno")
        scores = by_security.agg(
            F.max("date").alias("last_date"),
            count("*").alias("n_rows"),
            count("ret").alias("n_returns"),
            when(count("*") == self._months, compound_growth()).alias("momentum"),
            lit(batch_id).alias("batch_id"),
        )
        self._scores.append(scores, batch_id, is_merged=True)

    def result(self) -> DataFrame:
        return self._scores.read().drop("batch_id")

    def _latest_frames(self, records: DataFrame) -> DataFrame:
        age_months = expr("months_between(max(date) OVER (PARTITION BY permno), date)")
        latest_df = latest_records(records).withColumn("age", age_months)
        return latest_df.filter(col("age") < self._months).drop("age")


class PortfolioReturnsJob(StreamJob):
    """Maintains the monthly ``returns`` table for portfolios whose holdings are known in advance.

    The months present in a batch are recomputed from the latest records, so a restatement exactly
    replaces the previous contribution. The first batch containing a month writes it for all portfolios;
    later batches update only the portfolios that hold a security in the batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str, book: Book):
        super().__init__(spark, output_dir)
        schema = (
            "portfolio_id bigint, date date, n_priced bigint, ret double, batch_id int"
        )
        self._book = book
        self._panel = self.table("panel", RECORD_SCHEMA, latest_records, "date")
        self._returns = self.table(
            "returns", schema, merge_by_latest_batch(["portfolio_id", "date"]), "date"
        )

    def prepare(self, raw_prices: DataFrame) -> DataFrame:
        return _parse_valid_returns(raw_prices)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._panel.append(batch_df, batch_id),
            lambda: self._returns.append(
                self._changed_returns(batch_df, batch_id), batch_id, is_merged=True
            ),
        )

    def result(self) -> DataFrame:
        return self._returns.read().drop("batch_id")

    def _changed_returns(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_months = Calendar.of(batch_df)
        existing_df = self._panel.changes(batch_id - 1).filter(
            batch_months.holds("date")
        )
        prices = (
            existing_df.unionByName(
                batch_df.withColumn("arrived", lit(True)), allowMissingColumns=True
            )
            .groupBy(PANEL_KEY)
            .agg(expr("max_by(ret, record_id) AS ret"), expr("any(arrived) AS arrived"))
        )
        book = self._book.during(batch_months)
        return (
            join_months_held(
                book.holdings, self.for_this_batch(prices), batch_months, PORTFOLIO
            )
            .unionByName(
                expand_to_return_dates(book.periods, batch_months),
                allowMissingColumns=True,
            )
            .groupBy("portfolio_id", "date")
            .agg(
                expr("count(ret) AS n_priced"),
                expr("coalesce(sum(weight * ret), 0D) AS ret"),
                expr("any(arrived) AS arrived"),
                lit(batch_id).alias("batch_id"),
            )
            .filter(col("arrived") | ~Calendar.of(existing_df).holds("date"))
            .drop("arrived")
        )
