"""Streaming jobs for raw financial ratio records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, to_date

from panelfolio.functions.numeric import quoted
from panelfolio.functions.parsing import parse_month_end
from panelfolio.operators.cleaning import (
    PANEL_KEY,
    filter_valid_records,
    dense_columns,
    deduplicate_feeds,
    parse_ratio_records,
    rejection_reason,
)
from panelfolio.session import run_concurrently
from panelfolio.sources.scratch import scratch_scope
from panelfolio.sources.storage import Folder, write_tables
from panelfolio.sources.tables import create_small_table
from panelfolio.streaming.feeds import StreamJob
from panelfolio.study import MAX_MISSING

RECORD_STATUS_SCHEMA = (
    "record_id bigint, permno bigint, date date, n_missing int, status string, sic2 int"
)
MATCH_SCHEMA = "permno bigint, date date, price_day date, ratio_day date"


class RatioCleaningJob(StreamJob):
    """Deduplicates records and appends each to ``accepted`` (with its sector) or ``quarantine``.

    Uses the ratio columns and sector lookup persisted by :meth:`set_up`, so validation is
    consistent across restarts.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._kept = spark.read.parquet(f"{output_dir}/kept_ratios").first().names
        self._sectors = spark.read.parquet(f"{output_dir}/sectors").withColumn(
            "has_prices", lit(True)
        )

    @staticmethod
    def set_up(
        raw_prices: DataFrame,
        raw_ratios: DataFrame,
        output_dir: str,
        max_missing: int = MAX_MISSING,
    ) -> None:
        """Persist the ratio column selection and sector lookup from the current data, unless already done."""
        spark = raw_prices.sparkSession
        output_folder = Folder(spark, output_dir)
        if output_folder.has("_set_up"):
            return
        with scratch_scope(spark):
            deduplicated = deduplicate_feeds(raw_prices, raw_ratios, ratio_values=[])
            ratio_columns = dense_columns(deduplicated.ratios.missing, max_missing)
            ratio_columns_df = create_small_table(
                spark, [(ratio_columns,)], "names array<string>"
            )
            write_tables(
                {"kept_ratios": ratio_columns_df, "sectors": deduplicated.sectors},
                output_dir,
            )
        output_folder.mark("_set_up")

    def prepare(self, raw_ratios: DataFrame) -> DataFrame:
        ratio_columns = [quoted(name) for name in self._kept]
        null_count_sql = " + ".join(
            ["0", *(f"int({column} IS NULL)" for column in ratio_columns)]
        )
        records = parse_ratio_records(raw_ratios)
        return records.selectExpr(
            "record_id", *PANEL_KEY, *ratio_columns, f"{null_count_sql} AS n_missing"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # IDs mostly increase over time, so filtering on the batch's ID range skips most older files.
        min_id, max_id = batch_df.agg(F.min("record_id"), F.max("record_id")).first()
        existing_df = self._verdicts().filter(col("batch_id") < batch_id)
        seen_df = existing_df.filter(col("record_id").between(min_id, max_id))
        new_df = batch_df.dropDuplicates(["record_id"]).join(
            seen_df, "record_id", "anti"
        )
        status = (
            rejection_reason()
            .when(col("n_missing") > 0, "incomplete")
            .when(isnull("has_prices"), "no_prices")
            .otherwise("ok")
        )
        status_df = (
            new_df.join(self._sectors, "permno", "left")
            .withColumn("status", status)
            .withColumn("sic2", expr("IF(status = 'ok', sic2, NULL)"))
            .drop("has_prices")
        )
        status_df = self.for_this_batch(status_df)
        run_concurrently(
            self.spark,
            lambda: self.append(
                "accepted", status_df.filter("status = 'ok'"), batch_id
            ),
            lambda: self.append(
                "quarantine", status_df.filter("status != 'ok'"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._verdicts().drop("batch_id")

    def _verdicts(self) -> DataFrame:
        accepted_df = self.appended("accepted", RECORD_STATUS_SCHEMA)
        return accepted_df.unionByName(
            self.appended("quarantine", RECORD_STATUS_SCHEMA)
        )


class PanelMatchJob(StreamJob):
    """Maintains each feed's first arrival date per security and month in the ``matches`` table.

    The feeds are unioned and aggregated by key. A stream-stream join would have to keep every
    record in state, because its match may arrive years later.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._matches = self.table("matches", MATCH_SCHEMA, self._earliest_days, "date")

    def prepare(self, raw_prices: DataFrame, raw_ratios: DataFrame) -> DataFrame:
        def select_arrival_dates(
            feed: DataFrame, date_column: str, output_column: str
        ) -> DataFrame:
            month = parse_month_end(date_column).alias("date")
            return filter_valid_records(
                feed.select("permno", month, to_date("loaded_at").alias(output_column))
            )

        prices = select_arrival_dates(raw_prices, "date", "price_day")
        ratios = select_arrival_dates(raw_ratios, "public_date", "ratio_day")
        return prices.unionByName(ratios, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._matches.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._matches.read().selectExpr(
            "*",
            "IF(price_day IS NULL OR ratio_day IS NULL, NULL, greatest(price_day, ratio_day)) AS ready_day",
            """CASE WHEN ratio_day IS NULL THEN 'prices_only'
                    WHEN price_day IS NULL THEN 'ratios_only'
                    ELSE 'matched' END AS status""",
        )

    @staticmethod
    def _earliest_days(arrivals: DataFrame) -> DataFrame:
        return arrivals.groupBy(PANEL_KEY).agg(
            *(F.min(name).alias(name) for name in ("price_day", "ratio_day"))
        )
