"""Each streaming job ends with the same table after a crash, in any order of arrival, and as it grows."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import rand, struct, xxhash64

from panelfolio.operators.allocations import Book
from panelfolio.operators.cleaning import (
    latest_records,
    parse_price_records,
    rejection_reason,
)
from panelfolio.queries import streams, streams_sql
from panelfolio.queries.inputs import read_raw_feeds
from panelfolio.queries.shared_sql import RATIO_NAMES
from panelfolio.sources import changelog
from panelfolio.sources.tables import read_table, create_small_table
from panelfolio.streaming import prices, ratios, series
from panelfolio.streaming.feeds import read_feed
from tests.support import assert_same_rows, month, run_sql, sample_dir, to_sorted_tuples

JOBS = {
    prices.PricePanelJob: (["raw_prices"], streams_sql.STREAM_PRICE_PANEL),
    prices.MarketReturnsJob: (["raw_prices"], streams_sql.STREAM_MARKET_RETURNS),
    prices.LatestMomentumJob: (["raw_prices"], streams_sql.STREAM_LATEST_MOMENTUM),
    prices.PortfolioReturnsJob: (["raw_prices"], streams_sql.STREAM_PORTFOLIO_RETURNS),
    ratios.RatioCleaningJob: (["raw_ratios"], streams_sql.STREAM_RATIO_CLEANING),
    ratios.PanelMatchJob: (
        ["raw_prices", "raw_ratios"],
        streams_sql.STREAM_PANEL_MATCH,
    ),
    series.SeriesRiskJob: (["return_series"], streams_sql.STREAM_SERIES_RISK),
}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, output_dir) -> dict:
    """Per job: the batches it applied and its result, after a crash that makes Spark repeat one."""
    shuffled = {}
    for name in ("raw_prices", "raw_ratios", "return_series"):
        table = read_table(spark, awkward_dir, name)
        table.repartition(4, rand(4)).write.parquet(str(output_dir / name))
        shuffled[name] = str(output_dir / name), dict(table.dtypes)
    book = Book.of(read_table(spark, awkward_dir, "allocations"))
    known_beforehand = {prices.PortfolioReturnsJob: [book]}
    ratios.RatioCleaningJob.set_up(
        *read_raw_feeds(spark, awkward_dir), str(output_dir / "RatioCleaningJob")
    )

    def run(job_class):
        folder = str(output_dir / job_class.__name__)
        applied = []

        class CrashesOnce(job_class):
            def apply(self, batch, batch_id):
                super().apply(batch, batch_id)
                applied.append(batch_id)
                if applied == [0, 1]:
                    raise InterruptedError

        def attempt():
            feeds = [
                read_feed(spark, *shuffled[name], batch_bytes=1)
                for name in JOBS[job_class][0]
            ]
            return CrashesOnce(
                spark, folder, *known_beforehand.get(job_class, [])
            ).catch_up(*feeds)

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            attempt()
        return applied, attempt().toArrow()

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {job_class: pool.submit(run, job_class) for job_class in JOBS}


@pytest.mark.parametrize("job_class", JOBS)
def test_a_repeated_batch_and_random_arrival_change_nothing(
    restarted, awkward_dir, job_class
):
    applied, result = restarted[job_class].result()
    assert applied == [0, 1, 1, 2, 3]
    assert_same_rows(result, run_sql(awkward_dir, JOBS[job_class][1]))


def test_rejected_records_are_quarantined_once(
    spark, restarted, awkward_dir, output_dir
):
    quarantine = spark.read.parquet(str(output_dir / "PricePanelJob" / "rejected"))
    records = parse_price_records(
        read_table(spark, awkward_dir, "raw_prices").withColumn("raw", struct("*"))
    )
    expected = records.select("raw.*", rejection_reason().alias("reason")).filter(
        "reason IS NOT NULL"
    )
    assert_same_rows(quarantine.drop("batch_id"), expected)


def test_accepted_ratio_records_carry_their_values(spark, restarted, output_dir):
    accepted = spark.read.parquet(str(output_dir / "RatioCleaningJob" / "accepted"))
    assert 0 < accepted.dropna(subset=RATIO_NAMES).count() == accepted.count()


def test_the_momentum_state_stays_at_nine_rows_per_security(
    spark, restarted, output_dir
):
    frames = prices.LatestMomentumJob(
        spark, str(output_dir / "LatestMomentumJob")
    )._frames.read()
    assert frames.groupBy("permno").count().agg(F.max("count")).first()[0] == 9


def test_every_backfill_follows_a_table_that_grows_file_by_file(
    spark, awkward_dir, tmp_path
):
    names = [name for name in vars(streams) if name.startswith("stream_")]
    data = tmp_path / "data"
    output = tmp_path / "output"
    data.mkdir()
    pq.write_table(
        pq.read_table(f"{awkward_dir}/allocations.parquet"),
        data / "allocations.parquet",
    )

    def check(name: str) -> None:
        found = getattr(streams, name)(spark, str(data), str(output / name)).toArrow()
        expected = run_sql(str(data), getattr(streams_sql, name.upper()))
        # That job goes by the sectors of its first run.
        settled_earlier = ["status", "sic2"] if name == "stream_ratio_cleaning" else []
        assert_same_rows(found.drop(settled_earlier), expected.drop(settled_earlier))

    for part in range(3):
        for name in ("raw_prices", "raw_ratios", "return_series"):
            (data / f"{name}.parquet").mkdir(exist_ok=True)
            rows = pq.read_table(f"{awkward_dir}/{name}.parquet")[part::3]
            pq.write_table(rows, data / f"{name}.parquet" / f"part {part}.parquet")
        with ThreadPoolExecutor(len(names)) as pool:
            assert len(list(pool.map(check, names))) == len(JOBS)


def test_a_small_batch_writes_rows_in_proportion_to_itself(spark, tmp_path):
    table = partial(read_table, spark, sample_dir("sf0.001"))
    book = Book.of(table("allocations"))

    def rows_written(job_class) -> list[int]:
        folder = tmp_path / job_class.__name__
        feeds = [table(name) for name in JOBS[job_class][0]]
        job = job_class(
            spark,
            str(folder),
            *([book] if job_class is prices.PortfolioReturnsJob else []),
        )
        job.apply(job.prepare(*feeds), 0)
        job.apply(
            job.prepare(
                *(feed.orderBy(xxhash64(*feed.columns)).limit(5) for feed in feeds)
            ),
            1,
        )
        files = [folder.glob(f"*/segment={batch}/*.parquet") for batch in (0, 1)]
        return [
            sum(pq.read_metadata(file).num_rows for file in batch) for batch in files
        ]

    with ThreadPoolExecutor(len(JOBS)) as pool:
        for backfill, update in pool.map(
            rows_written, JOBS.keys() - {ratios.RatioCleaningJob}
        ):
            assert 0 < update <= 50 and backfill > 10 * update


def test_a_change_log_compacts_itself_and_hides_an_unfinished_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "COMPACT_EVERY", 2)
    log = changelog.ChangeLog(
        spark, str(tmp_path), prices.RECORD_SCHEMA, latest_records, "date"
    )
    assert log.read().isEmpty()
    for batch in [0, 1, 2, 3, 3, 4, 5]:
        rows = [(permno, month(1), batch, batch / 10) for permno in (batch, 9)]
        log.append(create_small_table(spark, rows, prices.RECORD_SCHEMA), batch)
    create_small_table(
        spark, [(9, month(1), 6, 0.6)], prices.RECORD_SCHEMA
    ).write.parquet(f"{tmp_path}/segment=6")
    assert to_sorted_tuples(log.read(), "permno", "ret") == [
        *((batch, batch / 10) for batch in range(6)),
        (9, 0.5),
    ]
    assert {file.split("/")[-2] for file in log.read().inputFiles()} == {
        "segment=3",
        "segment=5",
    }
