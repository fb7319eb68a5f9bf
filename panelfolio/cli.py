"""The command line: clean vendor files, backtest, tune, or run a ready-made job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelfolio import strategies, study
from panelfolio.operators.audits import calendar_coverage
from panelfolio.operators.calendar import Schedule
from panelfolio.operators.cleaning import Panels
from panelfolio.operators.deliveries import FISCAL_DATES
from panelfolio.operators.trials import rank_trials
from panelfolio.plans.backtest import backtest
from panelfolio.plans.panels import load_panels, panel_paths, store_panels_from_files
from panelfolio.plans.reports import performance_report
from panelfolio.plans.research import ResearchRun
from panelfolio.plans.tuning import adaptive_search
from panelfolio.queries import (
    cleaning,
    fundamentals,
    market,
    momentum,
    portfolios,
    series,
    strategy,
    streams,
)
from panelfolio.session import cluster_session, local_session
from panelfolio.sources.scratch import scratch_scope
from panelfolio.sources.storage import write_table

JOB_MODULES = [
    cleaning,
    market,
    momentum,
    fundamentals,
    strategy,
    portfolios,
    series,
    streams,
]

FIXED_STRATEGIES = {
    "entire-market": strategies.entire_market,
    "cap-weighted": strategies.cap_weighted,
    "sector-leaders": strategies.sector_leaders,
    "sector-momentum": strategies.sector_momentum,
    "long-short-momentum": strategies.long_short_momentum,
    "profit-tilt": strategies.profit_tilt,
}


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in :mod:`panelfolio.queries`, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in get_builtin_jobs().items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelfolio").setLevel(logging.INFO)
    spark = local_session(options.local) if options.local else cluster_session()
    options.run(spark, options).show()


def cutoff_day(text: str) -> date:
    """Parse an ISO date such as 2017-01-01. A bare year means 1 January, which excludes that year."""
    return date(int(text), 1, 1) if len(text) == 4 else date.fromisoformat(text)


def _make_panel_builder(
    spark: SparkSession, options: argparse.Namespace
) -> Callable[..., Panels]:
    read_options = {
        name: getattr(options, name)
        for name in ("legacy_decimal", "discarded", "numbers", "plain")
    }
    return partial(
        store_panels_from_files, spark, options.prices, options.ratios, **read_options
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    panels = _make_panel_builder(spark, options)(
        *panel_paths(options.output), options.cutoff, options.max_missing
    )
    return calendar_coverage(panels).orderBy("date")


def _backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    cluster_momentum = strategies.ClusterMomentum(options.clusters, options.variance)
    schedule = Schedule(options.n_prices, options.n_ratios, options.frequency)
    panels = load_panels(spark, *panel_paths(options.panels))
    selected_strategy = FIXED_STRATEGIES.get(options.strategy, cluster_momentum)
    result = backtest(panels, selected_strategy, schedule, options.output)
    return performance_report(result, options.output).metrics


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    panels = load_panels(spark, *panel_paths(options.panels))
    return rank_trials(
        adaptive_search(panels, options.output, options.trials, seed=options.seed)
    )


def _research(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = (
        options.training_cutoff,
        options.cutoff,
        options.trials,
        options.max_missing,
    )
    return ResearchRun(
        spark, _make_panel_builder(spark, options), options.output, *settings
    ).run()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_builtin_jobs()[options.job]
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    with scratch_scope(spark):
        result = (
            job(spark, options.data, options.output)
            if takes_output_dir
            else job(spark, options.data)
        )
        return write_table(result, f"{options.output}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelfolio", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=True, help="folder for the tables that it writes"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        return subparser

    clean_cmd = add_command(
        "clean", _clean, "clean vendor files into the stored panels"
    )
    backtest_cmd = add_command(
        "backtest", _backtest, "backtest a strategy and write its report"
    )
    search_cmd = add_command(
        "search", _search, "search the cluster momentum strategy's parameters"
    )
    research_cmd = add_command(
        "research", _research, "run the whole study from vendor files"
    )
    run_cmd = add_command(
        "run", _run, "run a ready-made job on a folder of Parquet tables"
    )

    for subparser in (clean_cmd, research_cmd):
        subparser.add_argument(
            "--prices", required=True, help="file or folder of monthly returns"
        )
        subparser.add_argument(
            "--ratios", required=True, help="file or folder of financial ratios"
        )
        subparser.add_argument("--cutoff", type=cutoff_day, default=study.FULL_CUTOFF)
        subparser.add_argument("--max-missing", type=int, default=study.MAX_MISSING)
        subparser.add_argument(
            "--discarded", nargs="*", default=FISCAL_DATES, help="ratio columns to drop"
        )
        subparser.add_argument(
            "--numbers", nargs="*", default=(), help="ratio columns that are never text"
        )
        subparser.add_argument(
            "--plain", action="store_true", help="no quoting and no record numbers"
        )
        subparser.add_argument(
            "--legacy-decimal", action="store_true", help="put a 0 before every point"
        )
    for subparser in (backtest_cmd, search_cmd):
        subparser.add_argument(
            "--panels", required=True, help="the output folder of clean"
        )
    for subparser in (search_cmd, research_cmd):
        subparser.add_argument("--trials", type=int, default=study.SEARCH_TRIALS)

    backtest_cmd.add_argument(
        "--strategy", choices=["cluster-momentum", *FIXED_STRATEGIES], required=True
    )
    backtest_cmd.add_argument(
        "--n-prices", type=int, default=1, help="months of returns to look back on"
    )
    backtest_cmd.add_argument(
        "--n-ratios", type=int, default=1, help="months of ratios to look back on"
    )
    backtest_cmd.add_argument(
        "--frequency", type=int, default=1, help="months between rebalances"
    )
    backtest_cmd.add_argument("--clusters", type=int, default=study.INITIAL.k)
    backtest_cmd.add_argument("--variance", type=float, default=study.INITIAL.v)
    search_cmd.add_argument("--seed", type=int, default=0)
    research_cmd.add_argument(
        "--training-cutoff", type=cutoff_day, default=study.TRAINING_CUTOFF
    )
    run_cmd.add_argument("job", choices=get_builtin_jobs(), metavar="JOB")
    run_cmd.add_argument(
        "--data", required=True, help="folder with raw_prices.parquet and the others"
    )
    return parser
