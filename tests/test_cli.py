"""Tests for the CLI, from ingesting vendor files to printing a report."""

from datetime import date

import pytest

from panelfolio import cli
from panelfolio.sources.tables import read_table
from tests.support import sample_dir, to_sorted_tuples


def test_year_only_cutoff_parses_as_january_first():
    assert cli.cutoff_day("2017") == cli.cutoff_day("2017-01-01") == date(2017, 1, 1)


def test_jobs_command_lists_names_and_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["market_returns"]
        == "The equal-weight market benchmark and its growth."
    )
    assert "backtest" not in descriptions


def test_unknown_job_exits_before_spark_starts():
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--data", "in", "--output", "out"])


def test_clean_and_backtest_end_to_end(spark, tmp_path, capsys):
    for name in ("prices", "ratios"):
        raw_df = read_table(spark, sample_dir("sf0.001"), f"raw_{name}")
        raw_df.write.csv(f"{tmp_path}/{name}.tsv", sep="\t", header=True, escape='"')
    file_args = [
        "--prices",
        f"{tmp_path}/prices.tsv",
        "--ratios",
        f"{tmp_path}/ratios.tsv",
    ]
    cli.main(
        ["clean", *file_args, "--cutoff", "2017", "--output", f"{tmp_path}/panels"]
    )
    dir_args = ["--panels", f"{tmp_path}/panels", "--output", f"{tmp_path}/run"]
    cli.main(["backtest", *dir_args, "--strategy", "cap-weighted", "--frequency", "2"])
    assert "sharpe" in capsys.readouterr().out
    assert max(
        to_sorted_tuples(spark.read.parquet(f"{tmp_path}/run/curves"), "date")
    ) == (
        date(2016, 12, 31),
    )


@pytest.mark.parametrize("job", ["market_returns", "clean_price_panel"])
def test_builtin_job_writes_result(spark, tmp_path, job):
    cli.main(["run", job, "--data", sample_dir("sf0.001"), "--output", str(tmp_path)])
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()
