"""Test that every deterministic built-in job returns the same rows as its DuckDB reference query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from panelfolio.queries import (
    cleaning,
    cleaning_sql,
    fundamentals,
    fundamentals_sql,
    market,
    market_sql,
    momentum,
    momentum_sql,
    portfolios,
    portfolios_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql, sample_dir

MODULES = [
    (streams, streams_sql),
    (momentum, momentum_sql),
    (market, market_sql),
    (cleaning, cleaning_sql),
    (fundamentals, fundamentals_sql),
    (portfolios, portfolios_sql),
    (series, series_sql),
]
CASES = {
    name: (job, getattr(sql_module, name.upper()))
    for job_module, sql_module in MODULES
    for name, job in vars(job_module).items()
    if getattr(job, "__module__", None) == job_module.__name__
    and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases to a thread pool up front, since a single small job leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir("sf0.01")}

    def run_case(name: str, dataset: str) -> tuple:
        job, sql = CASES[name]
        return job(spark, data_dirs[dataset]).toArrow(), run_sql(
            data_dirs[dataset], sql
        )

    callspecs = [
        item.callspec
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [
        (callspec.params["name"], callspec.params["tables"]) for callspec in callspecs
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(outcomes, name, tables):
    actual, expected = outcomes[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_every_reference_query_has_a_test_case():
    reference_queries = [
        value
        for _, sql_module in MODULES
        for value in vars(sql_module).values()
        if isinstance(value, str) and value.lstrip().startswith(("WITH ", "SELECT "))
    ]
    assert sorted(reference_queries) == sorted(sql for _, sql in CASES.values())
