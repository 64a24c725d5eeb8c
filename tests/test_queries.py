"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.comparing import REFERENCE_SQL, assert_query_matches, run_concurrently


@pytest.fixture(scope="module")
def outcomes(spark, request, sample_dir, awkward_dir):
    """Run the comparisons for all selected tests concurrently up front and return their futures."""

    def compare(name, dataset):
        assert_query_matches(
            spark, name, {"sample": sample_dir, "awkward": awkward_dir}[dataset]
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return run_concurrently(
        compare, [(params["name"], params["data"]) for params in selected_params]
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()
