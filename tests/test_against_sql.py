"""Test every deterministic query against its independent reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.settings import CLUSTER_CONFIG, NON_UTC_CONFIG, LEGACY_DEFAULTS
from tillsight.expected_results import load_expected_sql
from tillsight.jobs import JOBS

# Maps each scenario to its data directory fixture and Spark config.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "messy": ("messy_dir", LEGACY_DEFAULTS),
    "messy_with_hot_keys": ("messy_dir", CLUSTER_CONFIG | NON_UTC_CONFIG),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run a scenario's selected comparisons concurrently; a single one leaves most cores idle."""
    fixture_name, config = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, str(value))

    def compare(name):
        assert_matches_sql(JOBS[name](session, data_dir), name, data_dir)

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", load_expected_sql())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
