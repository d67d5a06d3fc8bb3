"""Test each query against its independent SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docketry.plain_sql import has_statement
from docketry.queries import QUERIES
from tests.support import CLUSTER_LIKE_CONFIG, assert_same_rows, settings, run_plain_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def compare_all(spark, request, data_dir: str, expect_rows: bool = True) -> dict:
    """Check the queries of all selected tests concurrently and return futures keyed by query name."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if has_statement(name):
            expected = run_plain_sql(data_dir, name)
            assert expected.num_rows or not expect_rows
            assert_same_rows(result_df, expected)
        else:
            assert bool(result_df.collect()) == expect_rows

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check_query, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample_data(spark, request, data_root):
    return compare_all(spark, request, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_data(spark, request, awkward_dir):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        return compare_all(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, empty_dir):
    return compare_all(spark, request, empty_dir, expect_rows=False)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(on_awkward_data, name):
    on_awkward_data[name].result()
