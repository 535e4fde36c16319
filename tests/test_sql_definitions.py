"""Test that every job and query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paysift.catalog import entry_points, get_reference_sql
from tests.helpers import LARGE_SCALE_SETTINGS, assert_same_table, run_sql

ENTRY_POINTS_WITH_SQL = {
    name: entry_point
    for name, entry_point in entry_points().items()
    if get_reference_sql(entry_point)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently in separate Spark sessions, since one alone leaves cores idle."""
    variants = {
        "supplied tables": (medium_dir, {}),
        "awkward tables, large-scale plans": (awkward_dir, LARGE_SCALE_SETTINGS),
        "empty tables": (empty_dir, {}),
    }

    def assert_matches_sql(name: str, variant: str) -> None:
        entry_point, (data_dir, settings) = (
            ENTRY_POINTS_WITH_SQL[name],
            variants[variant],
        )
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_same_table(
            entry_point(session, data_dir),
            run_sql(get_reference_sql(entry_point), data_dir),
        )

    pool = ThreadPoolExecutor(max_workers=4)
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    yield {
        test.name: pool.submit(assert_matches_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
@pytest.mark.parametrize(
    "variant", ["supplied tables", "awkward tables, large-scale plans", "empty tables"]
)
def test_result_matches_reference_sql(comparisons, request, name, variant):
    comparisons[request.node.name].result()
