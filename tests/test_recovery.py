"""Test that query results stay correct when all executor-local data is lost."""

import pytest

from paysift.catalog import get_reference_sql
from paysift.queries import fraud, graphs
from tests.helpers import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query",
    [fraud.suspicious_pairs, graphs.side_component_members, graphs.distance_to_flagged],
)
def test_query_recovers_from_executor_loss(
    spark, awkward_dir, large_scale_plans, executors_keep_dying, query
):
    assert_same_table(
        query(spark, awkward_dir), run_sql(get_reference_sql(query), awkward_dir)
    )
