"""Tests that compare each plan with its reference SQL."""

import pytest

from citeplate.plans import catalog
from tests.support import assert_matches_sql, get_reference_sql

PLANS = catalog()
parametrize_sql_plans = pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if get_reference_sql(plan)]
)


@parametrize_sql_plans
def test_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(
        PLANS[name](spark, sample_data), sample_data, get_reference_sql(PLANS[name])
    )


@pytest.mark.parametrize("name", PLANS)
def test_runs_on_empty_tables(spark, empty_data, name):
    result = PLANS[name](spark, empty_data)
    if get_reference_sql(PLANS[name]):
        assert_matches_sql(result, empty_data, get_reference_sql(PLANS[name]))
    else:
        assert result.collect() == []
